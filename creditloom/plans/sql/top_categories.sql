SELECT
    column_name AS feature,
    text AS category,
    count(*) AS n_loans,
    CAST(row_number() OVER commonest_first AS INTEGER) AS position
FROM $loan_cells
WHERE column_name IN ('grade', 'purpose', 'home_ownership', 'emp_length') AND text IS NOT NULL
GROUP BY column_name, text
WINDOW commonest_first AS (PARTITION BY column_name ORDER BY count(*) DESC, text)
QUALIFY row_number() OVER commonest_first <= 15
