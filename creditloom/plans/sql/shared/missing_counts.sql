-- The columns with gaps, from the emptiest down.
SELECT
    column_name,
    count(*) - count(text) AS n_missing,
    100 * n_missing / count(*) AS missing_pct,
    CAST(row_number() OVER (ORDER BY count(text), column_name) AS INTEGER) AS position
FROM $loan_cells
GROUP BY column_name
HAVING count(text) < count(*)
