WITH marks AS (
    SELECT
        id AS loan_id,
        string_agg(IF(text IS NULL, '1', '0'), '' ORDER BY emptiest.position) AS pattern,
        count(*) - count(text) AS n_gaps
    FROM $loan_cells
    JOIN $missing_counts emptiest USING (column_name)
    WHERE emptiest.position <= 30
    GROUP BY id
)
SELECT loan_id, coalesce(pattern, '') AS pattern, coalesce(n_gaps, 0)::INTEGER AS n_missing
FROM (SELECT loan_id FROM $labelled_loans ORDER BY draw, loan_id LIMIT 100000)
LEFT JOIN marks USING (loan_id)
