-- Every ordered pair of numeric columns that have values on a common loan.
WITH cells AS MATERIALIZED (SELECT id, column_name, number FROM $loan_cells WHERE is_measure AND number IS NOT NULL)
SELECT
    a.column_name AS feature_a,
    b.column_name AS feature_b,
    count(*) AS n,
    IF(min(a.number) < max(a.number) AND min(b.number) < max(b.number), corr(a.number, b.number), NULL) AS correlation
FROM cells a
JOIN cells b USING (id)
GROUP BY ALL
