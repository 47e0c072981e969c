WITH series AS (
    SELECT id, column_name AS name, number FROM $loan_cells WHERE column_name IN ('annual_inc', 'loan_amnt', 'dti')
),
clipped AS (
    SELECT *, CASE WHEN number < p01 THEN p01 WHEN number > p99 THEN p99 ELSE number END AS value
    FROM series
    LEFT JOIN $quantiles USING (name)
)
SELECT
    id AS loan_id,
    any_value(value) FILTER (name = 'annual_inc') AS annual_inc,
    any_value(value) FILTER (name = 'loan_amnt') AS loan_amnt,
    any_value(value) FILTER (name = 'dti') AS dti,
    CAST(count(*) FILTER (value <> number) AS INTEGER) AS n_clipped
FROM clipped
GROUP BY id
