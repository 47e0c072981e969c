WITH cells AS (
    FROM $loan_cells WHERE column_name IN ('loan_amnt', 'int_rate', 'annual_inc', 'dti') AND number IS NOT NULL
),
overall AS (WITH series AS (SELECT column_name AS name, number FROM cells) FROM $quantiles),
series AS (
    SELECT [column_name, 'all'] AS name, number FROM cells
    UNION ALL
    SELECT [column_name, IF(broad_label = 1, 'bad', 'good')], number
    FROM cells
    JOIN overall ON name = column_name
    WHERE column_name <> 'annual_inc' OR number < p99
),
placed AS (
    SELECT *, number < q1 - 15e-1 * (q3 - q1) AS is_low, number > q3 + 15e-1 * (q3 - q1) AS is_high
    FROM series
    JOIN $quantiles USING (name)
)
SELECT
    name[1] AS feature,
    name[2] AS segment,
    count(*) AS n,
    q1,
    median,
    q3,
    min(number) FILTER (NOT is_low AND NOT is_high) AS whisker_low,
    max(number) FILTER (NOT is_low AND NOT is_high) AS whisker_high,
    count(*) FILTER (is_low) AS n_low,
    count(*) FILTER (is_high) AS n_high
FROM placed
GROUP BY ALL
