WITH series AS (SELECT 'annual_inc' AS name, annual_inc AS number FROM $clean_loans),
fenced AS (SELECT *, q3 + 15e-1 * (q3 - q1) AS fence FROM series LEFT JOIN $quantiles USING (name))
SELECT
    any_value(q1) AS q1,
    any_value(q3) AS q3,
    any_value(q3 - q1) AS iqr,
    any_value(fence) AS upper_bound,
    count(*) FILTER (number > fence) AS n_outliers,
    100 * n_outliers / greatest(count(*), 1) AS outlier_pct,
    max(number) AS max_income,
    any_value(p99) AS p99
FROM fenced
