WITH classes AS (SELECT is_default, count(*) AS n FROM $split_loans WHERE split = 'train' GROUP BY is_default)
SELECT
    is_default,
    n,
    n / sum(n) OVER () AS share,
    sum(n) OVER () / (count(*) OVER () * n) AS balanced_weight,
    coalesce((SELECT n FROM classes WHERE is_default = 0), 0) / n AS boosting_weight
FROM classes
