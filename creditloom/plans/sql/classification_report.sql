WITH counts AS (
    SELECT
        class::VARCHAR AS label,
        count(*) FILTER (is_default = class) AS support,
        count(*) FILTER (predicted = class) AS named,
        count(*) FILTER (is_default = class AND predicted = class) AS correct
    FROM (SELECT is_default, (pd > 0.5)::INTEGER AS predicted, unnest([0, 1]) AS class FROM $scored_loans)
    GROUP BY class
),
classes AS MATERIALIZED (
    SELECT
        *,
        coalesce(correct / nullif(named, 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM counts
)
SELECT label, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT
    'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes
