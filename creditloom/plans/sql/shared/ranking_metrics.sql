-- Both areas for each segment of the enclosing query's ranked(segment, label, score), by ranks and precisions.
SELECT
    segment,
    count(*) AS n_loans,
    sum(label)::BIGINT AS n_defaults,
    (sum(label * mean_rank) - n_defaults * (n_defaults + 1) / 2) / nullif(n_defaults * (n_loans - n_defaults), 0)
        AS roc_auc,
    IF(n_defaults < n_loans, avg(precision_here) FILTER (label = 1), NULL) AS pr_auc
FROM (
    SELECT
        *,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank,
        avg(label) OVER (PARTITION BY segment ORDER BY score DESC) AS precision_here
    FROM ranked
    WINDOW upwards AS (PARTITION BY segment ORDER BY score)
)
GROUP BY segment
