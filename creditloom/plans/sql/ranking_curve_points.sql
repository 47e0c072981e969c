WITH steps AS (
    SELECT floor(pd * 100000000)::BIGINT AS score, count(*) AS n_loans, sum(is_default) AS defaults
    FROM $scored_loans
    GROUP BY ALL
)
SELECT
    score,
    n_loans,
    CAST(sum(defaults) OVER (ORDER BY score DESC) AS BIGINT) AS true_positives,
    CAST(sum(n_loans - defaults) OVER (ORDER BY score DESC) AS BIGINT) AS false_positives,
    true_positives / (true_positives + false_positives) AS "precision",
    true_positives / nullif(sum(defaults) OVER (), 0) AS recall,
    false_positives / nullif(sum(n_loans - defaults) OVER (), 0) AS false_positive_rate
FROM steps
