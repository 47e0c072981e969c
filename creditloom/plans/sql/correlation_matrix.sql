WITH pairs AS MATERIALIZED $correlations
SELECT feature_a, feature_b, coalesce(n, 0) AS n, correlation
FROM (
    SELECT feature_a, unnest((SELECT list(DISTINCT feature_b) FROM pairs)) AS feature_b
    FROM (SELECT DISTINCT feature_a FROM pairs)
)
LEFT JOIN pairs USING (feature_a, feature_b)
