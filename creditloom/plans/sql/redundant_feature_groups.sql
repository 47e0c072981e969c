WITH RECURSIVE
features AS (SELECT column_name, position FROM $loan_columns WHERE is_measure AND NOT is_outcome),
links AS MATERIALIZED (FROM $correlations WHERE abs(correlation) > 8e-1),
reached(feature, member, position) AS (
    SELECT column_name, column_name, position FROM features
    UNION
    SELECT feature, column_name, features.position
    FROM reached
    JOIN links ON feature_a = member
    JOIN features ON column_name = feature_b
)
SELECT
    feature,
    arg_min(member, position) AS representative,
    count(*)::INTEGER AS group_size,
    feature = representative AS keep
FROM reached
GROUP BY feature
