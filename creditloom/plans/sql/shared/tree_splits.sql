-- One row per split of the deployed model.
SELECT
    tree_id,
    CAST(generate_subscripts(threshold, 1) - 1 AS INTEGER) AS node,
    unnest(split_feature) AS feature,
    unnest(threshold) AS threshold,
    unnest(split_gain) AS gain,
    unnest(left_child) AS left_child,
    unnest(right_child) AS right_child
FROM model_trees
