-- One row per leaf of the deployed model, under the negative number by which its parent names it.
SELECT
    tree_id,
    CAST(-generate_subscripts(leaf_value, 1) AS INTEGER) AS node,
    unnest(leaf_value) AS leaf_value,
    unnest(leaf_count) AS leaf_count
FROM model_trees
