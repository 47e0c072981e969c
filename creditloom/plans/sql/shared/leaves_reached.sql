-- The leaf that each row of the enclosing query's inputs reaches in each tree.
WITH RECURSIVE
vectors AS MATERIALIZED (SELECT id, feature, value FROM $feature_values),
walk(id, tree_id, node) AS (
    SELECT id, unnest((SELECT list(tree_id) FROM model_trees)), 0 FROM (SELECT DISTINCT id FROM vectors)
    UNION ALL
    SELECT id, tree_id, IF(value <= threshold, left_child, right_child)
    FROM walk
    JOIN $tree_splits USING (tree_id, node)
    JOIN vectors USING (id, feature)
)
SELECT id, tree_id, leaf_value FROM walk JOIN $tree_leaves USING (tree_id, node)
