-- For each leaf and each feature above it: the range that leads there, and the share of training rows that it passes.
WITH RECURSIVE
branches AS (
    SELECT tree_id, node AS parent, feature, left_child AS node, NULL::DOUBLE AS above, threshold AS up_to
    FROM $tree_splits
    UNION ALL
    SELECT tree_id, node, feature, right_child, threshold, NULL FROM $tree_splits
),
ancestry(tree_id, leaf, leaf_value, leaf_count, node) AS (
    SELECT tree_id, node, leaf_value, leaf_count, node FROM $tree_leaves
    UNION ALL
    SELECT tree_id, leaf, leaf_value, leaf_count, parent FROM ancestry JOIN branches USING (tree_id, node)
),
shares AS (
    SELECT tree_id, node, sum(leaf_count) / sum(sum(leaf_count)) OVER (PARTITION BY tree_id, parent) AS share
    FROM ancestry
    JOIN branches USING (tree_id, node)
    GROUP BY tree_id, parent, node
)
SELECT
    dense_rank() OVER (ORDER BY tree_id, leaf) AS leaf_id,
    leaf_value,
    feature,
    1 << row_number() OVER (PARTITION BY tree_id, leaf ORDER BY feature) AS bit,
    coalesce(max(above), '-inf'::DOUBLE) AS above,
    coalesce(min(up_to), 'inf'::DOUBLE) AS up_to,
    product(share) AS share
FROM ancestry
JOIN branches USING (tree_id, node)
JOIN shares USING (tree_id, node)
GROUP BY tree_id, leaf, leaf_value, feature
