-- The deployed model's verdict on each row of the enclosing query's inputs.
SELECT
    id,
    margin,
    1 / (1 + exp(-margin)) AS pd,
    IF(pd < 2e-1, 'Approved', 'Rejected') AS decision,
    CASE WHEN pd < 1e-1 THEN 'Low' WHEN pd < 2e-1 THEN 'Medium' WHEN pd < 35e-2 THEN 'High' ELSE 'Critical' END
        AS risk_class
FROM (SELECT id, list_sum(list(leaf_value ORDER BY tree_id)) AS margin FROM $leaves_reached GROUP BY id)
