-- Every submission's contributions, ranked by size and by sign, beside its score and the model's base value.
WITH inputs AS $submission_inputs
SELECT
    submission_id,
    feature,
    contribution,
    (SELECT sum(mean) FROM (SELECT weighted_avg(leaf_value, leaf_count) AS mean FROM $tree_leaves GROUP BY tree_id))
        AS base_value,
    margin,
    pd,
    amount,
    CAST(row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, feature) AS INTEGER) AS by_size,
    row_number() OVER (PARTITION BY id ORDER BY contribution DESC, feature) AS by_sign
FROM $contributions
JOIN $scored_submissions USING (id)
