-- How often the deployed model splits on each of its features, and with what gain.
SELECT feature, count(node) AS split_count, coalesce(sum(gain), 0) AS total_gain
FROM model_features
LEFT JOIN $tree_splits USING (feature)
GROUP BY feature
