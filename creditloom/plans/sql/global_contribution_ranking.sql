WITH inputs AS $loan_inputs
SELECT
    feature,
    avg(abs(contribution)) AS mean_abs_contribution,
    avg(contribution) AS mean_contribution,
    split_count,
    CAST(row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature) AS INTEGER) AS position
FROM $contributions
JOIN $feature_importance USING (feature)
GROUP BY feature, split_count
