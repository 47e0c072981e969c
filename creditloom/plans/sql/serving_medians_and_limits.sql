WITH recipe(name) AS (VALUES ('all_frequency')),
inputs AS (
    SELECT *, true AS is_fitted FROM $loan_inputs WHERE id IN (SELECT loan_id FROM $split_loans WHERE split = 'train')
)
SELECT
    feature,
    CAST(row_number() OVER (ORDER BY position) - 1 AS INTEGER) AS feature_index,
    quantile_cont(value, 0.5) AS median,
    lower_limit,
    upper_limit
FROM $prepared_cells
GROUP BY feature, position, lower_limit, upper_limit
