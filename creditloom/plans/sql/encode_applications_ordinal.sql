WITH recipe(name) AS (VALUES ('fixed_ordinal')),
inputs AS (
    SELECT id, feature, text, true AS is_fitted FROM $loan_inputs
    UNION ALL
    SELECT id, feature, text, false FROM $submission_inputs
)
SELECT
    id AS submission_id,
    coalesce(
        COLUMNS(* EXCLUDE (id, is_fitted)),
        quantile_cont(IF(is_fitted, COLUMNS(* EXCLUDE (id, is_fitted)), NULL), 0.5) OVER ()
    )
FROM $prepared_rows
QUALIFY NOT is_fitted
