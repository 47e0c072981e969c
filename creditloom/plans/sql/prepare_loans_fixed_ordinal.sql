WITH recipe(name) AS (VALUES ('fixed_ordinal')), inputs AS (SELECT *, true AS is_fitted FROM $loan_inputs)
SELECT loan_id, is_default, prepared.* EXCLUDE (id, is_fitted)
FROM $labelled_loans
LEFT JOIN $prepared_rows prepared ON id = loan_id
