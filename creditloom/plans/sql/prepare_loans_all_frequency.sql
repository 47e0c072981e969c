WITH recipe(name) AS (VALUES ('all_frequency')), inputs AS (SELECT *, true AS is_fitted FROM $loan_inputs)
SELECT loan_id, is_default, prepared.* EXCLUDE (id, is_fitted, installment_to_income_ratio)
FROM $labelled_loans
LEFT JOIN $prepared_rows prepared ON id = loan_id
