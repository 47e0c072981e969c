WITH recipe(name) AS (VALUES ('sorted_ordinal')),
book AS (SELECT loan_id, is_default, split FROM $split_loans),
inputs AS (SELECT id, feature, text, split = 'train' AS is_fitted FROM $loan_inputs JOIN book ON id = loan_id)
SELECT book.*, prepared.* EXCLUDE (id, is_fitted, installment_to_income_ratio)
FROM book
LEFT JOIN $prepared_rows prepared ON id = loan_id
