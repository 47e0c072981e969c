WITH recipe(name) AS (VALUES ('all_frequency')),
exported AS MATERIALIZED (FROM $typed_records WHERE verdict = 'accepted'),
inputs AS (
    SELECT id, feature, text, true AS is_fitted FROM $loan_inputs
    UNION ALL
    SELECT record_id, column_name, text, false FROM $csv_fields SEMI JOIN exported USING (record_id)
    UNION ALL
    SELECT record_id, 'income_to_loan_ratio', (annual_inc / nullif(loan_amnt + 1e-5, 0))::VARCHAR, false FROM exported
)
SELECT record_id, loan_id, is_default, prepared.* EXCLUDE (id, is_fitted, installment_to_income_ratio)
FROM exported
LEFT JOIN $prepared_rows prepared ON id = record_id AND NOT is_fitted
