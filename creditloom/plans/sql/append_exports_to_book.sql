SELECT
    'book' AS source, loan_id AS source_id, NULL AS exported_at,
    loan_id, loan_amnt, term, annual_inc, open_acc, loan_status, total_pymnt
FROM $clean_loans
UNION ALL
SELECT 'export', record_id, exported_at, loan_id, loan_amnt, term, annual_inc, open_acc, loan_status, total_pymnt
FROM $typed_records
WHERE verdict = 'accepted'
