WITH exported AS $latest_records
SELECT
    loan_id,
    IF(loan_id IN (SELECT loan_id FROM loans), 'updated', 'inserted') AS action,
    record_id, member_id, loan_amnt, grade, annual_inc, loan_status, out_prncp, total_pymnt
FROM exported
UNION ALL
SELECT loan_id, 'kept', NULL, member_id, loan_amnt, grade, annual_inc, loan_status, out_prncp, total_pymnt
FROM $clean_loans
ANTI JOIN exported USING (loan_id)
