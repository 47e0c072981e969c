SELECT
    loan_id,
    CAST(row_number() OVER (ORDER BY loan_id) AS INTEGER) AS position,
    loan_amnt, annual_inc, dti, grade, loan_status
FROM $clean_loans
QUALIFY position <= 100000
