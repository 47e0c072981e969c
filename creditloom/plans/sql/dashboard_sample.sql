SELECT
    loan_id,
    row_number() OVER drawn <= 2000 AS in_scatter,
    is_default, grade, int_rate, dti,
    annual_inc * 83 AS annual_inc_inr
FROM $labelled_loans
WINDOW drawn AS (ORDER BY draw, loan_id)
QUALIFY row_number() OVER drawn <= 20000
