-- One row per submission and loan column that the form provides, as text.
WITH in_dollars AS (
    SELECT
        submission_id AS id,
        * EXCLUDE (submission_id, application_id, submitted_at, received_at),
        loan_amnt_inr / 83 AS loan_amnt,
        loan_amnt AS funded_amnt,
        loan_amnt AS funded_amnt_inv,
        annual_inc_inr / 83 AS annual_inc,
        installment_inr / 83 AS installment,
        revol_bal_inr / 83 AS revol_bal,
        'Debt consolidation' AS title,
        annual_inc / nullif(loan_amnt + 1e-5, 0) AS income_to_loan_ratio,
        installment / nullif(annual_inc / 12 + 1e-5, 0) AS installment_to_income_ratio
    FROM $submissions
)
FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM in_dollars)
UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (id))))
