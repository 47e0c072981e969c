-- Every submission with the deployed model's score, and whether it is the latest of its application.
WITH inputs AS $submission_inputs
SELECT
    *,
    coalesce(loan_amnt_inr, 0) AS amount,
    pd * 0.5 * loan_amnt_inr AS expected_loss_inr,
    row_number() OVER (PARTITION BY application_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
        AS is_latest
FROM $submissions
JOIN $scores ON id = submission_id
