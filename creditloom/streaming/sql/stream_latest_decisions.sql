SELECT
    application_id,
    submission_id,
    submitted_at,
    count(*) OVER (PARTITION BY application_id) AS n_submissions,
    pd,
    decision,
    expected_loss_inr
FROM $scored_submissions
QUALIFY is_latest
