SELECT submission_id, application_id, pd, expected_loss_inr, decision, risk_class FROM $scored_submissions
