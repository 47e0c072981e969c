SELECT submission_id, feature, contribution, base_value, margin FROM $explained_submissions
