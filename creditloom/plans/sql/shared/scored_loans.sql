-- The labelled book with the deployed model's scores.
WITH inputs AS $loan_inputs
SELECT *, coalesce(loan_amnt, 0) AS amount FROM $labelled_loans JOIN $scores ON id = loan_id
