SELECT loan_id, is_default, split FROM $split_loans
