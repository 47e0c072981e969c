SELECT loan_id, is_default, is_bad, income_to_loan_ratio, installment_to_income_ratio FROM $labelled_loans
