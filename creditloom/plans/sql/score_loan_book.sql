SELECT loan_id, is_default, pd, (pd > 0.5)::INTEGER AS predicted, risk_class, pd * 0.5 * loan_amnt AS expected_loss
FROM $scored_loans
