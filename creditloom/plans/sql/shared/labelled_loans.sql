-- The book with both labels, both ratios and the key of the draw order.
SELECT
    *,
    coalesce(loan_status IN $default_statuses, false)::INTEGER AS is_default,
    greatest(is_default, coalesce(loan_status IN ('In Grace Period', 'Late (16-30 days)'), false)::INTEGER) AS is_bad,
    annual_inc / nullif(loan_amnt + 1e-5, 0) AS income_to_loan_ratio,
    installment / nullif(annual_inc / 12 + 1e-5, 0) AS installment_to_income_ratio,
    md5(loan_id || '|42') AS draw
FROM $clean_loans
