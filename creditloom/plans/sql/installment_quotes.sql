SELECT
    submission_id,
    n AS term_months,
    round(
        CASE WHEN r > 0 THEN loan_amnt_inr * r * (1 + r) ^ n / ((1 + r) ^ n - 1) WHEN r = 0 THEN loan_amnt_inr / n END,
        2
    ) AS quote_inr,
    coalesce(installment_inr, quote_inr) / 83 AS installment_usd
FROM (
    SELECT *, int_rate / 1200 AS r, CASE contains(term, '36') WHEN true THEN 36 WHEN false THEN 60 END AS n
    FROM $submissions
)
