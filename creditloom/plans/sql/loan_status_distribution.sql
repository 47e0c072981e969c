SELECT
    loan_status,
    count(*) AS n_loans,
    100 * count(*) / sum(count(*)) OVER () AS pct,
    is_default,
    is_bad,
    CAST(row_number() OVER (ORDER BY count(*) DESC, loan_status) AS INTEGER) AS position
FROM $labelled_loans
WHERE loan_status IS NOT NULL
GROUP BY loan_status, is_default, is_bad
