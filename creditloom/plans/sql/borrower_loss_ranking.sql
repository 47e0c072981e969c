WITH members AS (
    SELECT
        member_id,
        count(*) AS n_loans,
        sum(amount) AS exposure,
        sum(pd * 0.5 * amount) AS expected_loss,
        expected_loss / nullif(sum(expected_loss) OVER (), 0) AS loss_share,
        first(loan_id ORDER BY pd DESC, loan_id) AS riskiest_loan_id
    FROM $scored_loans
    GROUP BY member_id
)
SELECT
    member_id,
    CAST(row_number() OVER (ORDER BY expected_loss DESC, member_id) AS INTEGER) AS position,
    * EXCLUDE (member_id)
FROM members
WHERE member_id IS NOT NULL
QUALIFY position <= 100
