WITH segments AS (
    SELECT column_name AS feature, text AS category, count(*) AS n_loans, sum(broad_label)::BIGINT AS n_bad
    FROM $loan_cells
    WHERE column_name IN ('grade', 'term', 'home_ownership', 'purpose') AND text IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    100 * n_bad / n_loans AS default_pct,
    CAST(row_number() OVER (PARTITION BY feature ORDER BY IF(feature = 'grade', 0, -default_pct), category) AS INTEGER)
        AS position
FROM segments
WHERE n_loans >= 1000
UNION ALL
SELECT *, NULL, NULL FROM segments WHERE n_loans < 1000
