WITH book AS $labelled_loans,
binned AS (
    SELECT column_name AS feature, number, 30 AS bins
    FROM $loan_cells
    WHERE column_name IN ('loan_amnt', 'annual_inc', 'dti')
),
counted AS (
    SELECT 'status' AS section, loan_status AS item, count(*) AS n FROM book WHERE loan_status IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'target', is_default::VARCHAR, count(*) FROM book GROUP BY is_default
    UNION ALL
    SELECT feature, bin::VARCHAR, n FROM $histograms
)
SELECT *, 100 * n / sum(n) OVER (PARTITION BY section) AS pct FROM counted
UNION ALL
SELECT 'grade', grade, count(*), 100 * avg(is_default) FROM book WHERE grade IS NOT NULL GROUP BY grade
