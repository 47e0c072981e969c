WITH ranked AS (SELECT column_name AS segment, label, number AS score FROM $loan_cells WHERE number IS NOT NULL)
SELECT
    column_name AS feature,
    is_outcome,
    coalesce(n_loans, 0) AS n_loans,
    coalesce(n_defaults, 0) AS n_defaults,
    roc_auc,
    pr_auc
FROM $loan_columns
LEFT JOIN $ranking_metrics ON segment = column_name
WHERE is_measure
