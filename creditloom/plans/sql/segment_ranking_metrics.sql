WITH ranked AS (
    SELECT [feature, category] AS segment, is_default AS label, pd AS score
    FROM $scored_loans UNPIVOT (category FOR feature IN (grade, term, home_ownership, purpose, emp_title))
)
SELECT segment[1] AS feature, segment[2] AS category, n_loans, n_defaults, roc_auc, pr_auc FROM $ranking_metrics
