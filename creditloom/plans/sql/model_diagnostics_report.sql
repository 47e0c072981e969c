WITH ranked AS MATERIALIZED (
    SELECT 0 AS segment, is_default AS label, pd AS score, (pd > 0.5)::INTEGER AS predicted FROM $scored_loans
)
SELECT
    'metric' AS section,
    unnest(['roc_auc', 'pr_auc', 'f1', 'default_rate']) AS item,
    unnest([
        roc_auc,
        pr_auc,
        (SELECT coalesce(2 * sum(label * predicted) / nullif(sum(label + predicted), 0), 0) FROM ranked),
        n_defaults / n_loans
    ]) AS value,
    NULL AS total_gain,
    NULL AS position
FROM $ranking_metrics
UNION ALL
SELECT 'importance', feature, split_count, total_gain, CAST(row_number() OVER most_used_first AS INTEGER) AS place
FROM $feature_importance
WINDOW most_used_first AS (ORDER BY split_count DESC, feature)
QUALIFY place <= 10
