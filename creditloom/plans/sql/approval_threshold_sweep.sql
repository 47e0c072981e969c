SELECT
    pct::INTEGER AS threshold_pct,
    count(*) FILTER (pd < pct / 100) AS n_approved,
    count(*) - n_approved AS n_rejected,
    n_approved / count(*) AS approval_rate,
    sum(IF(pd < pct / 100, amount, 0)) AS approved_amount_inr,
    sum(IF(pd < pct / 100, pd * 0.5 * amount, 0)) AS expected_loss_inr
FROM (SELECT pd, amount, unnest(range(5, 51)) AS pct FROM $scored_submissions WHERE is_latest)
GROUP BY pct
