SELECT
    pct::INTEGER AS threshold_pct,
    count(*) FILTER (pd < pct / 100 AND is_default = 0) AS approved_good,
    count(*) FILTER (pd < pct / 100 AND is_default = 1) AS approved_defaults,
    count(*) FILTER (pd >= pct / 100 AND is_default = 0) AS rejected_good,
    count(*) FILTER (pd >= pct / 100 AND is_default = 1) AS rejected_defaults,
    avg(is_default) FILTER (pd < pct / 100) AS approved_default_rate,
    sum(IF(pd < pct / 100, pd * 0.5 * amount, 0)) AS expected_loss,
    sum(IF(pd < pct / 100, amount * 0.5 * is_default, 0)) AS default_loss
FROM (SELECT pd, is_default, amount, unnest(range(5, 51)) AS pct FROM $scored_loans)
GROUP BY pct
