SELECT
    coalesce(grade, 'Unknown') AS grade,
    risk_class,
    count(*) AS n_loans,
    avg(pd) AS mean_pd,
    avg(is_default) AS default_rate,
    sum(amount) AS exposure,
    sum(pd * 0.5 * amount) AS expected_loss
FROM $scored_loans
GROUP BY ALL
