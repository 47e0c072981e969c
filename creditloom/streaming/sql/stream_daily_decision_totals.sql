SELECT
    CAST(make_timestamp(epoch_us(coalesce(submitted_at, received_at))) AS DATE) AS day,
    risk_class,
    count(*) AS n_submissions,
    count(*) FILTER (decision = 'Approved') AS n_approved,
    avg(pd) AS mean_pd,
    sum(amount) AS amount_inr,
    sum(pd * 0.5 * amount) AS expected_loss_inr
FROM $scored_submissions
GROUP BY ALL
