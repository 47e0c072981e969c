SELECT
    feature,
    count(*) AS n_rejections,
    count(*) / sum(count(*)) OVER () AS share,
    avg(contribution) AS mean_contribution,
    sum(amount) AS amount_inr
FROM $explained_submissions
WHERE pd >= 2e-1 AND by_sign = 1
GROUP BY feature
