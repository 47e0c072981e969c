SELECT
    submission_id,
    pd,
    any_value(feature) FILTER (by_sign = 1 AND contribution > 0) AS reason_1,
    any_value(feature) FILTER (by_sign = 2 AND contribution > 0) AS reason_2,
    any_value(feature) FILTER (by_sign = 3 AND contribution > 0) AS reason_3,
    any_value(contribution) FILTER (by_sign = 1 AND contribution > 0) AS contribution_1
FROM $explained_submissions
WHERE pd >= 2e-1
GROUP BY ALL
