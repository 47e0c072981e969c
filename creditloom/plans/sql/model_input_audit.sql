SELECT
    source,
    feature,
    count(*) AS n_rows,
    count(*) FILTER (origin = 'absent') AS n_absent,
    count(*) FILTER (origin = 'filled') AS n_missing,
    count(*) FILTER (origin = 'unseen') AS n_unseen,
    count(DISTINCT text) FILTER (origin = 'unseen') AS n_unseen_values,
    count(*) FILTER (origin = 'below') AS n_below,
    count(*) FILTER (origin = 'above') AS n_above
FROM (
    (WITH inputs AS $loan_inputs SELECT 'loans' AS source, * FROM $feature_values)
    UNION ALL
    (WITH inputs AS $submission_inputs SELECT 'applications', * FROM $feature_values)
)
GROUP BY ALL
