SELECT
    column_name,
    position,
    data_type,
    count(*) AS n_rows,
    count(text) AS n_present,
    100 * (n_rows - n_present) / n_rows AS missing_pct,
    avg(measure) AS mean,
    stddev_samp(measure) AS std,
    min(measure) AS min_value,
    quantile_cont(measure, 0.25) AS q25,
    quantile_cont(measure, 0.5) AS median,
    quantile_cont(measure, 0.75) AS q75,
    max(measure) AS max_value
FROM (SELECT *, IF(is_measure, number, NULL) AS measure FROM $loan_cells)
GROUP BY column_name, position, data_type
