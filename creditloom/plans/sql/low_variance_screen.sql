SELECT
    column_name,
    count(number) AS n,
    var_pop(number) AS population_variance,
    var_samp(number) AS sample_variance,
    (population_variance <= 1e-2) IS TRUE AS drop_population,
    (sample_variance < 1e-2) IS TRUE AS drop_sample
FROM $loan_cells
WHERE is_measure
GROUP BY column_name
