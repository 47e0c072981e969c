SELECT
    column_name,
    IF(data_type = 'string', 'text', 'number') AS kind,
    (count(*) - count(text)) / count(*) AS missing_ratio,
    CASE
        WHEN is_id THEN 'id'
        WHEN is_outcome THEN 'leakage'
        WHEN count(text) = 0 THEN 'all_null'
        WHEN 2 * count(text) < count(*) THEN 'sparse'
        ELSE 'keep'
    END AS verdict
FROM $loan_cells
GROUP BY column_name, data_type, is_id, is_outcome
