SELECT
    column_name,
    data_type AS source_type,
    min(number) AS min_value,
    max(number) AS max_value,
    CASE
        WHEN min_value IS NULL THEN data_type
        WHEN data_type = 'double' THEN IF(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS narrow_type
FROM $loan_cells
WHERE data_type <> 'string'
GROUP BY column_name, data_type
