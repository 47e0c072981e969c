-- The fields of every record that is no header and splits into one field per column; null where missing.
WITH split AS (
    SELECT record_id, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM loan_csv_records
    WHERE record_no <> 1 AND regexp_full_match(record_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)*')
),
unquoted AS (
    SELECT record_id, position, IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS field
    FROM (
        SELECT record_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
        FROM split
        WHERE len(fields) = (SELECT count(*) FROM $loan_columns)
    )
)
SELECT record_id, column_name, data_type, IF(field IN ('', 'n/a', 'N/A', 'NA', 'NaN', 'NULL'), NULL, field) AS text
FROM unquoted
JOIN $loan_columns USING (position)
