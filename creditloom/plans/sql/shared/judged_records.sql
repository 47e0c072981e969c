-- Every CSV record with its verdict and its fields by column name.
WITH checked AS (
    SELECT
        record_id,
        map(list(column_name), list(text)) AS fields,
        bool_or(text IS NOT NULL AND NOT CASE data_type
            WHEN 'int' THEN regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS INTEGER) IS NOT NULL
            WHEN 'bigint' THEN regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
            WHEN 'double' THEN
                regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(text AS DOUBLE)) IS TRUE
            ELSE true
        END) AS has_bad_number
    FROM $csv_fields
    GROUP BY record_id
)
SELECT
    record_id,
    file_name,
    exported_at,
    fields,
    CASE
        WHEN record_no = 1 OR coalesce(record_text, '') = '' THEN 'skipped'
        WHEN fields IS NULL THEN 'malformed'
        WHEN has_bad_number THEN 'bad_number'
        WHEN fields['loan_id'] IS NULL THEN 'no_id'
        ELSE 'accepted'
    END AS verdict
FROM loan_csv_records
LEFT JOIN checked USING (record_id)
