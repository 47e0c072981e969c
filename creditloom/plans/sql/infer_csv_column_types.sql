SELECT
    column_name,
    position,
    count(text) AS n_present,
    count(*) FILTER (regexp_full_match(text, '-?[0-9]+')) AS n_whole,
    count(*) FILTER (regexp_full_match(text, '-?[0-9]+[.][0-9]+')) AS n_fraction,
    n_present - n_whole - n_fraction AS n_other,
    CASE WHEN n_present = 0 THEN 'empty' WHEN n_other > 0 THEN 'string' WHEN n_fraction > 0 THEN 'double'
         ELSE 'integer' END AS inferred_type
FROM $loan_columns
LEFT JOIN $csv_fields USING (column_name)
GROUP BY column_name, position
