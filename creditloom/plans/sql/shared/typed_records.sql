-- The records whose numbers can be read, with the columns that jobs report.
SELECT
    record_id,
    file_name,
    exported_at,
    verdict,
    TRY_CAST(fields['loan_id'] AS BIGINT) AS loan_id,
    TRY_CAST(fields['member_id'] AS BIGINT) AS member_id,
    TRY_CAST(fields['loan_amnt'] AS DOUBLE) AS loan_amnt,
    TRY_CAST(fields['int_rate'] AS DOUBLE) AS int_rate,
    TRY_CAST(fields['annual_inc'] AS DOUBLE) AS annual_inc,
    TRY_CAST(fields['open_acc'] AS INTEGER) AS open_acc,
    TRY_CAST(fields['out_prncp'] AS DOUBLE) AS out_prncp,
    TRY_CAST(fields['total_pymnt'] AS DOUBLE) AS total_pymnt,
    fields['term'] AS term,
    fields['grade'] AS grade,
    fields['emp_title'] AS emp_title,
    fields['loan_status'] AS loan_status,
    coalesce(fields['loan_status'] IN $default_statuses, false)::INTEGER AS is_default
FROM $judged_records
WHERE verdict IN ('accepted', 'no_id')
