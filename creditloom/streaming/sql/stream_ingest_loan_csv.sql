SELECT
    file_name,
    count(*) AS n_records,
    count(*) FILTER (verdict = 'skipped') AS n_skipped,
    count(*) FILTER (verdict = 'accepted') AS n_accepted,
    count(*) FILTER (verdict = 'malformed') AS n_malformed,
    count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
    count(*) FILTER (verdict = 'no_id') AS n_no_id,
    coalesce(sum(IF(verdict = 'accepted', fields['loan_amnt'], NULL)::DOUBLE), 0) AS total_loan_amnt
FROM $judged_records
GROUP BY file_name
