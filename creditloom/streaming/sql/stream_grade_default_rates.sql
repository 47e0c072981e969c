SELECT grade, count(*) AS total_loans, sum(is_default)::BIGINT AS defaults, avg(is_default) AS default_rate
FROM $latest_records
WHERE grade IS NOT NULL
GROUP BY grade
