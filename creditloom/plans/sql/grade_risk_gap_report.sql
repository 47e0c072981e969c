WITH book AS $labelled_loans
SELECT
    grade,
    count(*) AS total_loans,
    sum(is_default)::BIGINT AS defaults,
    avg(is_default) AS default_rate,
    avg(is_default) / (SELECT nullif(avg(is_default), 0) FROM book WHERE grade = 'A') AS ratio_to_a,
    (SELECT avg(is_default) FROM book) AS overall_rate
FROM book
WHERE grade IS NOT NULL
GROUP BY grade
