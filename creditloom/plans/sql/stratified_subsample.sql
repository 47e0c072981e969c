WITH offered AS (
    SELECT *, unnest([200000, 500]) AS sample_size
    FROM (SELECT *, count(*) OVER () AS total, sum(is_default) OVER () AS defaults FROM $split_loans)
),
quotas AS (
    SELECT *, least(sample_size, total) AS drawn, (2 * drawn * defaults + total) // (2 * total) AS drawn_defaults
    FROM offered
)
SELECT sample_size, loan_id, is_default, class_position
FROM quotas
WHERE class_position <= IF(is_default = 1, drawn_defaults, drawn - drawn_defaults)
