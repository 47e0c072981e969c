WITH bars AS (
    SELECT
        submission_id,
        least(by_size, 10) AS position,
        IF(by_size < 10, feature, NULL) AS feature,
        base_value,
        sum(contribution) AS contribution
    FROM $explained_submissions
    GROUP BY ALL
),
climbed AS (
    SELECT *, base_value + sum(contribution) OVER (PARTITION BY submission_id ORDER BY position DESC) AS bar_end
    FROM bars
)
SELECT submission_id, position, feature, contribution, bar_end - contribution AS bar_start, bar_end FROM climbed
