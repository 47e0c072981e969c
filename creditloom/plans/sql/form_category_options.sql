WITH choices AS MATERIALIZED (
    SELECT DISTINCT column_name AS feature, text AS category
    FROM $loan_cells
    WHERE column_name IN $choice_fields AND text IS NOT NULL
),
grades AS (
    SELECT *, list_filter(sub_grades, lambda s: starts_with(s, category)) AS matching
    FROM (
        SELECT category, (SELECT list(category) FROM choices WHERE feature = 'sub_grade') AS sub_grades
        FROM choices
        WHERE feature = 'grade' AND category <> ''
    )
),
lists AS (
    SELECT feature, '' AS for_grade, category FROM choices
    UNION ALL
    SELECT 'sub_grade', category, unnest(IF(len(matching) > 0, matching, sub_grades)) FROM grades
)
SELECT *, CAST(row_number() OVER (PARTITION BY feature, for_grade ORDER BY category) AS INTEGER) AS position FROM lists
