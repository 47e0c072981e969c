-- The fixed steps of grade, sub-grade and employment, with the step for any other text.
SELECT 'grade' AS feature, chr(65 + g::INTEGER) AS category, g + 1 AS step, 4 AS other_step FROM range(7) t(g)
UNION ALL
SELECT 'sub_grade', chr(65 + (s // 5)::INTEGER) || (s % 5 + 1), s + 1, 17 FROM range(35) t(s)
UNION ALL
SELECT 'emp_length', y || ' years', y, 5 FROM range(2, 10) t(y)
UNION ALL
SELECT 'emp_length', unnest(['< 1 year', 'Unknown', '1 year', '10+ years']), unnest([0, 0, 1, 10]), 5
