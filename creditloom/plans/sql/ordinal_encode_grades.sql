WITH scales AS $fixed_scales
SELECT
    loan_id,
    IF(grade IS NULL, NULL, dense_rank() OVER (ORDER BY grade NULLS LAST) - 1)::DOUBLE AS grade_rank,
    IF(sub_grade IS NULL, NULL, dense_rank() OVER (ORDER BY sub_grade NULLS LAST) - 1)::DOUBLE AS sub_grade_rank,
    coalesce((SELECT step FROM scales WHERE feature = 'grade' AND category = grade), 4)::DOUBLE AS grade_step,
    coalesce((SELECT step FROM scales WHERE feature = 'sub_grade' AND category = sub_grade), 17)::DOUBLE
        AS sub_grade_step,
    coalesce((SELECT step FROM scales WHERE feature = 'emp_length' AND category = emp_length), 5)::DOUBLE
        AS emp_length_step
FROM loans
