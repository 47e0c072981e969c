WITH ranges(feature, lowest, highest) AS (
    VALUES
        ('loan_amnt_inr', 50000, 3500000), ('annual_inc_inr', 100000, 30000000), ('installment_inr', 500, 250000),
        ('revol_bal_inr', 0, 50000000), ('int_rate', 5, 35), ('dti', 0, 100), ('revol_util', 0, 150),
        ('open_acc', 0, 100), ('total_acc', 0, 150), ('delinq_2yrs', 0, 30), ('inq_last_6mths', 0, 10),
        ('pub_rec', 0, 20), ('pub_rec_bankruptcies', 0, 10), ('tax_liens', 0, 20)
),
fields AS (FROM $submission_inputs WHERE text IS NOT NULL),
failures(submission_id, feature) AS (
    SELECT id, feature
    FROM fields
    JOIN ranges USING (feature)
    WHERE TRY_CAST(text AS DOUBLE) NOT BETWEEN lowest AND highest
    UNION
    SELECT id, feature
    FROM (SELECT id, feature, text AS category FROM fields WHERE feature IN $choice_fields)
    ANTI JOIN model_categories USING (feature, category)
    UNION
    SELECT submission_id, 'sub_grade'
    FROM applications
    WHERE NOT starts_with(sub_grade, grade)
        AND EXISTS (FROM model_categories WHERE feature = 'sub_grade' AND starts_with(category, grade))
)
SELECT
    submission_id,
    count(feature) = 0 AS is_valid,
    count(feature)::INTEGER AS n_failed,
    coalesce(string_agg(feature, ',' ORDER BY feature), '') AS failed_fields
FROM $submissions
LEFT JOIN failures USING (submission_id)
GROUP BY submission_id
