SELECT
    submission_id,
    by_size AS position,
    feature,
    array_to_string(
        list_transform(regexp_extract_all(replace(feature, '_', ' '), '[a-z]+|.'), lambda w: upper(w[1]) || w[2:]), ''
    ) AS label,
    contribution,
    IF(contribution >= 0, 'Increases Risk', 'Reduces Risk') AS direction
FROM $explained_submissions
WHERE by_size <= 10
