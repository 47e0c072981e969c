-- The deployed model's input for the enclosing query's inputs(id, feature, text).
WITH given AS (
    SELECT
        id,
        f.*,
        i.feature IS NULL AS is_absent,
        text,
        IF(kind = 'number', text, NULL)::DOUBLE AS number,
        listed.frequency,
        coalesce(fallback.frequency, 0) AS fallback
    FROM (SELECT *, unnest((SELECT list(DISTINCT id) FROM inputs)) AS id FROM model_features) f
    LEFT JOIN inputs i USING (id, feature)
    LEFT JOIN model_categories listed ON listed.feature = f.feature AND listed.category = text
    LEFT JOIN model_categories fallback ON fallback.feature = f.feature AND fallback.category = default_category
)
SELECT
    id,
    feature,
    feature_index,
    text,
    CASE
        WHEN kind = 'number' THEN least(greatest(coalesce(number, fill_value), lower_limit), upper_limit)
        WHEN is_absent THEN fill_value
        ELSE coalesce(frequency, fallback)
    END AS value,
    CASE
        WHEN is_absent THEN 'absent'
        WHEN text IS NULL THEN 'filled'
        WHEN kind = 'text' AND frequency IS NULL THEN 'unseen'
        WHEN number < lower_limit THEN 'below'
        WHEN number > upper_limit THEN 'above'
        ELSE 'given'
    END AS origin
FROM given
