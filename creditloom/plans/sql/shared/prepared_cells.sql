-- A preparation, step by step. The enclosing query names the recipe(name), gives inputs(id, feature, text) and
-- marks the rows to fit on with is_fitted. A fitted and an unfitted row may share an id.
WITH candidates AS (
    SELECT column_name AS feature, position, data_type = 'string' AS is_text
    FROM $loan_columns
    WHERE NOT is_id AND NOT is_outcome
    UNION ALL
    SELECT 'income_to_loan_ratio', 1000, false
    UNION ALL
    SELECT 'installment_to_income_ratio', 1001, false FROM recipe WHERE name = 'fixed_ordinal'
),
dense AS MATERIALIZED (
    SELECT *, IF(is_text, NULL, text)::DOUBLE AS number
    FROM inputs
    JOIN candidates USING (feature)
    WHERE feature IN (SELECT feature FROM inputs WHERE is_fitted GROUP BY feature HAVING 2 * count(text) >= count(*))
),
medians AS (WITH series AS (SELECT feature AS name, number FROM dense WHERE is_fitted) FROM $quantiles),
modes AS (
    SELECT feature, text AS commonest
    FROM dense
    WHERE is_fitted AND is_text AND text IS NOT NULL
    GROUP BY feature, text
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, text) = 1
),
filled AS MATERIALIZED (
    SELECT dense.* REPLACE (coalesce(text, commonest) AS text, coalesce(number, median) AS number), commonest
    FROM dense
    LEFT JOIN modes USING (feature)
    LEFT JOIN medians ON name = feature
),
limits AS (
    WITH series AS (
        SELECT feature AS name, number FROM filled WHERE is_fitted AND feature IN ('annual_inc', 'loan_amnt', 'dti')
    )
    SELECT name AS feature, p01 AS lower_limit, p99 AS upper_limit FROM $quantiles
),
codes AS (
    SELECT
        feature,
        text,
        IF(
            feature IN ('grade', 'sub_grade') AND (FROM recipe) = 'sorted_ordinal',
            row_number() OVER (PARTITION BY feature ORDER BY text) - 1,
            count(*) / sum(count(*)) OVER (PARTITION BY feature)
        ) AS code
    FROM filled
    WHERE is_fitted AND is_text
    GROUP BY feature, text
),
scales AS (FROM $fixed_scales WHERE (FROM recipe) = 'fixed_ordinal'),
encoded AS MATERIALIZED (
    SELECT
        id,
        is_fitted,
        f.feature,
        position,
        lower_limit,
        upper_limit,
        coalesce(least(greatest(number, lower_limit), upper_limit), step, others.other_step, own.code, fallback.code)
            AS value
    FROM filled f
    LEFT JOIN limits USING (feature)
    LEFT JOIN (SELECT DISTINCT feature, other_step FROM scales) others USING (feature)
    LEFT JOIN scales ON scales.feature = f.feature AND category = f.text
    LEFT JOIN codes own ON own.feature = f.feature AND own.text = f.text
    LEFT JOIN codes fallback ON fallback.feature = f.feature AND fallback.text = commonest
),
flat AS (
    SELECT feature
    FROM encoded
    WHERE is_fitted
    GROUP BY feature
    HAVING CASE (FROM recipe)
        WHEN 'sorted_ordinal' THEN var_pop(value) <= 1e-2
        WHEN 'all_frequency' THEN var_samp(value) < 1e-2 AND feature NOT IN $choice_fields AND feature <> 'title'
    END
)
FROM encoded ANTI JOIN flat USING (feature)
