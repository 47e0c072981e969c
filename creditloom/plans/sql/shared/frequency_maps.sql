-- The categories of every text feature after its gaps are filled with its mode.
WITH texts AS (SELECT column_name AS feature, text FROM $loan_cells WHERE data_type = 'string' AND NOT is_outcome),
modes AS (
    SELECT feature, text AS commonest
    FROM texts
    WHERE text IS NOT NULL
    GROUP BY feature, text
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, text) = 1
),
filled AS (
    SELECT feature, coalesce(text, commonest, 'Unknown') AS category, coalesce(text = commonest, true) AS is_mode
    FROM texts
    LEFT JOIN modes USING (feature)
)
SELECT feature, category, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS frequency, is_mode
FROM filled
GROUP BY feature, category, is_mode
