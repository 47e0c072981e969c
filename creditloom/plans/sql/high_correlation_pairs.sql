SELECT *, CAST(row_number() OVER (ORDER BY round(correlation, 9) DESC, feature_a, feature_b) AS INTEGER) AS position
FROM $correlations
WHERE feature_a < feature_b AND abs(correlation) > 8e-1
