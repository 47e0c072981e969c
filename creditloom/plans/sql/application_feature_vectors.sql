WITH inputs AS $submission_inputs
SELECT id AS submission_id, feature, feature_index, value, IF(origin IN ('below', 'above'), 'clipped', origin) AS origin
FROM $feature_values
