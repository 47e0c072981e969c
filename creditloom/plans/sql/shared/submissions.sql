-- Every submitted form once, with NaN as null.
SELECT DISTINCT ON (submission_id)
    CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL ELSE COLUMNS(*) END
FROM applications
