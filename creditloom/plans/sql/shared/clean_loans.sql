-- The book with NaN as null.
SELECT
    CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)) THEN NULL ELSE COLUMNS(*) END
FROM loans
