-- Equal-width bins, the empty ones included, of the enclosing query's binned(feature, number, bins).
WITH ranges AS (
    SELECT feature, bins, min(number) AS low, max(number) AS high FROM binned WHERE number IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT
        feature,
        IF(low = high, 0, least(floor(((number - low) * bins) / (high - low)), bins - 1)) AS bin,
        count(*) AS n
    FROM binned
    JOIN ranges USING (feature, bins)
    WHERE number IS NOT NULL
    GROUP BY ALL
)
SELECT
    feature,
    bin::INTEGER AS bin,
    low + bin * (high - low) / bins AS lower_edge,
    low + (bin + 1) * (high - low) / bins AS upper_edge,
    coalesce(n, 0) AS n,
    low = high AS is_constant
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)
LEFT JOIN counts USING (feature, bin)
