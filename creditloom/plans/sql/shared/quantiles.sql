-- Interpolated quantiles of the enclosing query's series(name, number), by linear steps from the lower neighbour.
WITH ranked AS (
    SELECT
        name,
        number,
        coalesce(lead(number) OVER in_order, number) - number AS step,
        row_number() OVER in_order - 1 AS place,
        count(*) OVER (PARTITION BY name) - 1 AS last_place
    FROM series
    WHERE number IS NOT NULL
    WINDOW in_order AS (PARTITION BY name ORDER BY number)
),
found AS (
    SELECT name, pct, number + step * (pct / 100 * last_place - place) AS value
    FROM (SELECT *, unnest([1, 25, 50, 75, 99]) AS pct FROM ranked)
    WHERE place = floor(pct / 100 * last_place)
)
FROM found PIVOT (any_value(value) FOR pct IN (1 AS p01, 25 AS q1, 50 AS median, 75 AS q3, 99 AS p99))
