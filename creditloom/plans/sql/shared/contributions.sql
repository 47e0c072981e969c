-- Shapley values of the enclosing query's inputs. A row's pattern marks the conditions of a leaf that it meets.
-- Over a leaf's other features, the product of (share + met * x) has as its k-th coefficient the leaf's chance
-- summed over all sets of k known features, which then takes the Shapley weight of that size.
WITH vectors AS MATERIALIZED (SELECT id, feature, value FROM $feature_values),
conditions AS MATERIALIZED $leaf_conditions,
patterns AS MATERIALIZED (
    SELECT id, leaf_id, bit_or(IF(value > above AND value <= up_to, bit, 0)) AS pattern
    FROM vectors
    JOIN conditions USING (feature)
    GROUP BY ALL
),
factors AS (
    SELECT
        *,
        (pattern & bit <> 0)::DOUBLE AS met,
        list([share, met]) OVER (
            PARTITION BY leaf_id, pattern ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS other_factors
    FROM (SELECT DISTINCT leaf_id, pattern FROM patterns)
    JOIN conditions USING (leaf_id)
),
polynomials AS (
    SELECT
        *,
        list_reduce(
            list_prepend([1::DOUBLE], other_factors),
            lambda p, f: list_transform(list_append(p, 0), lambda c, k: c * f[1] + coalesce(p[k - 1], 0) * f[2])
        ) AS chances
    FROM factors
),
parts AS (
    SELECT
        leaf_id,
        pattern,
        feature,
        leaf_value * (met - share) * list_sum(list_transform(
            chances, lambda chance, k: chance * gamma(k) * gamma(len(chances) - k + 1) / gamma(len(chances) + 1)
        )) AS part
    FROM polynomials
),
totals AS (SELECT id, feature, sum(part) AS total FROM patterns JOIN parts USING (leaf_id, pattern) GROUP BY ALL)
SELECT id, feature, coalesce(total, 0) AS contribution FROM vectors LEFT JOIN totals USING (id, feature)
