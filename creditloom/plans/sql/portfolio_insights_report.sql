WITH book AS $labelled_loans,
series AS (
    WITH series AS (SELECT 'income' AS name, annual_inc AS number FROM book)
    SELECT name, coalesce(number, median) AS number FROM series JOIN $quantiles USING (name)
),
clipped AS (
    SELECT name AS feature, least(greatest(number, p01), p99) AS number FROM series JOIN $quantiles USING (name)
),
commonest_grade AS (SELECT category FROM $frequency_maps WHERE feature = 'grade' AND is_mode),
binned AS (SELECT *, 50 AS bins FROM clipped WHERE number <= 270000)
SELECT
    'grade' AS section,
    item,
    count(*) AS n,
    100 * avg(is_default) AS default_pct,
    NULL AS lower_inr,
    NULL AS upper_inr
FROM (SELECT is_default, coalesce(grade, (FROM commonest_grade)) AS item FROM book)
GROUP BY item
UNION ALL
SELECT feature, bin::VARCHAR, n, NULL, lower_edge * 83, upper_edge * 83 FROM $histograms
