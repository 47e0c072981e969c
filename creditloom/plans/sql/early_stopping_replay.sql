WITH inputs AS $loan_inputs,
margins AS (
    SELECT is_default, tree_id, sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_id) AS margin
    FROM $leaves_reached
    JOIN $labelled_loans ON id = loan_id
),
losses AS (
    SELECT
        CAST(row_number() OVER (ORDER BY tree_id) AS INTEGER) AS round,
        avg(ln(1 + exp(IF(is_default = 1, -margin, margin)))) AS log_loss
    FROM margins
    GROUP BY tree_id
),
progress AS (SELECT *, (min({'loss': log_loss, 'trees': round}) OVER (ORDER BY round)).trees AS best FROM losses),
stopped AS (SELECT *, coalesce(min(round) FILTER (round = best + 30) OVER (), max(round) OVER ()) AS stop FROM progress)
SELECT round, log_loss, round <= stop AS was_run, round = max(best) FILTER (round = stop) OVER () AS is_best
FROM stopped
