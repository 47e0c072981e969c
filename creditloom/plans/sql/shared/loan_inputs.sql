-- One row per loan and column or ratio, as text.
FROM (SELECT loan_id AS id, COLUMNS(*)::VARCHAR FROM $labelled_loans)
UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (id))))
