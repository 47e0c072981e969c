-- One row per loan and column. The text of a double converts back to the very same double.
SELECT cells.*, columns.* EXCLUDE (column_name), IF(data_type = 'string', NULL, text)::DOUBLE AS number
FROM (
    FROM (SELECT loan_id AS id, is_default AS label, is_bad AS broad_label, COLUMNS(*)::VARCHAR FROM $labelled_loans)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id, label, broad_label))))
) cells
JOIN $loan_columns columns USING (column_name)
