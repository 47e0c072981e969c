-- The book's columns with their places, types and roles.
SELECT
    column_name,
    CAST(row_number() OVER () AS INTEGER) AS position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    column_name IN ('loan_id', 'member_id') AS is_id,
    column_name IN (
        'collection_recovery_fee', 'debt_settlement_flag', 'last_credit_pull_d', 'last_pymnt_amnt', 'last_pymnt_d',
        'loan_status', 'out_prncp', 'out_prncp_inv', 'recoveries', 'total_pymnt', 'total_pymnt_inv', 'total_rec_int',
        'total_rec_late_fee', 'total_rec_prncp'
    ) AS is_outcome,
    data_type <> 'string' AND NOT is_id AS is_measure
FROM (DESCRIBE loans)
