WITH binned AS (
    SELECT column_name AS feature, number, 50 AS bins
    FROM $loan_cells
    WHERE column_name IN ('loan_amnt', 'int_rate', 'installment', 'dti')
)
SELECT feature, bin, lower_edge, upper_edge, n FROM $histograms WHERE bin = 0 OR NOT is_constant
