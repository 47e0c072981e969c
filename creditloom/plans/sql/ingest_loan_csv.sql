SELECT record_id, j.file_name, j.verdict, loan_id, loan_amnt, int_rate, open_acc, emp_title, loan_status
FROM $judged_records j
LEFT JOIN $typed_records USING (record_id)
