-- Each exported loan's newest accepted record.
FROM $typed_records
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY exported_at DESC, record_id DESC) = 1
