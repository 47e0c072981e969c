-- The form's ten choice fields.
'term', 'grade', 'sub_grade', 'emp_length', 'home_ownership', 'verification_status', 'purpose', 'application_type',
'disbursement_method', 'initial_list_status'
