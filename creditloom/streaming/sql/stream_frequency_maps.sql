SELECT * FROM $frequency_maps WHERE feature IN $choice_fields OR feature IN ('title', 'emp_title')
