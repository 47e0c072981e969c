SELECT
    loan_id,
    nullif(count(emp_title) OVER (PARTITION BY emp_title), 0) / count(emp_title) OVER () AS emp_title_freq,
    nullif(count(title) OVER (PARTITION BY title), 0) / count(title) OVER () AS title_freq,
    nullif(count(zip_code) OVER (PARTITION BY zip_code), 0) / count(zip_code) OVER () AS zip_code_freq,
    nullif(count(loan_desc) OVER (PARTITION BY loan_desc), 0) / count(loan_desc) OVER () AS loan_desc_freq
FROM loans
