-- The prepared cells with one column per possible feature; a dropped one is null.
FROM (SELECT id, is_fitted, feature, value FROM $prepared_cells)
PIVOT (any_value(value) FOR feature IN (
    loan_amnt, funded_amnt, funded_amnt_inv, term, int_rate, installment, grade, sub_grade, emp_title, emp_length,
    home_ownership, annual_inc, verification_status, issue_d, pymnt_plan, listing_url, loan_desc, purpose, title,
    zip_code, addr_state, dti, delinq_2yrs, earliest_cr_line, inq_last_6mths, mths_since_last_delinq,
    mths_since_last_record, open_acc, pub_rec, revol_bal, revol_util, total_acc, initial_list_status,
    collections_12_mths_ex_med, policy_code, application_type, annual_inc_joint, dti_joint, verification_status_joint,
    acc_now_delinq, tot_coll_amt, tot_cur_bal, open_il_12m, il_util, bc_util, mo_sin_old_rev_tl_op, mort_acc,
    mths_since_recent_inq, num_sats, pct_tl_nvr_dlq, pub_rec_bankruptcies, tax_liens, tot_hi_cred_lim,
    disbursement_method, settlement_amount, hardship_amount, income_to_loan_ratio, installment_to_income_ratio
))
