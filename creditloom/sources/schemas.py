"""Declared schemas and column roles for the input tables."""

from collections.abc import Mapping

LABEL = "is_default"
ID_COLUMNS = ("loan_id", "member_id")

# Lineage metadata added by this library's jobs. Like IDs, these are never used as features.
BOOKKEEPING_COLUMNS = ("action", "record_id", "file_name", "exported_at")

# Known only after origination, so using them as features would cause target leakage.
OUTCOME_COLUMNS = (
    "collection_recovery_fee",
    "debt_settlement_flag",
    "last_credit_pull_d",
    "last_pymnt_amnt",
    "last_pymnt_d",
    "loan_status",
    "out_prncp",
    "out_prncp_inv",
    "recoveries",
    "total_pymnt",
    "total_pymnt_inv",
    "total_rec_int",
    "total_rec_late_fee",
    "total_rec_prncp",
)

# Loan table columns, in CSV export field order.
LOAN_SCHEMA = """
    loan_id bigint, member_id bigint, loan_amnt double, funded_amnt double, funded_amnt_inv double,
    term string, int_rate double, installment double, grade string, sub_grade string, emp_title string,
    emp_length string, home_ownership string, annual_inc double, verification_status string, issue_d string,
    loan_status string, pymnt_plan string, listing_url string, loan_desc string, purpose string, title string,
    zip_code string, addr_state string, dti double, delinq_2yrs int, earliest_cr_line string,
    inq_last_6mths int, mths_since_last_delinq int, mths_since_last_record int, open_acc int, pub_rec int,
    revol_bal double, revol_util double, total_acc int, initial_list_status string, out_prncp double,
    out_prncp_inv double, total_pymnt double, total_pymnt_inv double, total_rec_prncp double,
    total_rec_int double, total_rec_late_fee double, recoveries double, collection_recovery_fee double,
    last_pymnt_d string, last_pymnt_amnt double, last_credit_pull_d string, collections_12_mths_ex_med int,
    policy_code int, application_type string, annual_inc_joint double, dti_joint double,
    verification_status_joint string, acc_now_delinq int, tot_coll_amt int, tot_cur_bal double,
    open_il_12m int, il_util double, bc_util double, mo_sin_old_rev_tl_op int, mort_acc int,
    mths_since_recent_inq int, num_sats int, pct_tl_nvr_dlq double, pub_rec_bankruptcies int, tax_liens int,
    tot_hi_cred_lim double, disbursement_method string, debt_settlement_flag string,
    settlement_amount double, hardship_amount double
"""
LOAN_COLUMNS: Mapping[str, str] = dict(
    field.split() for field in LOAN_SCHEMA.split(",")
)

# Strings that are parsed as null in CSV input.
NULL_TOKENS = ("", "n/a", "N/A", "NA", "NaN", "NULL")

RECORD_SCHEMA = "record_id bigint, file_name string, record_no int, exported_at timestamp, record_text string"

APPLICATION_SCHEMA = """
    submission_id bigint, application_id bigint, submitted_at timestamp, received_at timestamp,
    loan_amnt_inr double, annual_inc_inr double, installment_inr double, revol_bal_inr double,
    int_rate double, dti double, revol_util double, open_acc int, total_acc int, delinq_2yrs int,
    inq_last_6mths int, pub_rec int, pub_rec_bankruptcies int, tax_liens int, term string, grade string,
    sub_grade string, emp_length string, home_ownership string, verification_status string, purpose string,
    application_type string, disbursement_method string, initial_list_status string
"""
