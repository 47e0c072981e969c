"""Check reports against hand-calculated values for six loans and a model of two decision stumps.

The odds of default are 1/4 for an interest rate up to 10% and 1 above it, multiplied by 1/4 for grade A and by 4
otherwise. The resulting probabilities are 1/17, 1/5, 1/2 and 4/5. Both the data and the model are synthetic.
"""

import math

import pytest

from creditloom.cli import discover_jobs
from tests.support.tables import add_file, make_timestamp

LN4 = math.log(4)

LOAN_FIELDS = (
    "loan_id",
    "member_id",
    "grade",
    "sub_grade",
    "int_rate",
    "loan_amnt",
    "open_acc",
    "loan_status",
)
LOANS = [
    (1, 1, "A", "A1", 5.0, 170.0, 2, "Fully Paid"),  # pd 1/17
    (2, 1, "A", "A2", 12.0, 100.0, 10, "Charged Off"),  # pd 1/5
    (3, 2, "B", "B1", 10.0, 200.0, 10, "Fully Paid"),  # pd 1/2
    (4, 2, "B", "B1", 14.0, 300.0, 10, "Charged Off"),  # pd 4/5
    (5, None, "B", None, 40.0, 100.0, None, "In Grace Period"),  # pd 4/5
    (
        6,
        3,
        "Z",
        None,
        math.nan,
        None,
        2,
        None,
    ),  # pd 1/17: unseen grade defaults to A, missing rate is imputed as 8
]
APPLICATION_FIELDS = (
    "submission_id",
    "application_id",
    "grade",
    "int_rate",
    "loan_amnt_inr",
)
APPLICATIONS = [
    (1, 1, "B", 31.0, 100_000.0),  # pd 4/5
    (1, 1, "B", 31.0, 100_000.0),
    (2, 1, None, None, 170_000.0),  # pd 1/17
    (3, 2, "Q", 11.0, None),  # pd 1/5
    (4, 3, "B", 6.0, 200_000.0),  # pd 1/2
]


def make_stump(tree_id, feature, threshold, leaf_values):
    structure = {
        "split_gain": [1.0],
        "left_child": [-1],
        "right_child": [-2],
        "leaf_count": [1, 1],
    }
    return structure | {
        "tree_id": tree_id,
        "split_feature": [feature],
        "threshold": [threshold],
        "leaf_value": leaf_values,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    rate = {
        "feature": "int_rate",
        "kind": "number",
        "fill_value": 8.0,
        "lower_limit": 6.0,
        "upper_limit": 30.0,
    }
    grade = {
        "feature": "grade",
        "kind": "text",
        "fill_value": 0.5,
        "default_category": "A",
    }
    unused = {"feature": "mort_acc", "kind": "number", "fill_value": 1.0}
    add_file(
        folder,
        "model_features",
        [row | {"feature_index": i} for i, row in enumerate([rate, grade, unused])],
    )
    add_file(
        folder,
        "model_categories",
        [grade | {"category": c, "frequency": f} for c, f in zip("AB", (0.25, 0.75))],
    )
    add_file(
        folder,
        "model_trees",
        [
            make_stump(1, "int_rate", 10.0, [-LN4, 0.0]),
            make_stump(2, "grade", 0.5, [-LN4, LN4]),
        ],
    )
    add_file(folder, "loans", [dict(zip(LOAN_FIELDS, loan)) for loan in LOANS])
    add_file(
        folder,
        "applications",
        [
            dict(zip(APPLICATION_FIELDS, row), received_at=make_timestamp(0))
            for row in APPLICATIONS
        ],
    )
    return str(folder)


@pytest.fixture
def check(spark, folder):
    """Return a helper that runs a job, filters by ``where``, selects ``columns`` and asserts the expected rows."""

    def assert_job_output(job_name, columns, expected, where="true", **options):
        df = (
            discover_jobs()[job_name](spark, folder, **options)
            .filter(where)
            .select(*columns.split())
        )
        assert [tuple(row) for row in df.orderBy(*df.columns).collect()] == [
            pytest.approx(row) for row in expected
        ]

    return assert_job_output


def test_statuses_grades_and_top_categories(check):
    statuses = [
        (1, "Charged Off", 40, 1, 1),
        (2, "Fully Paid", 40, 0, 0),
        (3, "In Grace Period", 20, 0, 1),
    ]
    check(
        "loan_status_distribution",
        "position loan_status pct is_default is_bad",
        statuses,
    )
    grades = [("A", 1 / 2, 1, 1 / 3), ("B", 1 / 3, 2 / 3, 1 / 3), ("Z", 0, 0, 1 / 3)]
    check("grade_risk_gap_report", "grade default_rate ratio_to_a overall_rate", grades)
    check(
        "top_categories",
        "position feature category n_loans",
        [(1, "grade", "B", 3), (2, "grade", "A", 2)],
        top=2,
    )


def test_default_rates_by_segment_and_by_any_column(check):
    segments = [("A", 50, 1), ("B", 200 / 3, 2), ("Z", None, None)]
    check(
        "default_rate_by_segment",
        "category default_pct position",
        segments,
        min_loans=2,
    )
    rates = [
        ("grade", 1, "A", 50),
        ("grade", 2, "B", 200 / 3),
        ("open_acc", 1, "10", 200 / 3),
        ("open_acc", 2, "2", 0),
    ]
    columns = "feature position category default_pct"
    check(
        "default_rate_by_any_column",
        columns,
        [*rates, ("sub_grade", 1, "B1", 50)],
        min_loans=2,
    )
    sub_grade_rates = [
        ("sub_grade", 1, "A1", 0),
        ("sub_grade", 2, "A2", 100),
        ("sub_grade", 3, "B1", 50),
    ]
    check(
        "default_rate_by_any_column",
        columns,
        sub_grade_rates,
        "feature = 'sub_grade'",
        min_loans=1,
    )


def test_box_statistics_and_histograms(check):
    box_stats = [("all", 5, 10, 12, 14, 5, 14, 1), ("bad", 3, 13, 14, 27, 12, 40, 0)]
    box_stats += [("good", 2, 6.25, 7.5, 8.75, 5, 10, 0)]
    check(
        "box_statistics",
        "segment n q1 median q3 whisker_low whisker_high n_high",
        box_stats,
        "feature = 'int_rate'",
    )
    bins = [
        ("int_rate", 5, 22.5, 4),
        ("int_rate", 22.5, 40, 1),
        ("loan_amnt", 100, 200, 3),
        ("loan_amnt", 200, 300, 2),
    ]
    check("numeric_histograms", "feature lower_edge upper_edge n", bins, bins=2)


def test_key_drivers(check):
    expected = [("grade", "A", 2, 50), ("grade", "B", 3, 100 / 3), ("grade", "Z", 1, 0)]
    expected += [("loan_amnt", "0", 3, 60), ("loan_amnt", "1", 2, 40)]
    expected += [
        ("status", "Charged Off", 2, 40),
        ("status", "Fully Paid", 2, 40),
        ("status", "In Grace Period", 1, 20),
    ]
    expected += [("target", "0", 4, 200 / 3), ("target", "1", 2, 100 / 3)]
    check("key_driver_report", "section item n pct", expected, bins=2)


def test_profiling_variance_screening_and_winsorization(check):
    stats = [
        ("grade", 6, 0, None, None, None),
        ("int_rate", 5, 100 / 6, 16.2, math.sqrt(188.2), 12),
    ]
    predicate = "column_name IN ('grade', 'int_rate')"
    check(
        "profile_loan_table",
        "column_name n_present missing_pct mean std median",
        stats,
        predicate,
    )
    columns = "population_variance sample_variance drop_population drop_sample"
    variances = [(15.36, 19.2, True, False)]
    check(
        "low_variance_screen",
        columns,
        variances,
        "column_name = 'open_acc'",
        min_variance=16.0,
    )
    check("winsorize_outliers", "loan_id loan_amnt", [(4, 296)], "n_clipped > 0")


def test_missing_values_types_and_correlations(check):
    missing_stats = [("int_rate", 1, 100 / 6), ("sub_grade", 2, 100 / 3)]
    predicate = "column_name IN ('grade', 'sub_grade', 'int_rate')"
    check(
        "missing_value_ranking",
        "column_name n_missing missing_pct",
        missing_stats,
        predicate,
        top=72,
    )
    verdicts = [
        ("dti", "all_null"),
        ("loan_status", "leakage"),
        ("member_id", "id"),
        ("sub_grade", "keep"),
    ]
    check(
        "screen_columns",
        "column_name verdict",
        verdicts,
        f"column_name IN {tuple(dict(verdicts))}",
    )
    check(
        "narrow_column_types",
        "min_value max_value narrow_type",
        [(2, 10, "tinyint")],
        "column_name = 'open_acc'",
    )
    # For loans 1-4, deviations from the mean are -5.25, 1.75, -0.25, 3.75 (int_rate) and -6, 2, 2, 2 (open_acc).
    pair = ("int_rate", "open_acc", 42 / math.sqrt(44.75 * 48))
    check("high_correlation_pairs", "feature_a feature_b correlation", [pair])
    groups = [("int_rate", "int_rate", True), ("open_acc", "int_rate", False)]
    check(
        "redundant_feature_groups",
        "feature representative keep",
        groups,
        "group_size > 1",
    )


def test_labels_weights_and_extracts(check):
    check(
        "label_and_ratio_features",
        "loan_id is_default",
        [(2, 1), (4, 1), (5, 0)],
        "is_bad = 1",
    )
    # The test and validation splits each take one loan per class, leaving two non-default loans for training.
    check("class_weights", "is_default share balanced_weight", [(0, 1, 1)])
    check(
        "first_loans_extract",
        "position loan_id loan_amnt",
        [(1, 1, 170), (2, 2, 100)],
        size=2,
    )


def test_encodings(check):
    frequencies = [("A1", 1, False), ("A2", 1, False), ("B1", 4, True)]
    check(
        "category_frequency_maps",
        "category n is_mode",
        frequencies,
        "feature = 'sub_grade'",
    )
    columns = "loan_id grade_rank sub_grade_rank grade_step sub_grade_step"
    predicate = "loan_id IN (4, 6)"
    check(
        "ordinal_encode_grades",
        columns,
        [(4, 1, 2, 2, 6), (6, 2, None, 4, 17)],
        predicate,
    )
    # Loan 6's amount is imputed with the median, after which the 99th percentile is 295.
    columns = "loan_id grade sub_grade loan_amnt int_rate"
    check(
        "prepare_loans_sorted_ordinal",
        columns,
        [(4, 1, 2, 295, 14), (6, 2, 2, 170, 12)],
        predicate,
    )
    check(
        "prepare_loans_fixed_ordinal",
        columns,
        [(4, 2, 6, 295, 14), (6, 4, 6, 170, 12)],
        predicate,
    )
    check(
        "prepare_loans_all_frequency",
        columns,
        [(4, 1 / 2, 2 / 3, 295, 14), (6, 1 / 6, 2 / 3, 170, 12)],
        predicate,
    )
    encoded_applications = [
        (1, 2, 6, 295, 31),
        (2, 2, 6, 295, 12),
        (3, 4, 6, 170, 11),
        (4, 2, 6, 295, 6),
    ]
    check(
        "encode_applications_ordinal",
        "submission_id grade sub_grade loan_amnt int_rate",
        encoded_applications,
    )


def test_scores_and_decisions(check):
    loans = [
        (3, 0.5, 0, "Critical", 50),
        (4, 0.8, 1, "Critical", 120),
        (6, 1 / 17, 0, "Low", None),
    ]
    check(
        "score_loan_book",
        "loan_id pd predicted risk_class expected_loss",
        loans,
        "loan_id IN (3, 4, 6)",
    )
    decisions = [
        (1, 40_000, "Rejected"),
        (2, 5000, "Approved"),
        (3, None, "Approved"),
        (4, 50_000, "Rejected"),
    ]
    check(
        "score_applications",
        "submission_id expected_loss_inr decision",
        decisions,
        threshold=0.3,
    )
    check(
        "stream_latest_decisions",
        "submission_id n_submissions decision",
        [(2, 2, "Approved")],
        "application_id = 1",
    )
    columns = "n_submissions n_approved mean_pd amount_inr expected_loss_inr"
    check(
        "stream_daily_decision_totals",
        columns,
        [(2, 0, 0.65, 300_000, 90_000)],
        "risk_class = 'Critical'",
    )
    reasons = [(1, "grade", "int_rate", None), (4, "grade", None, None)]
    check(
        "stream_rejection_reasons",
        "submission_id reason_1 reason_2 reason_3",
        reasons,
        threshold=0.3,
    )


def test_form_category_options(check):
    sub_grades_by_grade = {
        "": ["A1", "A2", "B1"],
        "A": ["A1", "A2"],
        "B": ["B1"],
        "Z": ["A1", "A2", "B1"],
    }
    sub_grade_options = [
        ("sub_grade", grade, *option)
        for grade, names in sub_grades_by_grade.items()
        for option in enumerate(names, 1)
    ]
    grade_options = [
        ("grade", "", 1, "A"),
        ("grade", "", 2, "B"),
        ("grade", "", 3, "Z"),
    ]
    check(
        "form_category_options",
        "feature for_grade position category",
        grade_options + sub_grade_options,
    )


def test_expected_loss_by_borrower_grade_and_threshold(check):
    # The expected losses of the six loans are 5, 10, 50, 120, 40 and 0.
    borrowers = [(1, 2, 500, 170, 170 / 225, 4), (2, 1, 270, 15, 15 / 225, 2)]
    ranking_columns = (
        "position member_id exposure expected_loss loss_share riskiest_loan_id"
    )
    check("borrower_loss_ranking", ranking_columns, borrowers, top=2)
    grade_b = [("Critical", 3, 0.7, 210)]
    check(
        "portfolio_expected_loss",
        "risk_class n_loans mean_pd expected_loss",
        grade_b,
        "grade = 'B'",
    )
    columns = "approved_good approved_defaults rejected_good expected_loss default_loss"
    predicate = "threshold_pct = 30"
    check("threshold_backtest", columns, [(2, 1, 2, 15, 50)], predicate)
    columns = "n_approved n_rejected approved_amount_inr expected_loss_inr"
    check("approval_threshold_sweep", columns, [(2, 1, 170_000, 5000)], predicate)


def test_model_evaluation_metrics(check):
    check(
        "segment_ranking_metrics",
        "category roc_auc pr_auc",
        [("A", 1, 1), ("B", 0.75, 0.5), ("Z", None, None)],
    )
    points = [
        (1, 1, 1 / 2, 1 / 2),
        (1, 2, 1 / 3, 1 / 2),
        (2, 2, 1 / 2, 1),
        (2, 4, 1 / 3, 1),
    ]
    check(
        "ranking_curve_points",
        "true_positives false_positives precision recall",
        points,
    )
    metrics = [
        ("default_rate", 1 / 3),
        ("f1", 0.5),
        ("pr_auc", 0.5),
        ("roc_auc", 5.5 / 8),
    ]
    check("model_diagnostics_report", "item value", metrics, "section = 'metric'")
    class_metrics = [
        ("0", 0.75, 0.75, 4),
        ("1", 0.5, 0.5, 2),
        ("macro avg", 0.625, 0.625, 6),
    ]
    check(
        "classification_report",
        "label precision recall support",
        class_metrics,
        "label IN ('0', '1', 'macro avg')",
    )
    check(
        "single_feature_auc",
        "n_loans roc_auc pr_auc",
        [(5, 4 / 6, (1 / 2 + 2 / 3) / 2)],
        "feature = 'int_rate'",
    )
    # The likelihood at each boosting round is the product of the probabilities assigned to the true labels.
    losses = [
        -math.log(0.8**3 * 0.5**3) / 6,
        -math.log((16 / 17) ** 2 * 0.2 * 0.5 * 0.8 * 0.2) / 6,
    ]
    check(
        "early_stopping_replay",
        "round log_loss is_best",
        [(1, losses[0], True), (2, losses[1], False)],
    )


def test_model_input_provenance_and_validation(check):
    audit = [
        ("applications", "grade", 4, 0, 1, 1, 0, 0),
        ("applications", "int_rate", 4, 0, 1, 0, 0, 1),
    ]
    audit += [
        ("applications", "mort_acc", 4, 4, 0, 0, 0, 0),
        ("loans", "grade", 6, 0, 0, 1, 0, 0),
    ]
    audit += [
        ("loans", "int_rate", 6, 0, 1, 0, 1, 1),
        ("loans", "mort_acc", 6, 0, 6, 0, 0, 0),
    ]
    check(
        "model_input_audit",
        "source feature n_rows n_absent n_missing n_unseen n_below n_above",
        audit,
    )
    inputs = [
        ("grade", 1, 0.75, "given"),
        ("grade", 2, 0.25, "filled"),
        ("grade", 3, 0.25, "unseen"),
    ]
    inputs += [
        ("int_rate", 1, 30, "clipped"),
        ("int_rate", 2, 8, "filled"),
        ("int_rate", 3, 11, "given"),
    ]
    inputs += [("mort_acc", submission_id, 1, "absent") for submission_id in (1, 2, 3)]
    check(
        "application_feature_vectors",
        "feature submission_id value origin",
        inputs,
        "submission_id < 4",
    )
    check(
        "validate_applications",
        "submission_id failed_fields",
        [(3, "grade")],
        "NOT is_valid",
    )


def test_explanations(check):
    # A stump's contribution is the selected leaf value minus the mean of both leaf values.
    reasons = [("grade", 2, 2 / 3, LN4, 300_000), ("int_rate", 1, 1 / 3, LN4 / 2, 0)]
    columns = "feature n_rejections share mean_contribution amount_inr"
    check("rejection_reason_summary", columns, reasons, threshold=0.15)
    factors = [
        (1, "Grade", LN4, "Increases Risk"),
        (2, "Int Rate", -LN4 / 2, "Reduces Risk"),
    ]
    check(
        "explain_application_decisions",
        "position label contribution direction",
        factors,
        "submission_id = 4",
        top=2,
    )
    bars = [(1, "grade", 0, LN4), (2, None, -LN4 / 2, 0)]
    check(
        "application_waterfalls",
        "position feature bar_start bar_end",
        bars,
        "submission_id = 1",
        top=1,
    )
    ranking = [
        (1, "grade", LN4, 0, 1),
        (2, "int_rate", LN4 / 2, 0, 1),
        (3, "mort_acc", 0, 0, 0),
    ]
    columns = "position feature mean_abs_contribution mean_contribution split_count"
    check("global_contribution_ranking", columns, ranking)


def test_calibration_pools_non_monotonic_rates_and_works_without_loan_book(
    spark, check, folder, tmp_path
):
    # The observed default rates are 0/2, 1/1, 0/1 and 1/2.
    rates = [(1, 0.5, 25_000), (2, 0, 0), (3, 0.5, None), (4, 0.5, 50_000)]
    check(
        "calibrate_expected_loss",
        "submission_id calibrated_pd expected_loss_inr",
        rates,
        output=str(tmp_path),
    )
    add_file(
        tmp_path,
        "applications",
        [dict(zip(APPLICATION_FIELDS, APPLICATIONS[4]), received_at=make_timestamp(0))],
    )

    def get_calibrated_pd(**options):
        return (
            discover_jobs()["calibrate_expected_loss"](
                spark, str(tmp_path), bundle=folder, **options
            )
            .first()
            .calibrated_pd
        )

    assert get_calibrated_pd(calibration=f"{tmp_path}/calibration") == 0.5
    add_file(tmp_path, "loans", [])
    assert get_calibrated_pd() is None
    add_file(
        tmp_path, "loans", [dict(zip(LOAN_FIELDS, LOANS[index])) for index in (0, 3)]
    )
    assert get_calibrated_pd() == pytest.approx((1 / 2 - 1 / 17) / (4 / 5 - 1 / 17))


def test_drift(check):
    def compute_psi(loan_counts, application_counts):
        proportions = [
            [(n + 0.5) / (sum(counts) + len(counts) / 2) for n in counts]
            for counts in (loan_counts, application_counts)
        ]
        return sum((a - b) * math.log(a / b) for a, b in zip(*proportions))

    # After preprocessing, the loans' interest rates are 6, 8, 10, 12, 14 and 30, and each is a bin edge.
    drift = [
        ("grade", 0.5, 0.5, 2, 0),
        (
            "int_rate",
            80 / 6,
            55 / 4,
            7,
            compute_psi([1, 1, 1, 1, 1, 1, 0], [1, 1, 0, 1, 0, 1, 0]),
        ),
        ("mort_acc", 1, 1, 2, compute_psi([6, 0], [4, 0])),
        (
            "pd",
            (2 / 17 + 2.3) / 6,
            (1 / 17 + 1.5) / 4,
            5,
            compute_psi([2, 1, 1, 2, 0], [1, 1, 1, 1, 0]),
        ),
    ]
    check(
        "application_drift_report",
        "feature book_mean application_mean n_bins psi",
        drift,
    )
