"""A small synthetic dataset covering the edge cases that the schemas allow."""

import math
from pathlib import Path
from random import Random

from creditloom.functions.credit import ARREARS_STATUSES, DEFAULT_STATUSES
from creditloom.models.trees import Tree
from creditloom.operators.forms import CHOICE_FIELDS, FIELD_RANGES
from creditloom.sources.schemas import LOAN_COLUMNS, NULL_TOKENS
from tests.support.tables import add_file, make_timestamp, make_record, record_text

# Strings that break naive quoting, and characters that sort differently in UTF-16 and code point order.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "it's",
    'a ""b"", c',
    "back\\slash",
    "${spark.master}",
    "two\nlines",
    "Ａ",
    "\U0001f600",
    "é",
]
TYPICAL_CATEGORIES = {
    "term": [" 36 months", " 60 months", "36 months"],
    "grade": ["A", "A", "B", "G", "a", "A1", "Unknown"],
    "sub_grade": ["A1", "A2", "B4", "G5", "Z9"],
    "emp_length": ["< 1 year", "1 year", "7 years", "10+ years", "Unknown"],
    "title": ["Debt consolidation", "Car", "car"],
    "loan_status": [
        *DEFAULT_STATUSES,
        *ARREARS_STATUSES,
        "charged off",
        *["Fully Paid", "Current"] * 3,
    ],
}
NUMERIC_FEATURES = {
    "loan_amnt": (9000.0, 1000.0, 30000.0),
    "funded_amnt": (9000.0, None, None),
    "annual_inc": (10.0, 20000.0, None),
    "dti": (15.0, None, 30.0),
    "int_rate": (12.0, None, None),
    "inq_last_6mths": (1.0, None, None),
    "mort_acc": (9.0, 0.0, 4.0),
    "income_to_loan_ratio": (5.0, None, None),
    "tax_liens": (0.0, None, None),
}
DEFAULT_CATEGORIES = {
    "grade": "A",
    "sub_grade": "unlisted",
    "term": None,
    "title": "Car",
    "addr_state": "x",
}


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all tables, splitting each non-model table across three files."""
    rng = Random(7)
    loans = make_edge_case_loans(rng, 300)
    tables = {
        "loans": loans,
        "loan_csv_records": _make_csv_records(rng, loans),
        "applications": make_edge_case_applications(rng),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for start in range(3):
            add_file(data_dir, table, rows[start::3])
    write_edge_case_model(data_dir)


def make_edge_case_loans(rng: Random, n: int) -> list[dict]:
    """Generate loans with nulls, NaNs, extreme IDs and values, a skewed member ID and boundary cases for every rule."""
    loans = []
    for index in range(n):
        loan = {
            column: _value(rng, column, dtype) for column, dtype in LOAN_COLUMNS.items()
        }
        amount = _maybe_missing(
            rng, rng.choice([0.0, -0.00001, *[rng.uniform(500, 40000)] * 30])
        )
        loan |= {
            "loan_id": [index, -index, 2**62 + index][index % 3],
            "member_id": rng.choice([7, 7, None, index, index, index // 2]),
            "loan_amnt": amount,
            "funded_amnt": amount and amount + rng.gauss(0, 6500),
            "annual_inc": _maybe_missing(
                rng, rng.choice([0.0, *[rng.lognormvariate(11, 1.2)] * 40])
            ),
            "emp_title": rng.choice(["Teacher", f"job {index}", loan["emp_title"]]),
            "listing_url": f"listing/{index}",
            "loan_desc": None,
            "pymnt_plan": "yn"[index % 2],
            "policy_code": 1,
            "pct_tl_nvr_dlq": 0.1,
            "total_acc": 127 if index == 0 else loan["total_acc"],
            "recoveries": 1e39 if index == 0 else loan["recoveries"],
            "il_util": rng.random() if index % 2 else math.nan,
            "bc_util": None if index % 2 else rng.random(),
            "settlement_amount": 5.0 if index == 1 else None,
            "hardship_amount": math.nan,
        }
        loan["funded_amnt_inv"] = loan["funded_amnt"] and -loan[
            "funded_amnt"
        ] + rng.gauss(0, 8000)
        loans.append(loan)
    return loans


def make_edge_case_applications(rng: Random) -> list[dict]:
    """Generate applications with boundary values, out-of-range values and tied timestamps.

    Duplicates of a single submission make up a third of the rows.
    """
    applications = []
    for index in range(80):
        application = {field: _value(rng, field, "string") for field in CHOICE_FIELDS}
        for field, (low, high) in FIELD_RANGES.items():
            value = rng.choice(
                [low, high, low - 6, high + 1, 0, *[rng.randint(low, high // 2)] * 25]
            )
            is_integer = LOAN_COLUMNS.get(field) == "int"
            application[field] = _maybe_missing(
                rng, value if is_integer else float(value)
            )
        application |= {
            "submission_id": index,
            "application_id": rng.choice([1, index, index // 3]),
            "submitted_at": rng.choice(
                [None, make_timestamp(23.99), make_timestamp(24), make_timestamp(index)]
            ),
            "received_at": make_timestamp(100 + index),
        }
        applications.append(application)
    return applications + applications[:10] + applications[:1] * 45


def write_edge_case_model(data_dir: Path) -> None:
    """Write a model with null clipping bounds, unknown default categories, a large codebook and an unused feature."""
    rng = Random(11)
    features = [
        {
            "feature": name,
            "kind": "number",
            "fill_value": fill,
            "lower_limit": lower,
            "upper_limit": upper,
        }
        for name, (fill, lower, upper) in NUMERIC_FEATURES.items()
    ]
    features += [
        {
            "feature": name,
            "kind": "text",
            "fill_value": 0.5,
            "default_category": category,
        }
        for name, category in DEFAULT_CATEGORIES.items()
    ]
    known_categories = {
        name: [*_get_typical_categories(name)[:-1], *EDGE_CASE_STRINGS[::2]]
        for name in DEFAULT_CATEGORIES
    }
    known_categories["title"] += [f"title {index}" for index in range(200)]
    categories = [
        {"feature": name, "category": category, "frequency": rng.random()}
        for name, values in known_categories.items()
        for category in dict.fromkeys(values)
    ]
    typical_values = {
        row["feature"]: row["fill_value"]
        for row in features
        if row["feature"] != "tax_liens"
    }
    typical_values |= {"annual_inc": 60000.0, "mort_acc": 3.0}
    trees = [
        generate_tree(rng, 10 * n_splits, typical_values, n_splits)
        for n_splits in (12, 1, 5, 30, 9, 20)
    ]
    add_file(
        data_dir,
        "model_features",
        [row | {"feature_index": i} for i, row in enumerate(features)][::-1],
    )
    add_file(data_dir, "model_categories", categories)
    add_file(data_dir, "model_trees", [tree._asdict() for tree in trees])


def generate_tree(
    rng: Random,
    tree_id: int,
    typical_values: dict[str, float],
    n_splits: int,
    chain: bool = False,
) -> Tree:
    """Generate a random tree with thresholds around ``typical_values``. With ``chain``, its depth is ``n_splits``."""
    children = {"left": [0] * n_splits, "right": [0] * n_splits}
    open_slots = [(side, 0) for side in children]
    for split in range(1, n_splits):
        side, parent = open_slots.pop(
            rng.choice([-1, -2]) if chain else rng.randrange(len(open_slots))
        )
        children[side][parent] = split
        open_slots += [(side, split) for side in children]
    for leaf, (side, parent) in enumerate(open_slots):
        children[side][parent] = -leaf - 1
    features = rng.choices(list(typical_values), k=n_splits)
    return Tree(
        tree_id,
        split_feature=features,
        threshold=[
            typical_values[feature] * rng.choice([1, rng.uniform(0.3, 1.7)])
            for feature in features
        ],
        split_gain=[rng.random() for _ in features],
        left_child=children["left"],
        right_child=children["right"],
        leaf_value=[rng.gauss(-0.15, 0.5) for _ in open_slots],
        leaf_count=[rng.randint(1, 500) for _ in open_slots],
    )


def _get_typical_categories(column: str) -> list[str]:
    return TYPICAL_CATEGORIES.get(column, ["x", "x", "x", "y", "z"])


def _maybe_missing(rng: Random, value: object) -> object:
    missing_values = [None, math.nan] if isinstance(value, float) else [None]
    return rng.choice(missing_values) if rng.random() < 0.12 else value


def _value(rng: Random, column: str, dtype: str) -> object:
    if dtype == "string":
        return _maybe_missing(
            rng,
            rng.choice(
                EDGE_CASE_STRINGS
                if rng.random() < 0.15
                else _get_typical_categories(column)
            ),
        )
    if dtype == "int":
        return _maybe_missing(rng, rng.randint(-1, 6))
    return _maybe_missing(
        rng, rng.choice([-0.0, 0.0, -1.0, 999.0, *[round(rng.gauss(15, 6), 2)] * 40])
    )


def _format_csv_field(rng: Random, value: object) -> str:
    if value is None or value != value:
        text = rng.choice(NULL_TOKENS)
    else:
        text = f"{value:.5f}" if isinstance(value, float) else str(value)
    needs_quotes = any(char in text for char in ',"\n') or rng.random() < 0.01
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _make_csv_records(rng: Random, loans: list[dict]) -> list[dict]:
    ids = [loan["loan_id"] for loan in loans[:25]] + list(range(1000, 1025)) + [3] * 25
    exported_loans = [
        loan | {"loan_id": rng.choice(ids)} for loan in make_edge_case_loans(rng, 120)
    ]
    texts = [
        ",".join(_format_csv_field(rng, value) for value in loan.values())
        for loan in exported_loans
    ]
    # Deliberately invalid records, plus valid ones that only look malformed.
    texts += [
        None,
        "",
        " ",
        "Total: 120",
        texts[0],
        texts[1][:90],
        texts[2] + ",extra",
        record_text(),
    ]
    texts += [
        record_text(loan_id=1, title=title)
        for title in ('"open', 'in"side', '"a"b', '""""', "x\\", "￿")
    ]
    texts += [
        record_text(loan_id=2, dti=dti)
        for dti in ("13.5%", '"48,500"', "1e3", " 7", ".5", "7.", "9" * 400)
    ]
    texts += [
        record_text(loan_id=4, open_acc=n)
        for n in ("3.0", "+3", "٣", 2**31, -(2**31), "0" * 12 + "7")
    ]
    texts += [
        record_text(loan_id="NULL", loan_amnt=5),
        record_text(dti="x"),
        record_text(loan_id=2**63),
    ]
    texts += [record_text(loan_id=5, hardship_amount="1\n")]
    rows = [
        make_record(i, text, rng.randrange(4), f"{i % 4}.csv")
        for i, text in enumerate(texts, 10)
    ]
    return rows + [
        make_record(1, ",".join(LOAN_COLUMNS), record_no=1),
        make_record(2, texts[3], file_name="1.csv", record_no=1),
    ]
