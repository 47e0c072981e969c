"""Allowed values and ranges for the loan application form, and the mapping from its fields to loan columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions import credit, sql
from creditloom.operators.codebook import Codebook, code_column
from creditloom.operators.columns import melt_text
from creditloom.operators.ordering import position
from creditloom.sources.storage import materialize

CHOICE_FIELDS = (
    "term",
    "grade",
    "sub_grade",
    "emp_length",
    "home_ownership",
    "verification_status",
    "purpose",
    "application_type",
    "disbursement_method",
    "initial_list_status",
)

# Inclusive (min, max) bounds for each numeric form field.
FIELD_RANGES = {
    "loan_amnt_inr": (50_000, 3_500_000),
    "annual_inc_inr": (100_000, 30_000_000),
    "installment_inr": (500, 250_000),
    "revol_bal_inr": (0, 50_000_000),
    "int_rate": (5, 35),
    "dti": (0, 100),
    "revol_util": (0, 150),
    "open_acc": (0, 100),
    "total_acc": (0, 150),
    "delinq_2yrs": (0, 30),
    "inq_last_6mths": (0, 10),
    "pub_rec": (0, 20),
    "pub_rec_bankruptcies": (0, 10),
    "tax_liens": (0, 20),
}

# Maps each USD loan column to its source INR form field. Approved loans are assumed to be fully funded.
MONEY_FIELDS = {
    "loan_amnt": "loan_amnt_inr",
    "funded_amnt": "loan_amnt_inr",
    "funded_amnt_inv": "loan_amnt_inr",
    "annual_inc": "annual_inc_inr",
    "installment": "installment_inr",
    "revol_bal": "revol_bal_inr",
}

# Constant values for string columns that the form does not collect.
ASSUMED_TEXT = {"title": "Debt consolidation"}


def submissions_to_loans(submissions: DataFrame) -> DataFrame:
    """Add the USD loan columns, converted from each submission's INR fields."""
    return submissions.withColumns(
        {name: credit.to_dollars(F.col(field)) for name, field in MONEY_FIELDS.items()}
    )


def installment_quote() -> Column:
    """Compute the quoted monthly installment in INR from a submission's amount, interest rate and term."""
    months = credit.term_months(F.col("term"))
    return credit.amortized_installment(
        credit.number("loan_amnt_inr"), credit.number("int_rate"), months
    )


def installment_or_quote() -> Column:
    """Return the submitted installment, falling back to the quote if it is missing."""
    return F.coalesce(credit.number("installment_inr"), installment_quote())


def choice_lists(loans: DataFrame) -> DataFrame:
    """Return the sorted options for each choice field, plus the sub-grade options for each grade (``for_grade``).

    A grade's options are the sub-grades it is a prefix of, or all sub-grades if none match.
    """
    choices = materialize(
        melt_text(loans, CHOICE_FIELDS).filter("category IS NOT NULL").distinct()
    )
    prefixes = _sub_grade_prefixes(choices)
    grades = choices.filter("feature = 'grade' AND category <> ''").selectExpr(
        "category AS for_grade"
    )
    distinct_prefixes = prefixes.select("beginning").distinct()
    # The empty string is a prefix of every sub-grade, so the same join also handles the fallback.
    grade_prefixes = grades.join(
        distinct_prefixes, F.expr("for_grade = beginning"), "left"
    ).fillna({"beginning": ""})
    sub_grades = grade_prefixes.join(prefixes, "beginning").selectExpr(
        "'sub_grade' AS feature", "for_grade", "category"
    )
    all_choices = choices.selectExpr("feature", "'' AS for_grade", "category").union(
        sub_grades
    )
    return all_choices.withColumn(
        "position", position("category", within=["feature", "for_grade"])
    )


def with_failed_fields(submissions: DataFrame, choices: DataFrame) -> DataFrame:
    """Add ``failed``, a sorted array of the names of fields that fail validation. Missing values pass.

    ``choices`` must contain exactly one row per allowed ``category`` of each ``feature``.
    """
    allowed = choices.filter(F.col("feature").isin(*CHOICE_FIELDS)).select(
        "feature", "category"
    )
    prefixes = (
        _sub_grade_prefixes(allowed).selectExpr("'beginning'", "beginning").distinct()
    )
    codebook = Codebook.measure(allowed.union(prefixes).withColumn("code", F.lit(1.0)))
    encoded = codebook.attach(
        submissions.withColumn("beginning", F.col("grade")),
        [*CHOICE_FIELDS, "beginning"],
        "submission_id",
    )
    is_invalid = {
        name: f"{sql.as_double(name)} NOT BETWEEN {low} AND {high}"
        for name, (low, high) in FIELD_RANGES.items()
    }
    is_invalid |= {
        name: f"{name} IS NOT NULL AND {code_column(name)} IS NULL"
        for name in CHOICE_FIELDS
    }
    is_invalid[
        "sub_grade"
    ] += f" OR {code_column('beginning')} IS NOT NULL AND NOT startswith(sub_grade, grade)"
    failed_fields_sql = ", ".join(
        f"IF({is_invalid[name]}, '{name}', NULL)" for name in sorted(is_invalid)
    )
    return encoded.selectExpr(
        *submissions.columns, f"array_compact(array({failed_fields_sql})) AS failed"
    )


def _sub_grade_prefixes(choices: DataFrame) -> DataFrame:
    """Explode each sub-grade into all its prefixes so that prefix matching can use an equi-join."""
    prefix_lengths = choices.filter("feature = 'sub_grade'").selectExpr(
        "category", "explode(sequence(0, length(category))) AS characters"
    )
    return prefix_lengths.selectExpr(
        "category", "substring(category, 1, characters) AS beginning"
    )
