"""Row-level derived columns for loans: the default label and affordability ratios."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from creditloom.errors import MissingColumnError
from creditloom.functions import credit
from creditloom.sources.schemas import LABEL

INCOME_RATIO = "income_to_loan_ratio"
BURDEN_RATIO = "installment_to_income_ratio"

# Maps each ratio name to its formula and input columns.
RATIOS = {
    INCOME_RATIO: (credit.income_to_loan_ratio, ("annual_inc", "loan_amnt")),
    BURDEN_RATIO: (credit.installment_to_income_ratio, ("installment", "annual_inc")),
}


def with_label(loans: DataFrame) -> DataFrame:
    """Derive ``is_default`` from ``loan_status``, unless the label column already exists."""
    if LABEL in loans.columns:
        return loans
    if "loan_status" not in loans.columns:
        raise MissingColumnError(
            f"the input has neither a loan_status nor an {LABEL} column"
        )
    return loans.withColumn(LABEL, credit.is_default())


def with_ratios(loans: DataFrame, names: Iterable[str] = tuple(RATIOS)) -> DataFrame:
    """Add the named ratios, computed from raw values, skipping any whose input columns are missing."""
    for name in names:
        formula, input_columns = RATIOS[name]
        if set(input_columns) <= set(loans.columns):
            loans = loans.withColumn(name, formula(*map(credit.number, input_columns)))
    return loans
