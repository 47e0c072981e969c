"""Lending rules as column expressions: default labels, loan costs and approval decisions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError

# Loan statuses that count as a default, and the early arrears statuses that the broad definition adds.
DEFAULT_STATUSES = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
    "Late (31-120 days)",
)
ARREARS_STATUSES = ("In Grace Period", "Late (16-30 days)")

# Exclusive upper bound on the probability of default for each risk class; anything else is "Critical".
RISK_CLASSES = {"Low": 0.10, "Medium": 0.20, "High": 0.35}

# Lending policy constants.
RUPEES_PER_DOLLAR = 83.0
LOSS_GIVEN_DEFAULT = 0.5
APPROVAL_THRESHOLD = 0.20
THRESHOLD_PERCENTS = range(5, 51)
PREDICTION_CUTOFF = 0.5
RATIO_OFFSET = 0.00001


def number(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return F.nanvl(F.col(column).cast("double"), F.lit(None))


def amount_or_zero(column: str) -> Column:
    """Cast an amount to double for summing, replacing null and NaN with zero."""
    return F.coalesce(number(column), F.lit(0.0))


def _has_status(statuses: tuple[str, ...]) -> Column:
    return F.when(F.col("loan_status").isin(*statuses), 1).otherwise(0)


def is_default() -> Column:
    """Return 1 if ``loan_status`` is a default status, otherwise 0 (including for null)."""
    return _has_status(DEFAULT_STATUSES)


def is_bad() -> Column:
    """Return the broad default label: 1 for loans in default or early arrears, otherwise 0."""
    return _has_status(DEFAULT_STATUSES + ARREARS_STATUSES)


def income_to_loan_ratio(annual_income: Column, amount: Column) -> Column:
    """Divide annual income by the loan amount. The offset makes a zero amount yield a large ratio instead of null."""
    return F.try_divide(annual_income, amount + RATIO_OFFSET)


def installment_to_income_ratio(installment: Column, annual_income: Column) -> Column:
    """Return the installment as a fraction of monthly income."""
    return F.try_divide(installment, annual_income / 12 + RATIO_OFFSET)


def to_rupees(dollars: Column) -> Column:
    """Convert dollars (used in the loan book) to rupees (used by applicants and dashboards)."""
    return dollars * RUPEES_PER_DOLLAR


def to_dollars(rupees: Column) -> Column:
    """Convert an application amount from rupees to dollars, the currency the models are trained in."""
    return rupees / RUPEES_PER_DOLLAR


def term_months(term: Column) -> Column:
    """Parse the loan term in months: 36 if the string contains "36", otherwise 60. Nulls are preserved."""
    return F.when(term.contains("36"), 36).when(term.isNotNull(), 60)


def amortized_installment(
    principal: Column, annual_rate_pct: Column, months: Column
) -> Column:
    """Compute the fixed monthly payment that repays ``principal``, to two decimals; null for a negative rate."""
    rate = annual_rate_pct / 1200
    # 1 - (1 + rate) ** -months, in a form that is numerically stable for rates near zero.
    denominator = -F.expm1(-months * F.log1p(rate))
    payment = F.when(rate > 0, principal * (rate / denominator)).when(
        annual_rate_pct >= 0, principal / months
    )
    return F.round(payment, 2)


def probability(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def predicted_default(pd: Column) -> Column:
    """Return the binary prediction used to compute precision, recall and F1."""
    return (pd > PREDICTION_CUTOFF).cast("int")


def expected_loss(pd: Column, exposure: Column) -> Column:
    """Compute expected loss as probability of default * loss given default * exposure."""
    return pd * LOSS_GIVEN_DEFAULT * exposure


def check_threshold(threshold: float) -> None:
    """Raise InvalidSettingError unless the approval threshold is within the policy's range."""
    lower = THRESHOLD_PERCENTS[0] / 100
    upper = THRESHOLD_PERCENTS[-1] / 100
    if not lower <= threshold <= upper:
        raise InvalidSettingError(
            f"the approval threshold must be between {lower} and {upper}, not {threshold}"
        )


def is_approved(pd: Column, threshold: float = APPROVAL_THRESHOLD) -> Column:
    """Return whether the probability of default is strictly below the threshold."""
    check_threshold(threshold)
    return pd < threshold


def decision(pd: Column, threshold: float = APPROVAL_THRESHOLD) -> Column:
    """Return the application decision: "Approved" or "Rejected"."""
    return F.when(is_approved(pd, threshold), "Approved").otherwise("Rejected")


def risk_class(pd: Column) -> Column:
    """Map a probability of default to its risk class."""
    return F.coalesce(
        *(F.when(pd < limit, name) for name, limit in RISK_CLASSES.items()),
        F.lit("Critical"),
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def feature_label(feature: str) -> str:
    """Format a feature name for display: "inq_last_6mths" becomes "Inq Last 6Mths"."""
    return feature.replace("_", " ").title()
