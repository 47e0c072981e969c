"""Preprocessing recipes that convert raw loan data into model features."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from creditloom.errors import InvalidSettingError
from creditloom.functions import sql
from creditloom.operators.features import BURDEN_RATIO, INCOME_RATIO
from creditloom.operators.forms import ASSUMED_TEXT, CHOICE_FIELDS
from creditloom.operators.profiling import MAX_MISSING_RATIO, MIN_VARIANCE

# Heavy-tailed columns and the quantiles at which they are clipped.
CLIPPED_COLUMNS = ("annual_inc", "loan_amnt", "dti")
CLIP_QUANTILES = (0.01, 0.99)


@dataclass(frozen=True)
class OrdinalMapping:
    """A fixed ordinal encoding with a fallback code for unknown categories."""

    steps: Mapping[str, int]
    otherwise: int

    def step_of(self, category_expr: str) -> str:
        """Return SQL that maps the SQL expression ``category_expr`` to its ordinal code."""
        return f"coalesce({sql.lookup(self.steps, category_expr)}, {self.otherwise})"


@dataclass(frozen=True)
class VarianceFilter:
    """Drops features with population variance <= ``minimum`` or sample variance < ``minimum``, per ``kind``."""

    kind: Literal["population", "sample"]
    minimum: float = MIN_VARIANCE
    protected: tuple[str, ...] = ()

    def drops(self, feature: str, population_variance: float, n: int) -> bool:
        """Return whether to drop a feature with ``n`` values for low variance. ``protected`` features are exempt."""
        if feature in self.protected:
            return False
        if self.kind == "population":
            return population_variance <= self.minimum
        return n > 1 and population_variance * n / (n - 1) < self.minimum


# Encode grades A-G as 1-7, sub-grades (five per grade) as 1-35, and employment length in years.
_GRADES = "ABCDEFG"
_SUB_GRADES = [f"{grade}{level}" for grade in _GRADES for level in range(1, 6)]
_EMPLOYMENT_LENGTHS = [
    "< 1 year",
    "1 year",
    *(f"{years} years" for years in range(2, 10)),
    "10+ years",
]
FIXED_ORDINAL_MAPPINGS = {
    "grade": OrdinalMapping(
        {value: code for code, value in enumerate(_GRADES, 1)}, otherwise=4
    ),
    "sub_grade": OrdinalMapping(
        {value: code for code, value in enumerate(_SUB_GRADES, 1)}, otherwise=17
    ),
    "emp_length": OrdinalMapping(
        {value: code for code, value in enumerate(_EMPLOYMENT_LENGTHS)}
        | {"Unknown": 0},
        otherwise=5,
    ),
}


@dataclass(frozen=True)
class Recipe:
    """Configuration for the preprocessing steps, which run in this order:

    1. Derive ``ratios`` from raw values, and drop id and outcome columns.
    2. Drop features whose missing ratio exceeds ``max_missing_ratio``.
    3. Impute numeric features with the median and categorical features with the mode.
    4. Clip the ``clipped`` columns to their ``clip_quantiles``.
    5. Encode categories: ``ranked`` columns by sort order, ``scales`` by fixed mapping, the rest by frequency.
    6. Drop low-variance features using ``variance_filter``, if set.
    """

    ratios: tuple[str, ...] = (INCOME_RATIO,)
    max_missing_ratio: float = MAX_MISSING_RATIO
    clipped: tuple[str, ...] = CLIPPED_COLUMNS
    clip_quantiles: tuple[float, float] = CLIP_QUANTILES
    ranked: tuple[str, ...] = ()
    scales: Mapping[str, OrdinalMapping] = field(default_factory=dict)
    variance_filter: VarianceFilter | None = None

    def is_sparse(self, n_present: int, n_loans: int) -> bool:
        """Return whether a feature has too many missing values (step 2).

        An all-null feature cannot be imputed, so it is always dropped.
        """
        return (
            n_present == 0 or (n_loans - n_present) / n_loans > self.max_missing_ratio
        )

    def is_flat(self, feature: str, population_variance: float, n_loans: int) -> bool:
        """Return whether the variance filter drops a feature (step 6)."""
        return self.variance_filter is not None and self.variance_filter.drops(
            feature, population_variance, n_loans
        )


SORTED_ORDINAL = Recipe(
    ranked=("grade", "sub_grade"), variance_filter=VarianceFilter("population")
)
FIXED_ORDINAL = Recipe(
    ratios=(INCOME_RATIO, BURDEN_RATIO), scales=FIXED_ORDINAL_MAPPINGS
)
ALL_FREQUENCY = Recipe(
    variance_filter=VarianceFilter("sample", protected=(*CHOICE_FIELDS, *ASSUMED_TEXT))
)
RECIPES = {
    "sorted_ordinal": SORTED_ORDINAL,
    "fixed_ordinal": FIXED_ORDINAL,
    "all_frequency": ALL_FREQUENCY,
}


def get_recipe(name: str) -> Recipe:
    """Look up a built-in recipe by name."""
    if name not in RECIPES:
        raise InvalidSettingError(
            f"the recipe must be one of {', '.join(RECIPES)}, not {name}"
        )
    return RECIPES[name]
