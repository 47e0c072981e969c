"""Random splits and samples that are reproducible on any cluster.

Rows are ordered by a seeded hash of their unique id, so results are independent of file layout and task retries.
To avoid sorting an entire class, rows are bucketed evenly by hash prefix. Cumulative bucket sizes give each
bucket's offset in the sort order, and only the required buckets are ranked.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError
from creditloom.functions import sql
from creditloom.operators.features import with_label
from creditloom.sources.schemas import LABEL

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Each class has at most 65,536 buckets for exact sampling and 4,096 for the approximate split.
_MAX_BUCKET_DIGITS = 4
_APPROXIMATE_BUCKETS = 4096


@dataclass(frozen=True)
class HoldoutFractions:
    """Fractions of each class held out for the test and validation sets."""

    test: Fraction = Fraction(1, 5)
    validation: Fraction = Fraction(1, 5)

    def __post_init__(self) -> None:
        if self.test <= 0 or self.validation <= 0 or self.test + self.validation >= 1:
            raise InvalidSettingError(
                "the test and validation parts must be positive and leave rows for training"
            )

    def ends(self, n: int) -> tuple[int, int]:
        """Return the last test and validation positions for a class of ``n`` rows, rounding split sizes up."""
        n_test = math.ceil(n * self.test)
        return n_test, n_test + math.ceil(
            (n - n_test) * self.validation / (1 - self.test)
        )


DEFAULT_HOLDOUT = HoldoutFractions()


def count_by_class(loans: DataFrame) -> dict[int, int]:
    """Return the number of loans per label value."""
    return dict(with_label(loans).groupBy(LABEL).count().collect())


def compute_training_class_counts(
    loans: DataFrame, holdout: HoldoutFractions = DEFAULT_HOLDOUT
) -> dict[int, int]:
    """Derive the class counts of the ``split_exactly`` training set from the full loan book's class counts."""
    train_counts = {
        label: n - holdout.ends(n)[1] for label, n in count_by_class(loans).items()
    }
    return {label: n for label, n in train_counts.items() if n}


def split_exactly(
    loans: DataFrame,
    holdout: HoldoutFractions = DEFAULT_HOLDOUT,
    seed: int = SEED,
    id_column: str = "loan_id",
) -> DataFrame:
    """Add the label and a stratified ``split`` column, assigning "test", "validation", then "train" in hash order.

    Split boundaries are found by scanning only the id and label columns. The full table is not shuffled.
    """
    class_counts = count_by_class(loans)
    if not class_counts:
        return _with_split(with_label(loans), [])
    bucketed_df = _with_sampling_hash(
        with_label(loans), id_column, seed, sum(class_counts.values())
    )
    ends_by_class = {label: holdout.ends(n) for label, n in class_counts.items()}
    split_ends = _lookup_by_stratum(ends_by_class, LABEL)
    offset = F.col("before")
    boundary_buckets = _compute_bucket_offsets(bucketed_df, LABEL).filter(
        F.exists(split_ends, lambda end: (end - offset).between(1, F.col("size")))
    )
    boundary_rows = _rank_within_stratum(
        bucketed_df, boundary_buckets, LABEL, id_column
    ).filter(F.array_contains(split_ends, F.col("draw_position")))
    row_hash = F.col("draw")
    split_conditions = [F.lit(False), F.lit(False)]
    # Spark inlines the hash at every reference, so nest the conditions to evaluate it only once per training row.
    for label, position, boundary_hash, boundary_id in boundary_rows.select(
        LABEL, "draw_position", "draw", id_column
    ).collect():
        within_boundary = F.when(
            F.col(id_column) <= boundary_id, row_hash <= boundary_hash
        ).otherwise(row_hash < boundary_hash)
        for split_index, end in enumerate(ends_by_class[label]):
            if end == position:
                split_conditions[split_index] = F.when(
                    F.col(LABEL) == label, within_boundary
                ).otherwise(split_conditions[split_index])
    is_test, is_held_out = split_conditions
    split = F.when(is_held_out, F.when(is_test, TEST).otherwise(VALIDATION)).otherwise(
        TRAIN
    )
    return bucketed_df.withColumn("split", split).drop("draw", "bucket")


def split_approximately(
    loans: DataFrame,
    holdout: HoldoutFractions = DEFAULT_HOLDOUT,
    seed: int = SEED,
    id_column: str = "loan_id",
) -> DataFrame:
    """Approximate ``split_exactly`` with one scan and a cheaper hash, splitting at the nearest bucket boundaries."""
    bucket = F.pmod(F.xxhash64(id_column, F.lit(seed)), F.lit(_APPROXIMATE_BUCKETS))
    bucketed_df = with_label(loans).withColumn("bucket", bucket)
    cutoffs = {
        TEST: float(holdout.test),
        VALIDATION: float(holdout.test + holdout.validation),
    }
    midpoint = (F.col("before") + F.col("size") / 2) / F.sum("size").over(
        Window.partitionBy(LABEL)
    )
    last_buckets = [
        F.max(F.when(F.col("middle") <= cutoff, F.col("bucket"))).alias(split)
        for split, cutoff in cutoffs.items()
    ]
    class_boundaries = (
        _compute_bucket_offsets(bucketed_df, LABEL)
        .withColumn("middle", midpoint)
        .groupBy(LABEL)
        .agg(*last_buckets)
        .collect()
    )
    rules = [
        (row[LABEL], F.col("bucket") <= F.lit(row[split]), split)
        for split in cutoffs
        for row in class_boundaries
    ]
    return _with_split(bucketed_df, rules).drop("bucket")


def sample(
    df: DataFrame, n: int, seed: int = SEED, id_column: str = "loan_id"
) -> DataFrame:
    """Sample exactly ``n`` rows (or all rows if there are fewer) and add a 1-based ``draw_position``."""
    bucketed_df = _with_sampling_hash(
        df.withColumn("stratum", F.lit(0)), id_column, seed, df.count()
    )
    return _take_stratum_quotas(bucketed_df, "stratum", {0: n}, id_column).drop(
        "stratum"
    )


def draw_stratified_samples(
    loans: DataFrame,
    sample_sizes: Sequence[int],
    seed: int = SEED,
    id_column: str = "loan_id",
) -> DataFrame:
    """Draw nested stratified samples, one per ``sample_size``, that preserve the loan book's default rate."""
    class_counts = count_by_class(loans)
    total, quotas = sum(class_counts.values()), {}
    for size in sample_sizes:
        n_sampled = min(size, total)
        n_defaults = math.floor(
            Fraction(n_sampled * class_counts.get(1, 0), total or 1) + Fraction(1, 2)
        )
        quotas[size] = {0: n_sampled - n_defaults, 1: n_defaults}
    bucketed_df = _with_sampling_hash(with_label(loans), id_column, seed, total)
    largest_sample = _take_stratum_quotas(
        bucketed_df, LABEL, quotas[max(sample_sizes)], id_column
    )
    candidates = largest_sample.selectExpr(
        f"explode({sql.literal(quotas)}) AS (sample_size, quota)", "*"
    )
    return candidates.filter(f"draw_position <= quota[{LABEL}]").drop("quota")


def _with_sampling_hash(
    df: DataFrame, id_column: str, seed: int, n_rows: int
) -> DataFrame:
    """Add the seeded hash ``draw`` and its prefix ``bucket``, targeting roughly ``sqrt(n_rows)`` buckets."""
    prefix_length = min(
        max(round(math.log(math.sqrt(n_rows) + 1, 16)), 1), _MAX_BUCKET_DIGITS
    )
    row_hash = F.md5(F.concat(F.col(id_column).cast("string"), F.lit(f"|{seed}")))
    return df.withColumn("draw", row_hash).withColumn(
        "bucket", F.substring("draw", 1, prefix_length)
    )


def _compute_bucket_offsets(bucketed_df: DataFrame, stratum: str) -> DataFrame:
    """Return each bucket's row count (``size``) and row offset within its stratum (``before``)."""
    bucket_counts = bucketed_df.groupBy(stratum, "bucket").agg(
        F.count("*").alias("size")
    )
    running_total = F.sum("size").over(Window.partitionBy(stratum).orderBy("bucket"))
    return bucket_counts.withColumn("before", running_total - F.col("size"))


def _rank_within_stratum(
    bucketed_df: DataFrame, bucket_offsets: DataFrame, stratum: str, id_column: str
) -> DataFrame:
    """Return rows from the buckets in ``bucket_offsets``, with their stratum-wide rank as ``draw_position``."""
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(stratum, "bucket").orderBy("draw", id_column)
    )
    # The broadcast side has at most 65,536 rows per stratum.
    joined = bucketed_df.join(F.broadcast(bucket_offsets), [stratum, "bucket"])
    return joined.withColumn("draw_position", F.col("before") + rank_in_bucket).drop(
        "size", "before"
    )


def _take_stratum_quotas(
    bucketed_df: DataFrame, stratum: str, quotas: Mapping[int, int], id_column: str
) -> DataFrame:
    quota = _lookup_by_stratum(quotas, stratum)
    ranked = _rank_within_stratum(
        bucketed_df,
        _compute_bucket_offsets(bucketed_df, stratum).filter(F.col("before") < quota),
        stratum,
        id_column,
    )
    return ranked.filter(F.col("draw_position") <= quota).drop("draw", "bucket")


def _lookup_by_stratum(values: Mapping[int, object], stratum: str) -> Column:
    return F.expr(sql.literal(values))[F.col(stratum)]


def _with_split(df: DataFrame, rules: Sequence[tuple[int, Column, str]]) -> DataFrame:
    """Add ``split`` from the first matching (label, condition, split) rule, defaulting to "train"."""
    split_exprs = [
        F.when((F.col(LABEL) == label) & condition, split)
        for label, condition, split in rules
    ]
    return df.withColumn("split", F.coalesce(*split_exprs, F.lit(TRAIN)))
