"""Splits, samples and extracts are deterministic by ID and have the expected sizes and boundaries."""

import hashlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from creditloom.errors import InvalidSettingError, MissingColumnError
from creditloom.operators.ordering import first_by_id
from creditloom.operators.sampling import (
    HoldoutFractions,
    sample,
    split_approximately,
    split_exactly,
    draw_stratified_samples,
)
from creditloom.plans.sampling import approx_stratified_split
from creditloom.sources.tables import create_small_dataframe
from tests.support.plans import plan_of

IDS = range(-500, 1500)
IDS_IN_HASH_ORDER = sorted(
    IDS, key=lambda loan_id: hashlib.md5(f"{loan_id}|42".encode()).hexdigest()
)


@pytest.fixture
def loans(spark):
    return spark.range(IDS.start, IDS.stop).selectExpr(
        "id AS loan_id", "int(id % 8 = 0) AS is_default"
    )


def test_sample_returns_first_rows_in_hash_order(loans):
    assert [
        row.loan_id for row in sample(loans, 321).orderBy("draw_position").collect()
    ] == IDS_IN_HASH_ORDER[:321]


def test_stratified_samples_preserve_default_rate_and_round_half_up(loans):
    sampled = draw_stratified_samples(loans, [20, 400]).collect()
    defaults, non_defaults = (
        [i for i in IDS_IN_HASH_ORDER if (i % 8 == 0) == label]
        for label in (True, False)
    )
    assert {row.loan_id for row in sampled if row.sample_size == 20} == {
        *defaults[:3],
        *non_defaults[:17],
    }
    assert {row.loan_id for row in sampled if row.sample_size == 400} == {
        *defaults[:50],
        *non_defaults[:350],
    }


@pytest.mark.parametrize("split", [split_exactly, split_approximately])
def test_split_depends_on_seed_but_not_partitioning(loans, split):
    baseline = sorted(split(loans).collect())
    assert sorted(split(loans.repartition(5)).collect()) == baseline
    assert sorted(split(loans, seed=1).collect()) != baseline


@pytest.mark.parametrize(
    ("n", "sizes"), [(0, []), (1, [1]), (2, [1, 1]), (6, [2, 1, 3])]
)
def test_small_single_class_input_fills_test_split_first(spark, n, sizes):
    rows = split_exactly(
        spark.range(n).selectExpr("id AS loan_id", "0 AS is_default")
    ).collect()
    assert Counter(row.split for row in rows) == dict(
        zip(["test", "validation", "train"], sizes)
    )


def test_custom_holdout_fractions_are_applied_and_validated(loans):
    split_df = split_exactly(
        loans, HoldoutFractions(test=Fraction(1, 10), validation=Fraction(3, 10))
    )
    assert dict(split_df.groupBy("split").count().collect()) == {
        "test": 200,
        "validation": 600,
        "train": 1200,
    }
    with pytest.raises(InvalidSettingError):
        HoldoutFractions(test=Fraction(1, 2), validation=Fraction(1, 2))


def test_split_requires_label_column(loans):
    with pytest.raises(MissingColumnError):
        split_exactly(loans.drop("is_default"))


def test_approximate_split_is_within_tolerance_and_uncorrelated_with_id_order(
    spark, medium_dir
):
    split_pdf = (
        approx_stratified_split(spark, medium_dir).toPandas().sort_values("loan_id")
    )
    assert len(split_pdf) == split_pdf.loan_id.nunique() == 10_000
    for _, stratum in split_pdf.groupby("is_default"):
        for split_name, fraction in {
            "train": 0.6,
            "validation": 0.2,
            "test": 0.2,
        }.items():
            assert (
                abs((stratum.split == split_name).sum() - fraction * len(stratum))
                <= 0.002 * len(stratum) + 2
            )
    assert (
        abs(np.corrcoef(np.arange(len(split_pdf)), split_pdf.split == "train")[0, 1])
        < 0.04
    )


@pytest.mark.parametrize("n", [1, 50, 140, 199, 500])
def test_first_by_id_handles_ids_beyond_double_precision(spark, n):
    ids = [*range(-(2**63), -(2**63) + 100), *range(2**63 - 100, 2**63)]
    result_df = first_by_id(
        create_small_dataframe(spark, zip(ids[::-1]), "loan_id bigint"), "loan_id", n
    )
    assert sorted(result_df.collect()) == list(zip(ids, range(1, n + 1)))


def test_train_split_filter_uses_single_comparison(spark):
    loans = spark.range(500).selectExpr("id AS loan_id", "0 AS is_default")
    train_df = split_exactly(loans).where("split = 'train'").select("loan_id")
    assert train_df.count() == 300
    # The comparison has two branches: one for IDs up to the last holdout loan's ID, and one for higher IDs.
    assert plan_of(train_df).count("md5(") == 2
