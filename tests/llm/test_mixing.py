"""Test that sources are interleaved earliest-deadline-first and stay less than one block from their target share."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError
from creditloom.llm.mixing import (
    Mixture,
    mix_sources,
    schedule_sources,
    compute_tempered_mixture,
)
from tests.llm.corpus import make_documents
from tests.support.plans import plan_of

SCHEMA = "doc_id bigint, source string"


def make_source_documents(spark, sizes):
    return make_documents(spark, enumerate(Counter(sizes).elements()), SCHEMA)


def earliest_deadline_first(weights, n_slots):
    shares = {name: Fraction(w, sum(weights.values())) for name, w in weights.items()}
    scheduled_counts = Counter()
    order = []
    for slot in range(n_slots):
        released = [
            name
            for name, share in shares.items()
            if math.floor(scheduled_counts[name] / share) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda name: (
                    math.ceil((scheduled_counts[name] + 1) / shares[name]),
                    name,
                ),
            )
        )
        scheduled_counts[order[-1]] += 1
    return order


@pytest.mark.usefixtures("many_tasks")
def test_dominant_source_tracks_target_share_at_every_slot(spark):
    # Without release times, scheduling by deadline would put the dominant source far ahead of the low-weight sources.
    weights = {"hot": 20, "it's ${odd}": 7} | {f"light {i}": 1 for i in range(10)}
    docs_df = make_source_documents(
        spark,
        {
            name: 30 * weight + (2000 if name == "hot" else 1)
            for name, weight in weights.items()
        },
    )
    scheduled_df = schedule_sources(docs_df, Mixture(weights), block_size=3)
    assert not any(
        keyword in plan_of(scheduled_df) for keyword in ("Python", "Pandas", "InArrow")
    )
    rows = scheduled_df.toPandas().sort_values("position")
    mixed = rows[rows.in_mix]
    assert len(rows) == docs_df.count() and rows.position.is_unique
    assert ((rows.release <= rows.slot) & (rows.slot < rows.deadline)).all()
    assert list(mixed.position) == list(range(3 * 372))
    assert list(mixed.source[::3]) == earliest_deadline_first(weights, 372)
    for name, weight in weights.items():
        lag = (mixed.source[::3] == name).cumsum() - (mixed.slot[::3] + 1) * weight / 37
        assert lag.abs().max() < 1


def test_mix_is_ordered_preserves_columns_and_is_independent_of_partitioning(spark):
    docs_df = make_source_documents(spark, {"a": 50, "b": 50})
    mixture = Mixture({"a": 2, "b": 1})
    mixed_df = mix_sources(docs_df, mixture)
    assert mixed_df.columns == docs_df.columns
    assert "".join(row.source for row in mixed_df.collect()) == "aab" * 25
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        mix_sources(
            make_source_documents(other_session, {"a": 50, "b": 50}).coalesce(1),
            mixture,
        ).collect()
        == mixed_df.collect()
    )


def test_supports_weighting_by_token_count(spark):
    docs_df = make_source_documents(spark, {"long": 100, "short": 1000})
    mixed_df = mix_sources(
        docs_df,
        Mixture({"long": 1, "short": 1}),
        20,
        size=F.when(F.col("source") == "long", 10),
    )
    assert Counter(row.source for row in mixed_df.take(110)) == {
        "long": 10,
        "short": 100,
    }


def test_handles_edge_case_rows_and_rejects_fractional_weights(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "unnamed"), (4, "muted")]
    mixture = Mixture({"a": 1, "absent": 1, "muted": 0}, other_weight=1)
    actual = schedule_sources(make_documents(spark, rows, SCHEMA), mixture).collect()
    source_a_schedule = sorted(
        (row.position, row.in_mix) for row in actual if row.source == "a"
    )
    assert source_a_schedule == [(1, True), (4, True), (7, False)]
    assert {row.position for row in actual if row.source in (None, "unnamed")} == {0, 3}
    assert [(row.position, row.in_mix) for row in actual if row.source == "muted"] == [
        (None, False)
    ]
    with pytest.raises(InvalidSettingError, match="whole numbers"):
        Mixture({"a": 0.5})


def test_tempering_downweights_only_large_sources(spark):
    sizes = {"hot": 400, "a": 95, "b": 99, "tiny": 1, "tinier": 1, None: 4}
    assert dict(
        compute_tempered_mixture(make_source_documents(spark, sizes)).collect()
    ) == sizes | {"hot": 200}


@pytest.mark.parametrize(
    "sizes",
    [
        {"hot": 3000, "tiny": 2, None: 1} | {f"even {i}": 100 for i in range(19)},
        {"hot": 5000} | {f"uneven {i}": 1 + i * 7 % 19 for i in range(450)},
    ],
    ids=["under a thousandth", "hundreds of sources"],
)
def test_excludes_only_excess_rows_of_downweighted_source(spark, sizes):
    docs_df = make_source_documents(spark, sizes)
    mean_size = sum(sizes.values()) / len(sizes)
    rows = schedule_sources(docs_df, compute_tempered_mixture(docs_df)).collect()
    targets = sizes | {"hot": math.ceil(math.sqrt(mean_size * sizes["hot"]))}
    assert {row.source for row in rows if not row.in_mix} == {"hot"}
    assert (
        Counter(row.source for row in rows if row.slot < sum(targets.values()))
        == targets
    )
    assert sum(row.in_mix for row in rows) == sum(targets.values()) + 1
    assert len({row.slot for row in rows}) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)


@pytest.mark.parametrize("scale", [1, 10**14])
def test_long_period_schedule_is_earliest_deadline_first(spark, scale):
    sizes = {"hot": 9001, "warm": 1500, "": 3} | {
        f"light {i}": 1 + i**3 % 97 for i in range(12)
    }
    weights = {name: size * scale for name, size in sizes.items()}
    source_order = [
        row.source
        for row in mix_sources(
            make_source_documents(spark, sizes), Mixture(weights)
        ).collect()
    ]
    assert source_order == earliest_deadline_first(weights, sum(sizes.values()))


def test_handles_empty_input(spark):
    docs_df = make_source_documents(spark, {})
    assert mix_sources(docs_df, compute_tempered_mixture(docs_df)).collect() == []
