"""Tests that all codebook lookup strategies return the same codes and that large lookups avoid broadcasts and skew."""

import re

import pytest
from pyspark.sql import functions as F

from creditloom.operators import codebook as lookups
from creditloom.operators.codebook import (
    BROADCAST_BYTES,
    Codebook,
    BroadcastSubset,
    code_column,
)
from creditloom.sources.tables import create_small_dataframe
from creditloom.streaming.runtime import append_to_table
from tests.support.plans import plan_of

N_ROWS = 6000
CODEBOOK_SIZES = {"title": 1500, "job": 1100, "term": 2}


@pytest.fixture
def rows(spark):
    """Return rows with a hot title (a third of all rows), some null titles and unknown categories in every feature."""
    title_expr = "CASE WHEN id % 3 = 0 THEN '0' WHEN id % 30 <> 1 THEN string(id % 2000) END AS title"
    return spark.range(N_ROWS).selectExpr(
        "id", title_expr, "string(id * 7 % 1200) AS job", "string(id % 3) AS term"
    )


@pytest.fixture
def entries(spark):
    """Return codebook entries that map each category string to its numeric value."""
    sizes_df = create_small_dataframe(
        spark, CODEBOOK_SIZES.items(), "feature string, n int"
    )
    exploded_df = sizes_df.selectExpr(
        "feature", "explode(sequence(0, n - 1)) AS number"
    )
    return exploded_df.selectExpr(
        "feature", "string(number) AS category", "double(number) AS code"
    )


def assert_expected_codes(encoded_df):
    actual_rows = encoded_df.collect()
    assert sorted(row.id for row in actual_rows) == list(range(N_ROWS))
    for row in actual_rows:
        for feature, n_categories in CODEBOOK_SIZES.items():
            is_known = row[feature] is not None and int(row[feature]) < n_categories
            assert row[code_column(feature)] == (
                int(row[feature]) if is_known else None
            )


def test_only_small_lookups_are_inlined_and_broadcasts_share_size_limit(entries):
    codebook = Codebook.measure(entries, broadcast_bytes=150_000)
    assert codebook.inline == {"term": {"0": 0, "1": 1}}
    assert codebook.heads == {
        "job": BroadcastSubset(is_whole=True),
        "title": BroadcastSubset(is_whole=False, lowest_code=512),
    }
    assert codebook.codes_of({"term": "1", "title": "7", "grade": "A"}) == {
        "term": 1,
        "title": 7,
        "grade": None,
    }


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("limit", [BROADCAST_BYTES, 150_000, 80_000, 0])
def test_codes_are_independent_of_broadcast_limit(rows, entries, limit):
    encoded_df = Codebook.measure(entries, limit).attach(
        rows, list(CODEBOOK_SIZES), "id"
    )
    assert ("SortMergeJoin" in plan_of(encoded_df)) == (limit < BROADCAST_BYTES)
    assert_expected_codes(encoded_df)


def test_streaming_lookup_returns_same_codes(spark, rows, entries, tmp_path):
    rows.write.parquet(f"{tmp_path}/rows")
    stream_df = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/rows")
    encoded_df = Codebook.measure(entries, 80_000).attach(
        stream_df, list(CODEBOOK_SIZES), "id"
    )
    assert_expected_codes(append_to_table(encoded_df, str(tmp_path), "codes"))


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture the intermediate DataFrames that a lookup materializes."""
    captured_dfs = []
    materialize = lookups.materialize
    monkeypatch.setattr(
        lookups, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


@pytest.mark.usefixtures("many_tasks")
def test_salted_join_spreads_hot_key_across_partitions(rows, entries, stored_steps):
    encoded_df = Codebook.measure(entries, broadcast_bytes=0).attach(
        rows, ["title"], "id"
    )
    lookup_keys_df, lookup_results_df = stored_steps
    assert lookup_keys_df.where("category = '0'").select("salt").distinct().count() > 30
    assert re.search(
        r"Left keys \[3\]: \[feature#\d+, category#\d+, salt",
        plan_of(lookup_results_df),
    )
    partitions_pdf = encoded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert partitions_pdf.task[partitions_pdf.title == "0"].nunique() > 4
    assert partitions_pdf.task.value_counts().max() < N_ROWS / 4


@pytest.mark.usefixtures("many_tasks")
def test_three_large_lookups_use_two_scans_and_one_full_row_shuffle(
    spark, rows, entries, stored_steps, tmp_path
):
    rows.selectExpr("*", "job AS link", "'much else' AS rest").write.parquet(
        f"{tmp_path}/book"
    )
    entries = entries.union(
        entries.where("feature = 'job'").withColumn("feature", F.lit("link"))
    )
    loans_df = spark.read.parquet(f"{tmp_path}/book")
    encoded_df = Codebook.measure(entries, 30_000).attach(
        loans_df, ["title", "job", "link"], "id"
    )
    plans = "".join(map(plan_of, [*stored_steps, encoded_df]))
    assert len(re.findall(r"ReadSchema: .*title", plans)) == 2
    assert len(re.findall(r"\) Exchange\nInput .*rest#", plans)) == 1
