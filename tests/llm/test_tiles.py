"""Test that the salted join of a group to its summary spreads skewed keys across partitions."""

from collections import Counter

from pyspark.sql import functions as F

from creditloom.llm.tiles import salted_join_summary, salt_bitmask


def test_salted_join_spreads_hot_key_without_dropping_or_duplicating_rows(
    spark, many_tasks
):
    members_df = spark.range(3000).selectExpr("id", "greatest(id, 2899) AS root")
    summary_df = (
        members_df.groupBy("root")
        .agg(F.count("*").alias("size"), salt_bitmask())
        .filter("root < 2950")
    )
    rows = (
        salted_join_summary(members_df, summary_df, "root", "left")
        .select("id", "size", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == list(
        enumerate([2900] * 2900 + [1] * 50 + [None] * 50)
    )
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values())
        < len(rows) / 3
    )
