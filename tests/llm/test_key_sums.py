"""Test packed key sums against a dictionary-based reference implementation."""

from random import Random

from creditloom.llm import key_sums
from tests.support.plans import measure_shuffle_bytes


def test_sums_include_all_keys_found_in_lookup_table(spark, monkeypatch):
    monkeypatch.setattr(key_sums, "_KEYS_AT_ONCE", 25)
    rng = Random(0)
    keys = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(300))]
    lookup = {key: (rng.randrange(-99, 99) / 4, 1) for key in keys[:250]}
    keys_by_row = dict(
        enumerate(
            [
                keys * 2,
                [],
                keys[250:],
                *(rng.choices(keys, k=size) for size in range(30)),
            ]
        )
    )
    matches = {
        row: [lookup[key] for key in row_keys if key in lookup]
        for row, row_keys in keys_by_row.items()
    }
    sums_df = key_sums.sums_by_row(
        spark.createDataFrame(
            list(keys_by_row.items()), "row bigint, keys array<bigint>"
        ),
        spark.createDataFrame(
            [(key, *values) for key, values in lookup.items()],
            "key bigint, value double, n int",
        ),
    )
    assert sorted(sums_df.collect()) == [
        (row, *map(sum, zip(*values))) for row, values in matches.items() if values
    ]


def test_low_cardinality_values_add_little_shuffle_overhead(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    n_keys = 100_000
    lookup_df = spark.range(n_keys, numPartitions=1).selectExpr(
        "xxhash64(id) AS key", "ln(2 + id % 50) AS value"
    )
    rows_df = spark.range(1).selectExpr("id AS row", "array(xxhash64(id)) AS keys")
    assert (
        8 * n_keys
        < measure_shuffle_bytes(key_sums.sums_by_row(rows_df, lookup_df))
        < 10 * n_keys
    )
