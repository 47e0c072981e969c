"""Data values are embedded in SQL as literals, so arbitrary values must round-trip unchanged."""

import math

from hypothesis import example, given, settings
from hypothesis import strategies as st

from creditloom.functions import sql
from creditloom.sources.tables import create_small_dataframe
from tests.support.odd_tables import EDGE_CASE_STRINGS

LITERAL_STRATEGY = (
    st.text()
    | st.floats(allow_nan=False)
    | st.integers(-(2**63), 2**63 - 1)
    | st.booleans()
    | st.none()
)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(values=st.lists(LITERAL_STRATEGY, min_size=10, max_size=30))
@example(
    values=[
        *EDGE_CASE_STRINGS,
        "'; --",
        "\\",
        "\\u0041",
        "/* x",
        "\x00",
        ":name",
        5e-324,
        1.7976931348623157e308,
    ]
)
def test_literals_round_trip(spark, values):
    assert (
        list(
            spark.range(1, numPartitions=1)
            .selectExpr(*map(sql.literal, values))
            .first()
        )
        == values
    )


def test_clip_preserves_missing_values_and_supports_one_sided_bounds(spark):
    df = create_small_dataframe(
        spark, zip([-5.0, 0.5, 5.0, None, math.nan]), "`odd ``name` double"
    )
    value_expr = sql.as_double("odd `name")
    clipped_df = df.selectExpr(
        sql.clip(value_expr, 0.0, 1.0), sql.clip(value_expr, None, 1.0)
    )
    assert clipped_df.collect() == [
        (0.0, -5.0),
        (0.5, 0.5),
        (1.0, 1.0),
        (None, None),
        (None, None),
    ]
