"""Parallel reader for CSV files whose fields may contain line breaks.

Files are read as blocks of lines. A first pass computes each block's completed record count and final quote state
for both initial states (outside and inside quotes). Chaining these results assigns every line to its record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.session import shuffle_partitions
from creditloom.sources.tables import create_small_dataframe

# Only a leading quote opens a quoted field, so counting quotes would fail after a field like 5" disk.
_QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED_PREFIX_PATTERN}\z'
_BLOCK_START_SCHEMA = "file string, block bigint, starts_open boolean, before bigint, is_crlf boolean, header bigint"


def read_multiline_csv(
    spark: SparkSession, path: str, options: Mapping[str, object]
) -> DataFrame:
    """Read each non-header record as string ``fields``, with a unique ``number`` that increases within a file."""
    csv_df = spark.read.options(**options, multiLine=True).csv(path)
    text_df = spark.read.text(path, lineSep="\n")
    fallback_records = to_numbered_records(csv_df)
    n_partitions = shuffle_partitions(spark)
    # Only Spark's built-in reader handles partition columns discovered from directory names.
    if len(text_df.columns) > 1 or not csv_df.columns:
        return fallback_records.repartition(n_partitions)
    value = F.col("value")
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        value,
        value.rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        F.concat(F.lit('"'), value).rlike(_UNCLOSED_QUOTE_PATTERN).alias("stays_open"),
        value.isin("", "\r").alias("is_blank"),
        F.instr(value, "\r").between(1, F.length(value) - 1).alias("has_lone_return"),
        value.endswith("\r").alias("ends_with_return"),
    )
    quote_states = _with_quote_state(
        _with_quote_state(lines, F.lit(False), "outside"), F.lit(True), "inside"
    )
    block_summaries = quote_states.groupBy("file", "block").agg(
        F.min_by("has_lone_return", "line"),
        F.min_by("ends_with_return", "line"),
        F.array(
            *(
                F.max_by(f"{start_state}_open", "line")
                for start_state in ("outside", "inside")
            )
        ),
        F.array(
            *(
                F.count_if(f"{start_state}_ends")
                for start_state in ("outside", "inside")
            )
        ),
    )
    block_starts = []
    n_records = 0
    current_file = None
    for file, block, has_bare_cr, ends_with_cr, ends_open, record_counts in sorted(
        block_summaries.collect()
    ):
        if file != current_file:
            # Lines are split on LF, so fall back to Spark's reader for CR-only line endings.
            if has_bare_cr:
                return fallback_records.repartition(n_partitions)
            current_file = file
            is_open = False
            is_crlf = ends_with_cr
            header_index = n_records
        block_starts.append((file, block, is_open, n_records, is_crlf, header_index))
        is_open, n_records = ends_open[is_open], n_records + record_counts[is_open]
    lines_with_offsets = lines.join(
        F.broadcast(create_small_dataframe(spark, block_starts, _BLOCK_START_SCHEMA)),
        ["file", "block"],
    )
    record_index = (
        F.col("before")
        + F.count_if("line_ends").over(_running_block_window())
        - F.col("line_ends").cast("int")
    )
    line_text = F.when(
        F.col("is_crlf"), F.regexp_replace("value", r"\r\z", "")
    ).otherwise(F.col("value"))
    records = (
        _with_quote_state(lines_with_offsets, F.col("starts_open"), "line")
        .withColumn("record", record_index)
        .filter("record > header AND (line_open OR line_ends)")
        .select(
            "file",
            "record",
            F.struct("block", "line", line_text.alias("text")).alias("part"),
        )
        .repartition(n_partitions, "record")
        .groupBy("file", "record")
        .agg(
            F.array_join(F.sort_array(F.collect_list("part"))["text"], "\n").alias(
                "text"
            )
        )
    )
    fields = F.from_csv(
        "text",
        csv_df.schema.toDDL(),
        {name: str(value) for name, value in options.items()},
    )
    return records.select((F.col("record") - 1).alias("number"), fields.alias("fields"))


def to_numbered_records(df: DataFrame) -> DataFrame:
    """Pack each row into a ``fields`` struct and assign it a unique ``number``."""
    return df.selectExpr(
        "monotonically_increasing_id() AS number", "struct(*) AS fields"
    )


def _running_block_window() -> WindowSpec:
    return (
        Window.partitionBy("file", "block")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_quote_state(lines: DataFrame, starts_open: Column, prefix: str) -> DataFrame:
    """Add the flags ``<prefix>_open`` (the line ends inside quotes) and ``<prefix>_ends`` (it ends a record)."""
    # Each line either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    toggle_parity = (
        F.count_if(F.col("opens") & ~F.col("stays_open")).over(_running_block_window())
        % 2
        == 1
    )
    reset_state = F.when(
        F.col("opens") == F.col("stays_open"), F.col("opens") != F.col("flipped")
    )
    is_open = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(_running_block_window()), starts_open
    ) != F.col("flipped")
    quote_states = lines.withColumn("flipped", toggle_parity).withColumn(
        f"{prefix}_open", is_open
    )
    return quote_states.withColumn(
        f"{prefix}_ends", ~F.col(f"{prefix}_open") & ~F.col("is_blank")
    )
