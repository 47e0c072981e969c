"""Weighted interleaving of sources using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Block j (zero-based) of a source with share w has release time floor(j / w) and deadline ceil((j + 1) / w). Each slot
is assigned to the released block with the earliest deadline. This meets every deadline, so after any t slots each
source has contributed more than w * t - 1 and fewer than w * t + 1 blocks.

With integer weights the schedule's period is their sum, which may be as long as the corpus. One period is computed as
a distributed table from the weights alone, and each document looks up its slot by its offset within its source.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError, require_columns
from creditloom.functions import sql
from creditloom.session import shuffle_partitions
from creditloom.sources.storage import materialize
from creditloom.sources.tables import create_small_dataframe

SCHEDULE_COLUMNS = ("block", "release", "deadline", "slot", "position", "in_mix")


@dataclass(frozen=True)
class Mixture:
    """Integer ``weights`` by source. Unlisted and null sources share ``other_weight``."""

    weights: Mapping[str, int]
    other_weight: int = 0

    def __post_init__(self) -> None:
        if not all(
            isinstance(weight, int) and weight >= 0
            for weight in (self.other_weight, *self.weights.values())
        ):
            raise InvalidSettingError("weights are whole numbers from 0")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``source`` with its ``weight``. The null source represents all unlisted sources."""
        return create_small_dataframe(
            spark,
            [(None, self.other_weight), *self.weights.items()],
            "source string, weight bigint",
        )


def compute_tempered_mixture(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute weights that downsample larger-than-average sources and keep the rest proportional to their size.

    The schema matches ``Mixture.table``, with one row per source, including null. Each weight is a target document
    count: the source's full count n, or ceil(m * (n / m) ** exponent) if n exceeds the mean m.
    """
    require_columns(docs, "source")
    counts = materialize(
        docs.groupBy(F.col("source").cast("string").alias("source")).count()
    )
    mean = counts.agg(F.avg("count")).scalar()
    tempered_count = F.ceil(
        (mean * F.pow(F.col("count") / mean, exponent)).cast("decimal(28, 6)")
    )
    return materialize(
        counts.select(
            "source", F.least("count", tempered_count).cast("bigint").alias("weight")
        )
    )


def schedule_sources(
    docs: DataFrame,
    mixture: Mixture | DataFrame,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Add ``block``, ``release``, ``deadline``, ``slot``, ``position`` and ``in_mix`` columns to ``docs``.

    Each source is ordered by a seeded hash of ``doc_id`` and split into blocks of ``block_size`` documents. If
    ``size`` is given, blocks are measured in its units (tokens or characters), and a document belongs to the block it
    starts in. ``position`` is its start offset in the interleaved output. ``in_mix`` flags the longest prefix that
    satisfies the weights, ending at the first block a source cannot fill. Later slots of exhausted sources stay empty.

    A source with no documents leaves all its slots empty; a source with weight 0 gets no slots and is excluded from
    the mix. Sizes that are null or below 1 count as 1. Rows with null or duplicate ids get distinct positions in
    arbitrary relative order. Document text is not inspected. Input columns named like the new ones are replaced.
    """
    doc_columns = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in SCHEDULE_COLUMNS
    ]
    return _build_schedule(docs, mixture, block_size, size, seed).select(
        *doc_columns, *SCHEDULE_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture | DataFrame,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return the documents that ``schedule_sources`` flags as ``in_mix``, in order and with only the input columns."""
    return (
        _build_schedule(docs, mixture, block_size, size, seed)
        .filter("in_mix")
        .orderBy("position")
        .select("doc.*")
    )


def _build_schedule(
    docs: DataFrame,
    mixture: Mixture | DataFrame,
    block_size: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    require_columns(docs, "doc_id", "source")
    if block_size < 1:
        raise InvalidSettingError("a block holds at least one unit")
    spark = docs.sparkSession
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    weights = mixture.table(spark) if isinstance(mixture, Mixture) else mixture
    require_columns(weights, "source", "weight")
    # Deadline ties are broken by stream: the shared stream for unlisted sources sorts first, then the rest by name.
    streams = weights.selectExpr(
        "source", "coalesce(concat('+', source), '') AS stream", "weight"
    )
    # The high bits of the hash split every source into a few ranges per task, regardless of its size.
    rows = docs.select(
        F.struct(*map(sql.quoted, docs.columns)).alias("doc"),
        F.col("source").cast("string").alias("source"),
        F.shiftright(doc_hash, 63 - shuffle_partitions(spark).bit_length()).alias(
            "range"
        ),
        doc_hash.alias("draw"),
        F.greatest(F.lit(1), F.lit(size)).cast("bigint").alias("size"),
    )
    rows = (
        rows.join(streams.drop("weight"), "source", "left")
        .fillna({"stream": ""})
        .drop("source")
    )
    streams = streams.drop("source").filter("weight > 0")
    n_streams, period = streams.agg(
        F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))
    ).first()
    range_offset = F.sum("total").over(
        Window.partitionBy("stream").orderBy("range")
    ) - F.col("total")
    totals = rows.groupBy("stream", "range").agg(F.sum("size").alias("total"))
    ranges = materialize(
        totals.withColumn("before", range_offset).join(streams, "stream", "left")
    )

    def with_blocks(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"start div {block_size} AS block").withColumns(
            _scheduling_window("block", period)
        )

    unfilled_blocks = with_blocks(
        ranges.groupBy("stream", "weight").agg(F.sum("total").alias("start"))
    )
    horizon = min(period, unfilled_blocks.agg(F.max("deadline")).first()[0] or 0)
    first_period = materialize(
        _schedule_first_period(streams, n_streams, period, horizon)
    )

    def with_slots(blocks: DataFrame) -> DataFrame:
        turns = blocks.selectExpr("*", "block % weight AS turn").join(
            first_period, ["stream", "turn"], "left"
        )
        return turns.selectExpr(
            "*", f"block div weight * {period} + first_slot AS slot"
        )

    end_slot = with_slots(unfilled_blocks).agg(F.min("slot")).first()[0]
    range_window = (
        Window.partitionBy("stream", "range")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("before") + F.sum("size").over(range_window) - F.col("size")
    return with_slots(
        with_blocks(rows.join(ranges, ["stream", "range"]).withColumn("start", start))
    ).withColumns(
        {
            "position": F.col("slot") * block_size + F.col("start") % block_size,
            "in_mix": F.coalesce(F.col("slot") < F.lit(end_slot), F.lit(False)),
        }
    )


def _scheduling_window(block_col: str, period: int) -> dict[str, Column]:
    """Build a block's ``release`` and ``deadline`` from its stream's ``weight``, using decimals to avoid overflow."""
    return {
        "release": F.expr(f"{block_col} * {period}BD div weight"),
        "deadline": F.expr(f"(({block_col} + 1) * {period}BD - 1) div weight + 1"),
    }


def _schedule_first_period(
    streams: DataFrame, n_streams: int, period: int, horizon: int
) -> DataFrame:
    """Assign a ``first_slot`` to each (``stream``, ``turn``) due by ``horizon``, earliest deadline first.

    This is equivalent to giving each turn, in deadline order, the first free slot at or after its release. The set of
    slots filled this way is independent of turn order. Each chunk of deadlines can therefore compute the slots left
    free by earlier chunks, then repeatedly bisect its turns and slots until each turn maps to a single slot.
    """
    # With this chunk size, a chunk's own rows and those carried over from earlier chunks both grow as a square root.
    chunk_size = math.isqrt(horizon * n_streams) // 4 + 1
    spark = streams.sparkSession
    last_chunk = horizon // chunk_size
    start_turn, end_turn = (
        f"least({bound} * {chunk_size}, {horizon}BD) * weight div {period or 1}"
        for bound in ("chunk", "(chunk + 1)")
    )
    turns = materialize(
        streams.crossJoin(F.broadcast(spark.range(last_chunk + 1).toDF("chunk")))
        .filter(f"{start_turn} < {end_turn}")
        .repartition(shuffle_partitions(spark), "chunk")
        .selectExpr("*", f"explode(sequence({start_turn}, {end_turn} - 1)) AS turn")
        .withColumns(_scheduling_window("turn", period))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("chunk").orderBy("deadline", "stream")
            )
            - 1,
        )
    )
    releases = turns.selectExpr(
        "chunk", "release AS time", "1 AS step", "bigint(rank) AS rank"
    )
    slots = spark.range(horizon).selectExpr(
        f"id div {chunk_size} AS chunk", "id AS time", "-1 AS step", "0L AS rank"
    )
    # At most one turn per stream is released before its chunk starts, so each chunk has only a few free slots.
    is_in_chunk = F.col("time") >= F.col("chunk") * chunk_size
    free_slots = _find_free_slots(slots.union(releases.filter(is_in_chunk)))
    carryover = free_slots.union(releases.filter(~is_in_chunk)).filter(
        F.col("chunk") < last_chunk
    )
    inherited_slots = _find_free_slots(
        carryover.withColumn(
            "chunk", F.explode(F.sequence(F.col("chunk") + 1, F.lit(last_chunk)))
        )
    )
    events = (
        releases.union(slots)
        .union(inherited_slots)
        .repartition(shuffle_partitions(spark), "chunk")
    )
    # Unused slots end up at the highest rank, which is never assigned to a turn.
    for bit in reversed(range((chunk_size + n_streams).bit_length())):
        partitioned = events.withColumn("part", F.shiftright("rank", bit + 1))
        flagged = _flag_free_slots(
            partitioned,
            F.expr(f"IF(getbit(rank, {bit}) = 0, step, 0)"),
            "chunk",
            "part",
        )
        events = flagged.selectExpr(
            "chunk", "time", "step", f"rank + IF(is_free, {1 << bit}, 0) AS rank"
        )
    ranked_slots = events.filter("step < 0").selectExpr(
        "chunk", "rank", "time AS first_slot"
    )
    return turns.join(ranked_slots, ["chunk", "rank"]).select(
        "stream", "turn", "first_slot"
    )


def _find_free_slots(events: DataFrame) -> DataFrame:
    return (
        _flag_free_slots(events, F.col("step"), "chunk")
        .filter("is_free")
        .select(*events.columns)
    )


def _flag_free_slots(
    events: DataFrame, step: Column, *partition_cols: str
) -> DataFrame:
    """Set ``is_free`` where the running sum of ``step`` (+1 per release, -1 per slot) reaches a new minimum."""
    window = Window.partitionBy(*partition_cols).orderBy("time", F.desc("step"))
    running_sums = events.withColumn(
        "level", F.sum(step).over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    previous_min = F.min("level").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return running_sums.withColumn(
        "is_free", F.col("level") < F.least(previous_min, F.lit(0))
    )
