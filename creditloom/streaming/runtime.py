"""Helpers for reading tables as streams and running streaming queries, either to completion or continuously."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditloom.functions.batches import is_first_in_batch
from creditloom.session import preferring
from creditloom.sources.schemas import APPLICATION_SCHEMA, LOAN_SCHEMA, RECORD_SCHEMA
from creditloom.sources.storage import resolve_table_path
from creditloom.streaming.tables import BatchTable

# Defaults that the session can override: keep state off-heap and upload only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()

# Cap the micro-batch size during a backlog to bound cache usage and the work repeated after a restart.
_BATCH_BYTES_PER_CORE = 128 << 20


def read_loan_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the loan book at ``path`` as a file stream."""
    return _read_file_stream(spark, path, LOAN_SCHEMA, files_per_batch)


def read_record_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the raw CSV records as a file stream."""
    return _read_file_stream(
        spark, f"{data_dir}/loan_csv_records.parquet", RECORD_SCHEMA, files_per_batch
    )


def read_submission_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream submitted forms, keeping the first delivery per ``submission_id``. Only the IDs are kept in state."""
    raw_df = _read_file_stream(
        spark, f"{data_dir}/applications.parquet", APPLICATION_SCHEMA, files_per_batch
    )
    # Pre-filter because streaming deduplication has no map-side step: a producer's retry loop would overload one task.
    return raw_df.filter(is_first_in_batch("submission_id")).dropDuplicates(
        ["submission_id"]
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    every_seconds: float | None = None,
) -> None:
    """Process new data from the checkpoint in ``output``, then stop, or keep polling if ``every_seconds`` is set."""
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds:f} seconds"}
    )
    # A query copies the session config at startup, so the settings only need to apply while it starts.
    with _QUERY_START_LOCK, preferring(spark, _STATE_STORE_SETTINGS):
        query = (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    query.awaitTermination()


def append_to_table(
    df: DataFrame, output: str, name: str, every_seconds: float | None = None
) -> DataFrame:
    """Append a stream to a Parquet table. The file sink's commit log hides files from failed attempts."""
    spark, path = df.sparkSession, f"{output}/{name}"
    run_stream(
        spark,
        df.writeStream.format("parquet").option("path", path),
        output,
        every_seconds,
    )
    return spark.read.schema(df.schema).parquet(path)


def upsert_into_table(
    df: DataFrame,
    keys: Sequence[str],
    output: str,
    name: str,
    every_seconds: float | None = None,
    after_batch: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Run a streaming aggregation and upsert each batch's changed rows. ``after_batch`` receives the full table."""
    table = BatchTable(df.sparkSession, f"{output}/{name}", df.schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df, batch_id)
        if after_batch:
            after_batch(table.read())

    run_stream(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        every_seconds,
    )
    return table.read()


def _read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    parent_dir, name = resolve_table_path(spark, path).rsplit("/", 1)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{parent_dir}/{{{name}}}")
