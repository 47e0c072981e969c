"""Output locations and versioned publishing of job results.

Each result is written to a new numbered folder under its path and committed by creating a marker file.
Readers use the highest committed version. An interrupted run therefore leaves the previous version intact, a job can
read the table it replaces, and nothing is renamed or deleted, which suits object stores. Expiring old versions is
left to the storage retention policy.

Streaming tables use incremental ``batch-*`` folders instead, plus optional ``snapshot-*`` folders holding the full
table. Readers merge the latest snapshot with all later batches, so only folders older than that snapshot may expire.
"""

import logging
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.errors import InvalidSettingError, MissingInputError
from creditloom.functions import sql
from creditloom.session import WIDE_TABLE_SETTINGS, preferring, shuffle_partitions

log = logging.getLogger(__name__)

VERSION = "version"
BATCH = "batch"
SNAPSHOT = "snapshot"

# The column recording which batch wrote a row, and the metadata that marks a streaming table's key columns.
BATCH_ID, KEY_MARK = "batch_id", {"is_key": True}

_PUBLISH_MARKER = "_PUBLISHED"

# Without this, Spark keeps a finished query's shuffle files until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# This many narrow rows take a few tens of MB in a hash table or sort.
ROWS_PER_TASK = 250_000

# Minimum scan partitions, initial shuffle partitions, and minimum shuffle partitions after AQE coalescing.
_PARTITION_COUNT_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``, which only local runs may omit."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InvalidSettingError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="creditloom-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder. Unlike writing a table, this preserves partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def resolve_output_folder(spark: SparkSession, chosen: str | None, purpose: str) -> str:
    """Return ``chosen`` if set, otherwise a unique path under the shared folder."""
    return chosen or f"{shared_folder(spark)}/creditloom/{purpose}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder that is deleted when the Spark application exits."""
    folder = resolve_output_folder(spark, None, "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table, which survives executor loss and has a known size."""
    return write_table(df, f"{new_scratch_folder(df.sparkSession)}/rows")


@contextmanager
def in_small_tasks(df: DataFrame, by: str, fan_out: int = 1) -> Iterator[DataFrame]:
    """Yield ``df`` range-partitioned on ``by``, targeting ``ROWS_PER_TASK`` rows after expansion by ``fan_out``.

    Spark sizes tasks by compressed bytes, which can put millions of narrow rows in a single hash table or sort.
    Scans and shuffles inside the block therefore use the same partition count, unless the session sets its own.
    """
    spark = df.sparkSession
    with preferring(spark, {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK)}):
        materialized_df = materialize(df)
    n_tasks = max(
        shuffle_partitions(spark),
        math.ceil(materialized_df.count() * fan_out / ROWS_PER_TASK),
    )
    with preferring(spark, dict.fromkeys(_PARTITION_COUNT_KEYS, str(n_tasks))):
        # Break ties on the file row index so that a skewed key is spread across partitions.
        yield materialized_df.repartitionByRange(n_tasks, by, "_metadata.row_index")


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function that writes to a temporary folder, which is deleted when the block exits."""
    folder = new_scratch_folder(spark)
    try:
        with preferring(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda df: write_table(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads from it."""
    with preferring(df.sparkSession, WIDE_TABLE_SETTINGS):
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def list_versions(
    spark: SparkSession, path: str, kinds: Sequence[str] = (VERSION,)
) -> dict[int, str]:
    """Return the committed folders of the given ``kinds`` under ``path``, keyed by number in ascending order."""
    markers = _glob_paths(spark, path, f"{{{','.join(kinds)}}}-*/{_PUBLISH_MARKER}")
    names = (marker.getParent().getName() for marker in markers)
    return dict(sorted((int(name.split("-")[1]), f"{path}/{name}") for name in names))


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int | None = None, kind: str = VERSION
) -> Iterator[str]:
    """Yield the output folder for a new version, and publish it if the block succeeds."""
    if number is None:
        number = max(list_versions(spark, path), default=0) + 1
    folder = f"{path}/{kind}-{number:010d}-{uuid.uuid4().hex[:12]}"
    yield folder
    fs, marker = _get_filesystem_and_path(spark, f"{folder}/{_PUBLISH_MARKER}")
    fs.create(marker, False).close()
    log.info("published %s", folder)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as a new version of the table at ``path`` and return a DataFrame that reads from it."""
    with new_version(df.sparkSession, path) as folder:
        return write_table(df, folder, partition_by)


def resolve_table_path(spark: SparkSession, path: str, what: str = "table") -> str:
    """Return the folder of the latest published version, or ``path`` itself if the table is unversioned."""
    versions = list_versions(spark, path)
    if versions:
        return versions[max(versions)]
    if not exists(spark, path):
        raise MissingInputError(f"there is no {what} at {path}")
    if list_versions(spark, path, (BATCH, SNAPSHOT)):
        raise InvalidSettingError(
            f"the {what} at {path} is a stream's table, which no one folder holds"
        )
    if _glob_paths(spark, path, f"{{{VERSION},{BATCH}}}-{'[0-9]' * 10}-*"):
        raise MissingInputError(f"the {what} at {path} was never completely written")
    return path


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    what: str = "table",
) -> DataFrame:
    """Read a versioned, streaming or plain Parquet table. ``what`` describes the table in error messages."""
    if batches := list_versions(spark, path, (BATCH, SNAPSHOT)):
        df = merge_batches(spark, batches).drop(BATCH_ID)
        return (
            df
            if schema is None
            else df.to(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        )
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(resolve_table_path(spark, path, what))


def merge_batches(
    spark: SparkSession,
    batches: Mapping[int, str],
    *newer: DataFrame,
    among: DataFrame | None = None,
) -> DataFrame:
    """Merge a streaming table's ``batches`` with any ``newer`` rows, keeping the latest row per key if it has keys.

    If ``among`` (a DataFrame of keys) is given, rows are filtered to those keys before deduplication.
    """
    start = max(
        (
            number
            for number, folder in batches.items()
            if folder.split("/")[-1].startswith(SNAPSHOT)
        ),
        default=0,
    )
    stored_df = spark.read.parquet(
        *(folder for number, folder in batches.items() if number >= start)
    )
    df = reduce(DataFrame.unionByName, newer, stored_df)
    if among is not None:
        df = df.join(among, among.columns, "left_semi")
    keys = [
        field.name
        for field in stored_df.schema
        if KEY_MARK.items() <= field.metadata.items()
    ]
    if not keys:
        return df
    value_struct = F.struct(
        *(sql.quoted(column) for column in df.columns if column not in keys)
    )
    latest_df = (
        df.groupBy(*keys)
        .agg(F.max_by(value_struct, BATCH_ID).alias("newest"))
        .select(*keys, "newest.*")
    )
    return latest_df.select(*map(sql.quoted, df.columns))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the default scheme and host so that executors resolve it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _glob_paths(spark: SparkSession, folder: str, pattern: str) -> list:
    escaped = re.sub(r"([*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped}/{pattern}")
    return [status.getPath() for status in fs.globStatus(hadoop_path) or ()]


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
