"""Helpers for writing rows to Parquet tables in a data directory without Spark."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.models.trees import TREES_SCHEMA
from creditloom.operators.preparation import CATEGORIES_SCHEMA, FEATURES_SCHEMA
from creditloom.sources.schemas import (
    APPLICATION_SCHEMA,
    LOAN_COLUMNS,
    LOAN_SCHEMA,
    RECORD_SCHEMA,
)

SCHEMAS = {
    "loans": LOAN_SCHEMA,
    "loan_csv_records": RECORD_SCHEMA,
    "applications": APPLICATION_SCHEMA,
    "model_features": FEATURES_SCHEMA,
    "model_categories": CATEGORIES_SCHEMA,
    "model_trees": TREES_SCHEMA,
}

_ARROW_SCALAR_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
_ARROW_TYPES = _ARROW_SCALAR_TYPES | {
    f"array<{name}>": pa.list_(dtype) for name, dtype in _ARROW_SCALAR_TYPES.items()
}
_ARROW_TYPES["timestamp"] = pa.timestamp("us", "UTC")


def add_file(data_dir: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table as a new Parquet file. Columns missing from a row are written as null."""
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def make_timestamp(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2023-04-01 00:00 UTC."""
    return datetime(2023, 4, 1, tzinfo=UTC) + timedelta(hours=hours)


def record_text(**fields: object) -> str:
    """Build a CSV record from the given fields, without quoting or escaping. All other fields are empty."""
    return ",".join(str(fields.get(column, "")) for column in LOAN_COLUMNS)


def make_record(
    record_id: int,
    text: str | None,
    hours: float = 0,
    file_name: str = "a.csv",
    record_no: int = 2,
) -> dict:
    """Build a row for the ``loan_csv_records`` table."""
    return {
        "record_id": record_id,
        "file_name": file_name,
        "record_no": record_no,
        "exported_at": make_timestamp(hours),
        "record_text": text,
    }
