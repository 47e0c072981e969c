"""Model bundle: all scoring artifacts, stored as a directory of Parquet tables and published atomically."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from creditloom.models.trees import TERMS_SCHEMA, TREES_SCHEMA, Ensemble, Term, Tree
from creditloom.operators.preparation import Preparation
from creditloom.session import run_concurrently
from creditloom.sources.storage import (
    exists,
    new_version,
    read_table,
    resolve_table_path,
)
from creditloom.sources.tables import create_small_dataframe

TREES_TABLE = "model_trees.parquet"
TERMS_TABLE = "model_terms.parquet"
METRICS_TABLE = "model_metrics.parquet"
METRICS_SCHEMA = "metric string, value double"


@dataclass(frozen=True)
class Bundle:
    """A trained model with its fitted preprocessing and test set metrics."""

    preparation: Preparation
    ensemble: Ensemble
    metrics: Mapping[str, float | None] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        """Load the bundle published at ``path``, or the model tables stored directly in that directory."""
        bundle_dir = resolve_table_path(spark, path, "model bundle")
        trees_df = read_table(
            spark, f"{bundle_dir}/{TREES_TABLE}", TREES_SCHEMA, "model bundle"
        )
        preparation, trees, terms, metrics = run_concurrently(
            spark,
            lambda: Preparation.load(spark, bundle_dir),
            lambda: sorted(Tree(*row) for row in trees_df.collect()),
            lambda: sorted(
                Term(*row)
                for row in _read_rows_if_exists(
                    spark, f"{bundle_dir}/{TERMS_TABLE}", TERMS_SCHEMA
                )
            ),
            lambda: read_metrics(spark, bundle_dir),
        )
        return cls(preparation, Ensemble(preparation.names, trees, terms), metrics)

    def publish(self, spark: SparkSession, path: str) -> None:
        """Replace the bundle at ``path``. Readers see the previous version until all tables are written."""
        tables = {
            TREES_TABLE: create_small_dataframe(
                spark, self.ensemble.trees, TREES_SCHEMA
            ),
            TERMS_TABLE: create_small_dataframe(
                spark, self.ensemble.terms, TERMS_SCHEMA
            ),
            METRICS_TABLE: create_small_dataframe(
                spark, self.metrics.items(), METRICS_SCHEMA
            ),
        }
        with new_version(spark, path) as version_dir:
            writes = (
                partial(df.coalesce(1).write.parquet, f"{version_dir}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(
                spark, lambda: self.preparation.write(version_dir), *writes
            )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's ``split_count`` and ``total_gain`` across all trees."""
        return create_small_dataframe(
            spark,
            self.ensemble.split_totals(),
            "feature string, split_count bigint, total_gain double",
        )


def read_metrics(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Read only the metrics of the bundle at ``path``. Externally trained models may have none."""
    return dict(
        _read_rows_if_exists(
            spark,
            f"{resolve_table_path(spark, path, 'model bundle')}/{METRICS_TABLE}",
            METRICS_SCHEMA,
        )
    )


def _read_rows_if_exists(spark: SparkSession, path: str, schema: str) -> list[Row]:
    return read_table(spark, path, schema).collect() if exists(spark, path) else []
