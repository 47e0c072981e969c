"""Fitted preprocessing that converts a loan or an application into model features.

Training and scoring share the same object to prevent training-serving skew. Applying it takes a projection plus
one lookup per large category dictionary, and also works on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.operators.codebook import Codebook, code_column
from creditloom.operators.columns import nan_to_null
from creditloom.operators.features import RATIOS, with_ratios
from creditloom.session import run_concurrently
from creditloom.sources.storage import new_version, read_table, resolve_table_path
from creditloom.sources.tables import create_small_dataframe

NUMBER, TEXT = "number", "text"

FEATURES_TABLE = "model_features.parquet"
CATEGORIES_TABLE = "model_categories.parquet"
FEATURES_SCHEMA = """feature string, feature_index int, kind string, fill_value double, lower_limit double,
                     upper_limit double, default_category string, unseen_value double"""
CATEGORIES_SCHEMA = "feature string, category string, frequency double"


@dataclass(frozen=True)
class Feature:
    """Preprocessing parameters for a single model feature.

    ``fill_value`` imputes missing numeric values, and features of either kind whose column is absent. Null
    categories map to ``default_category``, as do unseen categories unless ``unseen_value`` is set.
    """

    name: str
    kind: str
    fill_value: float
    lower_limit: float | None = None
    upper_limit: float | None = None
    default_category: str | None = None
    unseen_value: float | None = None

    def cleaned(self) -> str:
        """Return SQL that imputes this feature's numeric column and then clips it to the limits."""
        imputed = (
            f"coalesce({sql.as_double(self.name)}, {sql.literal(self.fill_value)})"
        )
        return sql.clip(imputed, self.lower_limit, self.upper_limit)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: the ordered features, their category encodings and default category codes.

    In the methods below, ``id_column`` uniquely identifies each row, and ``assumed`` supplies constant values for
    categorical features whose columns are absent from the input.
    """

    features: tuple[Feature, ...]
    codebook: Codebook
    default_codes: Mapping[str, float | None]

    @property
    def names(self) -> list[str]:
        """Feature names in model input order."""
        return [feature.name for feature in self.features]

    def transform(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        assumed: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return ``keep_cols`` plus one double column per feature. The first of ``keep_cols`` must be the row id."""
        inputs_df = self.with_inputs(df, keep_cols[0], assumed)
        named_exprs = zip(self._values(inputs_df), map(sql.quoted, self.names))
        return inputs_df.selectExpr(
            *keep_cols, *(f"{expr} AS {name}" for expr, name in named_exprs)
        )

    def with_features(
        self, df: DataFrame, id_column: str, assumed: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add the ``features`` array column, preserving the original columns."""
        inputs_df = self.with_inputs(df, id_column, assumed)
        return inputs_df.selectExpr(
            *map(sql.quoted, df.columns), self.vector_of(inputs_df)
        )

    def with_raw_inputs(
        self, df: DataFrame, assumed: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add the raw inputs that are not source columns: assumed categories and derived ratios."""
        literals = {
            name: F.lit(category)
            for name, category in self._needed(assumed, df).items()
        }
        return with_ratios(
            df.withColumns(literals), [name for name in self.names if name in RATIOS]
        )

    def with_inputs(
        self, df: DataFrame, id_column: str, assumed: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add the raw inputs and a ``code_column`` for each categorical feature that is present or assumed."""
        defaults = {
            feature.name: feature.default_category
            for feature in self.features
            if feature.kind == TEXT
        }
        assumed = self._needed(assumed, df)
        # Assumed categories are constant, so look up their codes once instead of per row.
        overrides = {
            name: category
            for name, category in assumed.items()
            if category != defaults[name]
        }
        codes = {**self.default_codes, **self.codebook.codes_of(overrides)}
        encoded_df = self.codebook.attach(
            df, [name for name in defaults if name in df.columns], id_column
        )
        constants = {
            code_column(name): F.lit(codes[name]).cast("double") for name in assumed
        }
        return self.with_raw_inputs(encoded_df.withColumns(constants), assumed)

    def vector_of(self, inputs_df: DataFrame) -> str:
        """Return SQL that assembles the ``features`` array from the output of ``with_inputs``."""
        return f"array({', '.join(self._values(inputs_df))}) AS features"

    def describe(self) -> DataFrame:
        """Return the feature metadata as a DataFrame."""
        rows = [
            (feature.name, index, *astuple(feature)[1:])
            for index, feature in enumerate(self.features)
        ]
        return create_small_dataframe(
            self.codebook.table.sparkSession, rows, FEATURES_SCHEMA
        )

    def write(self, folder: str) -> None:
        """Write the feature and category tables to a new folder."""
        categories_df = self.codebook.table.selectExpr(
            "feature", "category", "code AS frequency"
        )
        run_concurrently(
            categories_df.sparkSession,
            lambda: self.describe()
            .coalesce(1)
            .write.parquet(f"{folder}/{FEATURES_TABLE}"),
            lambda: categories_df.write.parquet(f"{folder}/{CATEGORIES_TABLE}"),
        )

    def save(self, path: str) -> None:
        """Publish the preparation at ``path``, replacing any previous version."""
        with new_version(self.codebook.table.sparkSession, path) as folder:
            self.write(folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load a preparation saved on its own, in a model bundle or with a processed table."""
        folder = resolve_table_path(spark, path, "preparation")
        features_df = read_features(spark, folder)
        categories_df = read_categories(spark, folder)
        rows, codebook = run_concurrently(
            spark,
            nan_to_null(features_df).collect,
            lambda: Codebook.measure(
                categories_df.withColumnRenamed("frequency", "code")
            ),
        )
        rows.sort(key=lambda row: (row.feature_index, row.feature))
        features = tuple(map(_row_to_feature, rows))
        return cls(
            features,
            codebook,
            codebook.codes_of({f.name: f.default_category for f in features}),
        )

    def _needed(
        self, assumed: Mapping[str, str] | None, df: DataFrame
    ) -> dict[str, str]:
        missing_cols = set(self.names) - set(df.columns)
        return {
            name: category
            for name, category in (assumed or {}).items()
            if name in missing_cols
        }

    def _values(self, inputs_df: DataFrame) -> list[str]:
        present_cols = set(inputs_df.columns)
        return [
            self._value(feature, feature.name in present_cols)
            for feature in self.features
        ]

    def _value(self, feature: Feature, is_present: bool) -> str:
        fill = sql.literal(feature.fill_value)
        if feature.kind == NUMBER:
            return (
                feature.cleaned()
                if is_present
                else sql.clip(fill, feature.lower_limit, feature.upper_limit)
            )
        if not is_present:
            return fill
        fallback = sql.literal(self.default_codes[feature.name] or 0.0)
        if feature.unseen_value is not None:
            fallback = f"IF({sql.quoted(feature.name)} IS NULL, {fallback}, {sql.literal(feature.unseen_value)})"
        return f"coalesce({sql.quoted(code_column(feature.name))}, {fallback})"


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feature table of a saved preparation or model bundle."""
    return read_table(
        spark, f"{folder}/{FEATURES_TABLE}", FEATURES_SCHEMA, "model feature table"
    )


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Read the category table of a saved preparation or model bundle."""
    return read_table(
        spark, f"{folder}/{CATEGORIES_TABLE}", CATEGORIES_SCHEMA, "model category table"
    )


def _row_to_feature(row: Row) -> Feature:
    """Convert a feature table row to a ``Feature``, ignoring any limits stored for a categorical feature."""
    limits = (row.lower_limit, row.upper_limit) if row.kind == NUMBER else (None, None)
    return Feature(
        row.feature,
        row.kind,
        row.fill_value,
        *limits,
        row.default_category,
        row.unseen_value,
    )
