"""Calibration of model scores to observed default rates using isotonic regression."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.storage import materialize, publish_table, read_table
from creditloom.sources.tables import create_small_dataframe

_SCHEMA = "score double, rate double"


class Calibration(NamedTuple):
    """Calibration curve: default ``rates`` at ascending ``scores``, the endpoints of each constant-rate segment.

    Segment rates are distinct fractions, so n loans produce at most about n ** (2 / 3) segments, and typically
    n ** (1 / 3).
    """

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, scored_df: DataFrame) -> "Calibration":
        """Fit a non-decreasing regression of ``label`` on ``score``. MLlib pools adjacent violators per score range."""
        points_df = materialize(
            scored_df.groupBy("score").agg(
                F.avg("label").alias("label"), F.count("*").alias("n")
            )
        )
        if points_df.isEmpty():
            return cls(np.empty(0), np.empty(0))
        model = IsotonicRegression(featuresCol="score", weightCol="n").fit(points_df)
        return cls(model.boundaries.toArray(), model.predictions.toArray().clip(0, 1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        """Load the calibration saved at ``path``."""
        table = (
            read_table(spark, path, _SCHEMA, "calibration").toArrow().sort_by("score")
        )
        return cls(table["score"].to_numpy(), table["rate"].to_numpy())

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the calibration at ``path``, replacing any previous version."""
        publish_table(
            create_small_dataframe(
                spark, zip(self.scores, self.rates), _SCHEMA
            ).coalesce(1),
            path,
        )

    def rate_at(self, score_col: str) -> Column:
        """Return the linearly interpolated default rate, clamped to the endpoints outside the fitted score range.

        The result is null if the calibration was fitted on empty data.
        """
        scores, rates = self

        @F.arrow_udf("double")
        def calibrate(values: pa.Array) -> pa.Array:
            return pa.array(np.interp(values.to_numpy(), scores, rates))

        return calibrate(score_col) if len(scores) else F.lit(None).cast("double")
