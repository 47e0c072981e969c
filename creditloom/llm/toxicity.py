"""Train a toxicity classifier on labelled documents and use it to score or filter a corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.errors import require_columns
from creditloom.llm.subwords import (
    OptimizerConfig,
    SubwordModel,
    fit_subwords,
    compute_word_weights,
)
from creditloom.llm.tasks import Batches, slice_batches, text_or_empty, select_texts
from creditloom.sources.storage import materialize

THRESHOLD = 0.5

_BAGS_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "toxic": pa.int32(),
        "words": pa.list_(pa.string()),
        "shares": pa.list_(pa.float64()),
    }
)
_MODEL_SCHEMA = "keys array<bigint>, vectors array<double>, weights array<double>, bias array<double>"


@dataclass(frozen=True)
class ToxicityClassifier:
    """A classifier trained on a bounded sample. It is serialized with the tasks, so inference needs no shuffle."""

    model: SubwordModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, without truncating it. A null text is treated as empty."""
        model = self.model

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = slice_batches(iter([pa.record_batch({"text": texts})]))
            return pa.array(
                np.concatenate([model.score(batch["text"]) for batch in batches])
            )

        # The UDF is deterministic; the flag only stops Spark from re-evaluating it in pushed-down filters.
        return toxicity.asNondeterministic()(text_or_empty(text))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows whose text scores below ``threshold``, with all columns. Rows are scored independently."""
        require_columns(docs, "text")
        return docs.where(self.score() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    config: OptimizerConfig = OptimizerConfig(),
) -> ToxicityClassifier:
    """Train a classifier on at most ``rows_per_class`` documents of each class in ``labels`` (``doc_id``, ``toxic``).

    Documents are sampled by a hash of the id and reweighted to the original class proportions. A single task trains on
    their bags of words, using all n-grams as features; the regularization penalty determines which vectors stay zero.

    Labels other than 0 and 1, or without a matching document, are ignored, and conflicting labels resolve to the
    maximum. Sampled texts are deduplicated within each class. With no labels every text scores below the threshold,
    and with only one class every text is assigned to that class.
    """
    require_columns(labels, "doc_id", "toxic")
    texts = select_texts(docs)
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
        "toxic IN (0, 1)"
    )
    doc_labels = valid_labels.join(texts, "doc_id", "left_semi")
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    clean, toxic = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id", F.lit(config.seed)))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sample = materialize(
        texts.join(F.broadcast(clean.union(toxic)), "doc_id")
        .select("text", "toxic")
        .distinct()
    )

    def build_bags_of_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            features = dict(
                zip(("words", "shares"), compute_word_weights(batch["text"]))
            )
            yield pa.record_batch(
                {"place": batch["place"], "toxic": batch["toxic"], **features}
            )

    def train(batches: Batches) -> Batches:
        # Sort by hash so that the optimizer's floating-point sums do not depend on partitioning or row order.
        rows = pa.Table.from_batches(
            (batch.cast(_BAGS_SCHEMA) for batch in batches), _BAGS_SCHEMA
        ).sort_by("place")
        words, word_weights = (
            rows[name].combine_chunks() for name in ("words", "shares")
        )
        targets = rows["toxic"].to_numpy()
        del rows
        sample_weights = (
            np.array([class_counts.get(label, 0) for label in (0, 1)])[targets]
            / np.bincount(targets)[targets]
        )
        sample_weights *= len(targets) / max(sample_weights.sum(), 1)
        model = fit_subwords(words, word_weights, targets, sample_weights, config)
        del words, word_weights
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {name: [values.ravel()] for name, values in model._asdict().items()}
        )

    bags = sample.withColumn("place", F.xxhash64("text", "toxic")).mapInArrow(
        build_bags_of_words, from_arrow_schema(_BAGS_SCHEMA)
    )
    # Spark launches no task for an empty sample, so fall back to training on the driver.
    [fitted] = (
        bags.repartition(1).mapInArrow(train, _MODEL_SCHEMA).collect()
        or next(train(iter([]))).to_pylist()
    )
    vectors = np.reshape(fitted["vectors"], (-1, config.dimension))
    softmax = np.reshape(fitted["weights"], (-1, 2))
    keys = np.array(fitted["keys"], np.int64)
    bias = np.array(fitted["bias"])
    return ToxicityClassifier(SubwordModel(keys, vectors, softmax, bias))
