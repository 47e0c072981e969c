"""Turn raw documents into token ids for training: filter toxic text, remove near duplicates, mix sources, tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Stage outputs are
materialized as Parquet, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.minhash import MinHashConfig, drop_near_duplicates
from creditloom.llm.mixing import mix_sources, compute_tempered_mixture
from creditloom.llm.pieces import SentencePieceTokenizer
from creditloom.llm.queries import PIECE_MODEL, read_corpus_table, toxicity_classifier
from creditloom.sources.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity_classifier(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with MinHash, using five-word shingles and an 80% similarity threshold."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources with square-root tempered weights, downsampling the large ones."""
    return mix_sources(docs, compute_tempered_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, and check that they decode to the original text."""
    return SentencePieceTokenizer(spark, PIECE_MODEL).round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
