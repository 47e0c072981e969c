"""Queries that apply each operator to a full table in a data directory, called as ``query(spark, data_dir)``."""

import zlib
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.chat import format_reply_trees, learned_text, parse_turns
from creditloom.llm.licenses import scan_licenses
from creditloom.llm.maxscore import quantise_vectors, top_k_search
from creditloom.llm.minhash import MinHashConfig, near_duplicates
from creditloom.llm.mixing import schedule_sources, compute_tempered_mixture
from creditloom.llm.pieces import SentencePieceTokenizer
from creditloom.llm.projections import PStableLSH, near_duplicate_vectors
from creditloom.llm.reply_trees import conversations_to_trees
from creditloom.llm.suffix_tree import fit_suffix_tree
from creditloom.llm.token_files import TokenFile, map_token_files, write_token_files
from creditloom.llm.toxicity import THRESHOLD, ToxicityClassifier, fit_toxicity
from creditloom.sources.storage import read_table, new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return read_table(spark, f"{data_dir}/{name}.parquet", what=f"table of {name}")


def is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out, using a CRC32 of the id so any tool can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == 0).alias("held_out")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity of at least 80%, keeping the first of each cluster."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        MinHashConfig(shingle_words=2, percent=80),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity of at least 0.93, keeping the first of each cluster."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(vectors, PStableLSH(cosine=0.93), within="label")


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length, checksum and first token id.

    Without ``output``, the files are temporary and last only for the lifetime of the Spark application.
    """
    path = output or new_scratch_folder(spark)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, tokenizer, END_ID
    )

    def compute_document_stats(file: TokenFile) -> dict:
        ids = file.tokens.all().astype("<u4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in pairwise(file.offsets.tolist())
        ]
        first_ids = file.tokens.at(file.offsets[:-1]).astype(np.int64)
        return {
            "n_tokens": np.diff(file.offsets),
            "ids_crc32": checksums,
            "first_id": first_ids,
        }

    return map_token_files(
        spark,
        path,
        compute_document_stats,
        "n_tokens bigint, ids_crc32 bigint, first_id bigint",
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in an interleaved schedule, downweighting large sources by a square root."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, compute_tempered_mixture(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree trained on 90% of them, using its unigram root as a baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tree = fit_suffix_tree(docs.filter(~is_held_out(10)))
    train_tokens = F.lit(tree.n_tokens).cast("bigint").alias("train_tokens")
    scores = tree.score(docs)
    return scores.select(
        "doc_id",
        is_held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the assistant message spans as its loss mask."""
    chats = format_reply_trees(
        conversations_to_trees(read_corpus_table(spark, data_dir, "conversations"))
    )
    return chats.select(F.col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then parse the output to compute sizes and hashes of the turns and loss-span text."""
    chats = format_reply_trees(conversations_to_trees(conversations))
    parsed = chats.withColumns(
        {
            "turns": parse_turns("formatted"),
            "learned": learned_text("formatted", "loss_spans"),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train a toxicity classifier on the labelled documents, holding out 20% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(5))
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    score = toxicity_classifier(spark, data_dir).score().alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(5), score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document to SentencePiece ``ids`` and report whether they decode to the original text."""
    tokenizer = SentencePieceTokenizer(spark, model_file)
    return tokenizer.round_trip(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbours of every 50th vector by inner product, after quantising to steps of 1/256."""
    quantised = quantise_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_search(
        quantised.filter("id % 50 = 0"), quantised, k, skip_self=True
    ).withColumnRenamed("id", "vec_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and the most restrictive category among them."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
