"""Small test corpora. All texts, conversations and vectors are synthetic."""

from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.tables import create_small_dataframe

# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "id bucket size score ids kept component_id n_tokens matches position slot stream doc row".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "one",
    "two  blanks   and more \n\n ",
    "ÉCOLE école 梦 \U0001d518\U0001f600 no\xa0break\u3000 wide \x00 \x1c",
    "it's <s> </s> <unk> <|endoftext|> <0x41>",
    "=" * 300 + " " * 40 + "a" * 301,
]


def generate_words(rng: Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a heavily skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows covering every edge-case text, a very long text, a duplicate row and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(Random(1), 500_000))], -3)
    )
    return [*rows, rows[5], (None, "no id here")]


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions in operators."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: F.lit("unrelated")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[bytes]:
    """Split text into lowercase words. Using bytes gives the required ASCII-only case and whitespace handling."""
    return (text or "").encode().lower().split()


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "embeddings", "conversations"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(query).to_arrow_table()
