"""Test that queries with a SQL equivalent return the same rows as their reference SQL."""

import pytest

from creditloom.llm import queries
from creditloom.statements import load_job_sql
from tests.llm.corpus import run_corpus_sql
from tests.support.compare import assert_same_table


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.nearest_embeddings,
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_table(
        query(spark, medium_dir).toArrow(),
        run_corpus_sql(load_job_sql(query), medium_dir),
    )
