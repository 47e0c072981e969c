"""Entry point for ``python -m creditloom.llm``, with one subcommand per corpus job."""

import sys

from creditloom.cli import main
from creditloom.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.document_licenses,
        queries.language_model_scores,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.nearest_embeddings,
        queries.source_schedule,
        queries.formatted_conversations,
        queries.piece_round_trip,
        queries.token_file_index,
    )
}

if __name__ == "__main__":
    sys.exit(main(offered=JOBS))
