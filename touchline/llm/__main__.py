"""The command line of the corpus queries: ``python -m touchline.llm <job> <folder>``."""

from touchline.cli import main
from touchline.llm import queries

JOBS = [
    queries.formatted_conversations,
    queries.repeated_passages,
    queries.page_languages,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.benchmark_overlap,
    queries.archived_pages,
    queries.language_model_scores,
    queries.embedding_clusters,
    queries.token_digests,
    queries.spelling_variants,
]

main(jobs={job.__name__: job for job in JOBS})
