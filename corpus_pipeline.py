"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, near duplicates, passages repeated across documents and benchmark-contaminated documents, in
that order, then packs the rest. Each stage reads the full output of the previous stage from Parquet on shared
storage, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.cli import main
from touchline.llm import decontamination, packing, queries, repeats, simhash
from touchline.llm.staging import stage
from touchline.sources.storage import compute_with_cleanup, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the ``labels`` table in ``sf_dir``.

    If there are too few labels or only one class, the stage warns and keeps every row. Null text is scored as empty,
    long text is not truncated, and duplicate rows get the same score. All input columns are preserved regardless of
    name. Empty input returns an empty DataFrame.
    """
    model = queries.train_toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return model.drop_toxic(docs, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-identical documents, keeping a single row with the lowest ID in each group.

    Texts with no words form one group, long text is hashed without truncation, and rows with a null ID are kept. All
    input columns are preserved regardless of name. Empty input returns an empty DataFrame.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages from all but the first document containing them, and drop documents left empty.

    Other rows are unchanged, including those with null or empty text or a null ID. Long text is compared without
    truncation, and duplicate rows get the same edits. All input columns are preserved regardless of name. Empty input
    returns an empty DataFrame.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return repeats.remove_repeats(
        docs, queries.MIN_REPEAT_WORDS, length_column=length_column
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with the ``benchmark`` table in ``sf_dir``.

    Rows with null or empty text are kept, long text is searched without truncation, and duplicate rows are kept or
    dropped together. All input columns are preserved regardless of name. Empty input returns an empty DataFrame.
    """
    benchmark = queries.table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(
        docs, benchmark, queries.BENCHMARK_WINDOW_WORDS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk, with its token IDs and sequence position.

    Null or empty text becomes a single EOS token, long text is split into as many chunks as needed, and duplicate rows
    are packed separately. Extra columns are ignored. Empty input returns an empty DataFrame.
    """
    sequences = packing.pack_sequences(
        docs, queries.tokenizer_file(), queries.END_ID, queries.SEQUENCE_TOKENS
    )
    return packing.pieces(sequences)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns an empty DataFrame."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        previous_docs, docs = docs, compute_with_cleanup(
            lambda: stage(transform(spark, docs, sf_dir))
        )
        release(previous_docs)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
