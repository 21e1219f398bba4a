"""Queries that run each corpus operator on its full input table in a folder, using the production settings.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import InputError
from touchline.llm import (
    archive,
    bpe,
    chat,
    clustering,
    decontamination,
    ngram_model,
    packing,
    repeats,
    search,
    simhash,
    spelling,
    warc,
)
from touchline.llm.language import TextModel, identify_languages
from touchline.llm.staging import stage
from touchline.llm.toxicity import ToxicityModel, fit_toxicity_model
from touchline.sources import storage

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_WORDS = 50
BENCHMARK_WINDOW_WORDS = 10
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id_fold(n_folds: int) -> Column:
    """Assign each document to one of ``n_folds`` folds by the CRC-32 of its id, which other tools can reproduce."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(folder, TOKENIZER_FILE)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the production toxicity model, holding out a third of the labels for evaluation."""
    return fit_toxicity_model(docs, labels.filter(doc_id_fold(3) != 1))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant turns."""
    return chat.format_conversations(table(spark, folder, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and report the size and SHA-256 of its turns and loss-masked text.

    SHA-256 digests of parts cannot be merged, so unlike formatting, this report collects each conversation into one row.
    """
    parts = chat.format_conversations(turns).withColumn("turns", chat.parse_turns())
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parsed_columns = F.array_join(turn_texts, "").alias(
        "said"
    ), chat.extract_masked_text().alias("loss")
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.isnull("part"), "part", "section", *parsed_columns)
            )
        ).alias("parts"),
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sum("escaped_turns").alias("escaped_turns"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.said, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "escaped_turns",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of at least 50 words that occur in an earlier document, and report what was removed."""
    return repeats.build_repeat_report(
        table(spark, folder, "documents"), MIN_REPEAT_WORDS
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page, using a text model fitted on all documents."""
    return identify_languages(
        table(spark, folder, "pages"), TextModel.fit(table(spark, folder, "documents"))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = table(spark, folder, "documents")
    scores = train_toxicity_model(docs, table(spark, folder, "labels")).score(docs)
    return scores.select(
        "doc_id",
        F.coalesce(doc_id_fold(3) == 1, F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product, excluding itself, of each embedding whose id is divisible by 100."""
    vectors = stage(search.quantize(table(spark, folder, "embeddings")))
    query_vectors = vectors.filter("vec_id % 100 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return search.PivotTable.build(vectors).search(query_vectors, k=10)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    docs = table(spark, folder, "documents")
    return packing.pieces(
        packing.pack_sequences(
            docs, tokenizer_file(tokenizer_dir), END_ID, SEQUENCE_TOKENS
        )
    ).drop("ids")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination: matched word count, matched items and longest match."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return decontamination.find_contamination(
        docs, benchmark, BENCHMARK_WINDOW_WORDS
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(longest.words, 0) AS longest_words",
        "longest.start AS longest_start",
        "longest.item_id AS longest_item_id",
    )


def archived_pages(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, restore the records as WARC files, and return an index of the pages read back from them.

    The archive and WARC files are left in ``out_dir``, which defaults to a new directory on shared storage.
    """
    out_dir = out_dir or storage.generate_temp_path(spark, "output")
    archive.archive_pages(table(spark, folder, "pages"), f"{out_dir}/archive")
    warc.write_warc(
        archive.restore_records(spark, f"{out_dir}/archive"), f"{out_dir}/warc"
    )
    return archive.build_page_index(warc.read_warc(spark, f"{out_dir}/warc"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a unigram baseline, trained on a 90% split."""
    corpus = ngram_model.score_corpus(
        table(spark, folder, "documents"), held_out=doc_id_fold(10) == 0
    )
    train_tokens = F.lit(corpus.totals.tokens).cast("long").alias("train_tokens")
    return corpus.scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run three k-means iterations with k=16 and return each embedding's cluster, inertias and centroid digest."""
    vectors = clustering.quantize_embeddings(
        table(spark, folder, "embeddings"), dimensions=64, scale=64
    )
    kmeans_result = clustering.fit_kmeans(
        vectors, clustering.select_initial_centroids(vectors, k=16), rounds=3
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in kmeans_result.centroids
    ]
    centroid_digest = F.get(F.lit(digests).cast("array<string>"), "cluster")
    return clustering.with_inertia(kmeans_result.assignments).withColumn(
        "centroid_sha256", centroid_digest
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = bpe.Codec.from_file(tokenizer_file(tokenizer_dir))
    encoded = bpe.encode(table(spark, folder, "documents"), codec)
    token_stats = encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "ids",
    )
    return (
        bpe.decode(token_stats, codec)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word with at least five letters and at least three occurrences to its likely canonical spelling."""
    return spelling.group_spelling_variants(
        spelling.vocabulary(spelling.extract_words(table(spark, folder, "documents")))
    )
