import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from touchline.llm import ngram_model
from touchline.llm.ngram_model import COUNT_BUCKETS, is_in_deleted_split, score_corpus
from touchline.llm.queries import language_model_scores, table


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceNgramCounts:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.ngrams = Counter(
            ngram
            for text in texts
            for token_ngrams in self.ngrams_of(text)
            for ngram in token_ngrams
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())

    def ngrams_of(self, text: str) -> list[list[tuple]]:
        padded = ["start"] * self.order + tokenize(text)
        ends = range(self.order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - length : end]) for length in range(1, self.order + 1)]
            for end in ends
        ]

    def events(self, text: str, vocab_size: int):
        for token_ngrams in self.ngrams_of(text):
            context_counts = [
                self.contexts[ngram[:-1]]
                for ngram in token_ngrams
                if self.contexts[ngram[:-1]]
            ]
            estimates = [
                self.ngrams[ngram] / (self.contexts[ngram[:-1]] or 1)
                for ngram in token_ngrams
            ]
            yield len(context_counts) * COUNT_BUCKETS + int(
                math.log2(context_counts[-1])
            ), np.array([1 / (vocab_size + 1), *estimates])


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text in which each word is usually determined by the previous word."""
    rng, words = random.Random(seed), [0]
    for _ in range(rng.randrange(40)):
        words.append(
            (3 * words[-1] + 1) % 17 if rng.random() < 0.7 else rng.randrange(300)
        )
    return " ".join(f"{rng.choice('wW')}{word}" for word in words[1:])


@pytest.mark.parametrize(
    "order, block_tokens, fan_out",
    [(3, 200, 3), (2, 10**6, 256)],
    ids=["relayed", "direct"],
)
def test_weights_and_scores_match_reference_implementation(
    spark, order, block_tokens, fan_out
):
    texts = [generate_markov_text(doc_id) for doc_id in range(120)]
    docs_df = create_df(spark, list(enumerate(texts)))
    options = {
        "deleted_share": 0.3,
        "max_iterations": 3,
        "tolerance": 0,
        "block_tokens": block_tokens,
    }
    corpus = score_corpus(
        docs_df, F.col("doc_id") >= 100, order, fan_out=fan_out, **options
    )

    deleted_ids = {
        doc_id
        for doc_id, _ in sorted_rows(docs_df.filter(is_in_deleted_split(0.3)))
        if doc_id < 100
    }
    vocab_size = len({token for text in texts[:100] for token in tokenize(text)})
    retained_counts = ReferenceNgramCounts(
        [texts[doc_id] for doc_id in range(100) if doc_id not in deleted_ids], order
    )
    events = [
        event
        for doc_id in deleted_ids
        for event in retained_counts.events(texts[doc_id], vocab_size)
    ]
    prior = np.array(
        [
            [length <= bucket // COUNT_BUCKETS for length in range(order + 1)]
            for bucket in range(256)
        ]
    )
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(3):
        soft_counts = prior.astype(float)
        for bucket, estimates in events:
            soft_counts[bucket] += (
                weights[bucket] * estimates / (weights[bucket] @ estimates)
            )
        weights = soft_counts / soft_counts.sum(axis=1, keepdims=True)
    fitted_buckets = sorted({bucket for bucket, _ in events})
    for bucket in range(256):
        if same_order_buckets := [
            other
            for other in fitted_buckets
            if other // COUNT_BUCKETS == bucket // COUNT_BUCKETS
        ]:
            weights[bucket] = weights[
                min(same_order_buckets, key=lambda other: abs(other - bucket))
            ]
    assert corpus.weights == pytest.approx(weights[: len(corpus.weights)], abs=1e-6)

    train_counts = ReferenceNgramCounts(texts[:100], order)
    actual = sorted_rows(corpus.scores, "doc_id", "score", "base_score")
    assert [score for _, score, _ in actual] == pytest.approx(
        [
            sum(
                math.log10(weights[bucket] @ p)
                for bucket, p in train_counts.events(text, vocab_size)
            )
            for text in texts
        ]
    )
    assert sum(score for _, score, _ in actual[100:]) > 0.9 * sum(
        base_score for *_, base_score in actual[100:]
    )


def test_bucket_seen_only_in_full_counts_inherits_fitted_weights(spark):
    docs_df = create_df(
        spark,
        [(doc_id, random_text(doc_id, 9, vocabulary=20)) for doc_id in range(103)],
    )
    corpus = score_corpus(docs_df, F.lit(False), order=1)
    fitted_weights, inherited_weights = corpus.weights[
        COUNT_BUCKETS + 9 : COUNT_BUCKETS + 11
    ]
    assert (
        corpus.totals.tokens == 2**10 + 6
        and (inherited_weights == fitted_weights).all()
        and inherited_weights[1] != 0.5
    )


def test_request_count_scales_linearly_with_corpus_size(spark, monkeypatch):
    original_answered = ngram_model._answered
    request_counts = []

    def spy_answered(requests_df, *routing_args):
        request_counts.append(requests_df.count())
        return original_answered(requests_df, *routing_args)

    def count_requests_by_level(n_docs: int) -> list[int]:
        request_counts.clear()
        docs_df = create_df(
            spark, [(doc_id, random_text(doc_id, 99)) for doc_id in range(n_docs)]
        )
        score_corpus(
            docs_df,
            F.lit(False),
            order=1,
            deleted_share=0,
            block_tokens=100,
            fan_out=4,
            max_iterations=0,
        )
        return list(request_counts)

    monkeypatch.setattr(ngram_model, "_answered", spy_answered)
    small = count_requests_by_level(16)
    large = count_requests_by_level(64)
    assert (
        (small[0], large[0]) == (4 * 16, 4 * 64)
        and max(large) <= 4 * max(small)
        and len(large) == len(small) + 1
    )


def test_sample_has_exact_counts_and_beats_baseline_on_held_out_text(spark, samples):
    data_dir = str(samples / "sf0.01")
    tokens = {
        doc_id: tokenize(text)
        for doc_id, text in sorted_rows(
            table(spark, data_dir, "documents"), "doc_id", "text"
        )
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    actual = sorted_rows(language_model_scores(spark, data_dir))
    for (doc_id, doc_tokens), row in zip(tokens.items(), actual, strict=True):
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in doc_tokens
        )
        assert row[:6] == (
            doc_id,
            doc_id in held_out_ids,
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            total,
            pytest.approx(base_score),
        )
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


def test_edge_case_documents(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, edge_case_documents())
    ).withColumn("role", F.lit("clash"))
    actual = sorted_rows(score_corpus(docs_df, F.col("doc_id") == 6).scores)
    assert [row[:4] for row in actual] == [
        *[
            (doc_id, False, size, size)
            for doc_id, size in [(1, 1), (2, 1), (3, 1), (4, 450_001), (5, 7), (5, 7)]
        ],
        *[
            (doc_id, True, size, 1)
            for doc_id, size in [(6, 4), (6, 5), (None, 1), (None, 6)]
        ],
    ]
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_empty_training_set_and_empty_input(spark):
    assert sorted_rows(
        score_corpus(create_df(spark, [(1, "a b")]), F.lit(True), order=1).scores
    ) == [(1, True, 3, 0, 0.0, 0.0)]
    assert sorted_rows(score_corpus(create_df(spark, []), F.lit(False)).scores) == []
