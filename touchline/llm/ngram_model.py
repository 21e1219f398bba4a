"""Score documents with an n-gram language model using deleted interpolation.

The model interpolates the maximum-likelihood estimates of all orders with a uniform distribution. Mixture weights are
bucketed by the longest context seen in training and by that context's count, in powers of two. They are fitted with
expectation-maximisation (EM) on a *deleted* split of the training documents, using counts from the remaining *retained*
split. Scoring then uses the counts from both splits.

N-grams are not pruned and the vocabulary is not broadcast. Documents are packed into blocks. Each block sends its
distinct n-grams, as 64-bit hashes with local counts, to the shards that own them, and receives the corpus counts in the
same order. This avoids skew: an n-gram costs one entry per block regardless of its frequency.

Each block sends a fixed number of messages, one per hash range. When a range is too large for one task, *relays*
(intermediate aggregators) each merge the messages from a subset of blocks, subdivide the range and return the corpus
counts, recursing as needed. This keeps messages large and their number linear in the corpus size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from touchline.llm.batches import (
    offsets,
    run_start_mask,
    split_text_batches,
    to_utf8_bytes,
    hash_words,
)
from touchline.llm.staging import stage
from touchline.sources.storage import compute_with_cleanup, release

# Document roles: the two training splits, and held-out documents that are only scored.
RETAINED, DELETED, ONLY_SCORED = range(3)

# Target tokens per block, and roughly the entries per relay or shard. Each uses a few hundred bytes of task memory.
BLOCK_TOKENS = 2**20

# Maximum messages sent per block or relay. One relay level then supports 70 billion tokens, and two support 18 trillion.
FAN_OUT = 256

# Buckets per context length: one for each power of two that a count can reach.
COUNT_BUCKETS = 64

# Whitespace is never a token, so its hashes are safe to use as start- and end-of-document sentinels.
_START, _END = np.uint64(xxh3_64_intdigest(b" ")), np.uint64(xxh3_64_intdigest(b"\n"))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCKS_SCHEMA = "block long, role int, n_docs long, n_tokens long, doc_ids array<long>, vocabulary binary, tokens binary"
_REQUESTS_SCHEMA = (
    "shard long, block long, role int, width int, ngrams binary, counts binary"
)
_REPLIES_SCHEMA = "block long, role int, shard long, width int, trained binary, retained binary, n_distinct long"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class CorpusTotals:
    """Document count, token count and vocabulary size of the corpus used for n-gram counts."""

    docs: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-document scores, training corpus totals, and mixture weights (one row per bucket)."""

    scores: DataFrame
    totals: CorpusTotals
    weights: np.ndarray


def is_in_deleted_split(fraction: float) -> Column:
    """Return whether a training document is in the deleted split, which is used to fit the mixture weights."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < fraction * 2**20


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    deleted_share: float = 0.1,
    base_smoothing: float = 0.1,
    max_iterations: int = 30,
    tolerance: float = 1e-3,
    block_tokens: int = BLOCK_TOKENS,
    fan_out: int = FAN_OUT,
) -> ScoredCorpus:
    """Train on the documents where ``held_out`` is false, then score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The scores contain ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability of the text) and
    ``base_score`` (the same under a unigram model with additive smoothing of ``base_smoothing``). Out-of-vocabulary
    words share one vocabulary entry. EM stops once the per-token log-likelihood improves by less than ``tolerance``.
    A bucket with no deleted tokens falls back to the weights of the nearest fitted bucket.

    Null or empty text yields only the end token, and a very long document gets its own block. Rows with null or
    duplicate ids are still counted and scored, and a null ``held_out`` is treated as true. With no training data all
    scores are 0, and with an empty deleted split all usable orders are weighted equally. Other columns are ignored, and
    empty input produces no scores.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("The order is at least 1, and the fan-out at least 2")
    role = F.when(
        ~held_out,
        F.when(is_in_deleted_split(deleted_share), DELETED).otherwise(RETAINED),
    ).otherwise(ONLY_SCORED)
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        role.alias("role"),
        F.spark_partition_id().alias("task"),
    )
    blocks = stage(
        input_df.mapInArrow(
            partial(_pack_blocks, block_tokens=block_tokens), _BLOCKS_SCHEMA
        )
    )

    role_totals = np.zeros((3, 2), np.int64)
    for role_id, *counts in blocks.groupBy("role").sum("n_docs", "n_tokens").collect():
        role_totals[role_id] = counts
    load = role_totals[:, 1].sum() / block_tokens / fan_out
    replies = [
        _lookup_corpus_counts(blocks, length, load, fan_out)
        for length in range(order, 0, -1)
    ]
    vocab_size = replies[-1].agg(F.sum("n_distinct")).first()[0] or 0
    replies = reduce(DataFrame.union, replies)

    in_deleted_split = F.col("role") == DELETED
    retained_totals = CorpusTotals(*role_totals[RETAINED].tolist(), vocab_size)
    events = _apply_with_counts(
        blocks.filter(in_deleted_split),
        replies.filter(in_deleted_split).drop("trained"),
        partial(_compute_deleted_events, order=order, totals=retained_totals),
        "buckets binary, estimates binary",
    )
    events = stage(events)
    weights = _fit_mixture_weights(events, order, max_iterations, tolerance)
    release(events)

    totals = CorpusTotals(
        *(role_totals[RETAINED] + role_totals[DELETED]).tolist(), vocab_size
    )
    score_fn = partial(
        _score_block,
        order=order,
        totals=totals,
        weights=weights,
        base_smoothing=base_smoothing,
    )
    return ScoredCorpus(
        _apply_with_counts(blocks, replies.drop("retained"), score_fn, _SCORES_SCHEMA),
        totals,
        weights,
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole documents into single-role blocks, dictionary-encoding the tokens within each block."""
    buffered_docs, buffered_token_counts, block_id = {}, {}, None

    def flush_block(role: int) -> pa.RecordBatch:
        nonlocal block_id
        block_id += 1
        doc_ids, tokens = zip(*buffered_docs.pop(role))
        encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
        return pa.record_batch(
            {
                "block": [block_id],
                "role": pa.array([role], pa.int32()),
                "n_docs": [len(doc_ids)],
                "n_tokens": [buffered_token_counts.pop(role)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                "tokens": [encoded.indices.to_numpy().tobytes()],
            }
        )

    for batch in split_text_batches(batches):
        block_id = batch["task"][0].as_py() << 32 if block_id is None else block_id
        for doc_id, role, text in zip(
            batch["doc_id"].to_pylist(),
            batch["role"].to_pylist(),
            to_utf8_bytes(batch["text"]),
        ):
            tokens = np.append(hash_words(text.lower()), _END)
            buffered_docs.setdefault(role, []).append((doc_id, tokens))
            buffered_token_counts[role] = buffered_token_counts.get(role, 0) + len(
                tokens
            )
            if buffered_token_counts[role] >= block_tokens:
                yield flush_block(role)
    yield from map(flush_block, list(buffered_docs))


def _read_block_tokens(
    blocks: pa.RecordBatch | pa.Table, row_index: int = 0
) -> np.ndarray:
    vocabulary = np.frombuffer(blocks["vocabulary"][row_index].as_py(), np.uint64)
    return vocabulary[np.frombuffer(blocks["tokens"][row_index].as_py(), np.int32)]


def _lag_within_document(
    values: np.ndarray, tokens: np.ndarray, fill_value
) -> np.ndarray:
    """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
    return np.roll(np.where(tokens == _END, fill_value, values), 1)


def _extend_ngram_hashes(ngrams: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Given the hash of the n-gram ending at each token, return the hash of the (n+1)-gram ending there."""
    return _lag_within_document(ngrams, tokens, _START) * _HASH_MULTIPLIER + tokens


def _pack_binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return consecutive slices of ``values`` as a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _unpack_counts(messages: pa.Table, column: str) -> np.ndarray:
    """Decode and concatenate the counts in ``column`` across all messages."""
    payloads = zip(messages[column].to_pylist(), messages["width"].to_pylist())
    return np.concatenate(
        [np.frombuffer(payload, f"u{width}") for payload, width in payloads]
    )


def _build_count_requests(
    ngrams: np.ndarray,
    counts: np.ndarray,
    shards: int,
    sender_id: pa.Scalar,
    role: pa.Scalar,
) -> pa.RecordBatch:
    """Range-partition sorted hashes and their counts into ``shards`` shards, with one request per non-empty shard."""
    shard_ids = ((ngrams >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int64
    )
    bounds = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
    counts = _downcast_counts(counts)
    constant_columns = {
        "block": sender_id,
        "role": role,
        "width": pa.scalar(counts.itemsize, pa.int32()),
    }
    return pa.record_batch(
        {"shard": shard_ids[bounds[:-1]]}
        | {
            name: pa.repeat(value, len(bounds) - 1)
            for name, value in constant_columns.items()
        }
        | {
            "ngrams": _pack_binary_slices(ngrams, bounds),
            "counts": _pack_binary_slices(counts, bounds),
        }
    )


def _lookup_corpus_counts(
    blocks: DataFrame, length: int, load: float, fan_out: int
) -> DataFrame:
    """Look up the corpus counts of each block's distinct n-grams of the given length, in hash order."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ngrams = tokens = _read_block_tokens(batch, i)
                for _ in range(length - 1):
                    ngrams = _extend_ngram_hashes(ngrams, tokens)
                yield _build_count_requests(
                    *np.unique(ngrams, return_counts=True),
                    fan_out,
                    batch["block"][i],
                    batch["role"][i],
                )

    requests = blocks.select("block", "role", "vocabulary", "tokens").mapInArrow(
        generate_requests, _REQUESTS_SCHEMA
    )
    return compute_with_cleanup(
        lambda: stage(
            _answered(requests, fan_out, load, fan_out).withColumn(
                "length", F.lit(length)
            )
        )
    )


def _answered(requests: DataFrame, shards: int, load: float, fan_out: int) -> DataFrame:
    """Return the replies to count requests, adding relay levels while the shards are overloaded.

    ``load`` is the input size of each of the ``shards`` shards, as a multiple of the target size for one task.
    """
    if load <= 1:
        return requests.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, _REPLIES_SCHEMA
        )
    n_relays = math.ceil(load)
    split_factor = min(math.ceil(load), fan_out)

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        ngrams, inverse_indices, _ = _merge_requests(relay_requests)
        counts = np.bincount(inverse_indices, _unpack_counts(relay_requests, "counts"))
        return pa.table(
            _build_count_requests(
                ngrams,
                counts,
                shards * split_factor,
                relay_requests["relay"][0],
                relay_requests["role"][0],
            )
        )

    def distribute_replies(relay_requests: pa.Table, replies: pa.Table) -> pa.Table:
        totals = [
            _unpack_counts(replies.sort_by("shard"), column)
            for column in ("trained", "retained")
        ]
        return _build_count_replies(
            relay_requests,
            *_merge_requests(relay_requests)[1:],
            *totals,
            replies["n_distinct"].to_numpy().sum(),
        )

    # Each relay handles senders of a single role, so the next level can treat it like any other block.
    routed_requests = stage(
        requests.withColumn(
            "relay", F.pmod(F.xxhash64("block"), F.lit(n_relays)) * 3 + F.col("role")
        )
    )
    requests_by_relay = routed_requests.groupBy("shard", "relay")
    child_replies = _answered(
        requests_by_relay.applyInArrow(forward_requests, _REQUESTS_SCHEMA),
        shards * split_factor,
        load / split_factor,
        fan_out,
    )
    replies_by_relay = child_replies.withColumn(
        "parent", F.expr(f"shard div {split_factor}")
    ).groupBy("parent", "block")
    return requests_by_relay.cogroup(replies_by_relay).applyInArrow(
        distribute_replies, _REPLIES_SCHEMA
    )


def _merge_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes across requests, each entry's index into them, and the entry count per request."""
    ngrams = [
        np.frombuffer(payload, np.uint64) for payload in requests["ngrams"].to_pylist()
    ]
    return *np.unique(np.concatenate(ngrams), return_inverse=True), np.array(
        [len(hashes) for hashes in ngrams]
    )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    _, inverse_indices, sizes = _merge_requests(requests)
    counts = _unpack_counts(requests, "counts")
    roles = np.repeat(requests["role"].to_numpy(), sizes)
    trained, retained = (
        np.bincount(inverse_indices, counts * (roles <= max_role))
        for max_role in (DELETED, RETAINED)
    )
    return _build_count_replies(
        requests, inverse_indices, sizes, trained, retained, np.count_nonzero(trained)
    )


def _build_count_replies(
    requests: pa.Table,
    inverse_indices: np.ndarray,
    sizes: np.ndarray,
    trained: np.ndarray,
    retained: np.ndarray,
    n_distinct: int,
) -> pa.Table:
    """Build one reply per request with the training counts, plus the retained counts for deleted-split requests."""
    trained = _downcast_counts(trained)
    in_deleted_split = requests["role"].to_numpy() == DELETED
    retained_counts = retained.astype(trained.dtype)[
        inverse_indices[np.repeat(in_deleted_split, sizes)]
    ]
    return pa.table(
        {
            **{name: requests[name] for name in ("block", "role", "shard")},
            "width": np.full(len(sizes), trained.itemsize, np.int32),
            "trained": _pack_binary_slices(trained[inverse_indices], offsets(sizes)),
            "retained": _pack_binary_slices(
                retained_counts, offsets(sizes * in_deleted_split)
            ),
            "n_distinct": np.where(np.arange(len(sizes)) == 0, n_distinct, 0),
        }
    )


def _apply_with_counts(
    blocks: DataFrame, replies: DataFrame, func: Callable, schema: str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(
        replies.drop("role", "n_distinct").groupBy("block")
    )
    return cogrouped.applyInArrow(lambda block, counts: func(block, counts), schema)


def _estimate_token_probabilities(
    tokens: np.ndarray, replies: pa.Table, column: str, order: int, totals: CorpusTotals
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's bucket, its probability estimates (uniform, then one per order), and its unigram count."""
    replies = replies.sort_by("shard")
    estimates = np.full((order + 1, len(tokens)), 1 / (totals.vocabulary + 1))
    buckets = np.zeros(len(tokens), np.int16)
    ngrams = tokens
    context_counts = np.full(len(tokens), float(totals.tokens))
    for length in range(1, order + 1):
        counts_by_hash = _unpack_counts(
            replies.filter(replies["length"].to_numpy() == length), column
        )
        counts = counts_by_hash.astype(float)[np.unique(ngrams, return_inverse=True)[1]]
        if length == 1:
            token_counts = counts
        estimates[length] = counts / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            length * COUNT_BUCKETS + np.frexp(context_counts)[1] - 1,
            buckets,
        )
        # Every token except the end token has a successor, so an n-gram's context count equals its occurrence count.
        ngrams = _extend_ngram_hashes(ngrams, tokens)
        context_counts = _lag_within_document(counts, tokens, totals.docs)
    return buckets.astype(np.int16), estimates, token_counts


def _compute_deleted_events(
    block: pa.Table, replies: pa.Table, order: int, totals: CorpusTotals
) -> pa.Table:
    buckets, estimates, _ = _estimate_token_probabilities(
        _read_block_tokens(block), replies, "retained", order, totals
    )
    return pa.table(
        {
            "buckets": [buckets.tobytes()],
            "estimates": [estimates.astype(np.float32).tobytes()],
        }
    )


def _fit_mixture_weights(
    events: DataFrame, order: int, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Fit the weights with EM: tasks compute each order's responsibilities, and the driver normalises them per bucket."""
    # A pseudocount of one for each order that a bucket can use prevents zero weights in sparse buckets.
    prior = np.repeat(np.tri(order + 1), COUNT_BUCKETS, axis=0)
    weights, log_likelihood, bucket_stats = (
        prior / prior.sum(axis=1, keepdims=True),
        -math.inf,
        [],
    )
    for _ in range(max_iterations):
        responsibilities = events.mapInArrow(
            partial(_compute_responsibilities, weights=weights),
            "bucket long, length long, share double, log_likelihood double",
        )
        bucket_stats = (
            responsibilities.groupBy("bucket", "length")
            .sum("share", "log_likelihood")
            .collect()
        )
        expected_counts = prior.copy()
        for bucket, length, responsibility, _ in bucket_stats:
            expected_counts[bucket, length] += responsibility
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_likelihood = log_likelihood
        log_likelihood = sum(row[3] for row in bucket_stats) / max(
            1, sum(row[2] for row in bucket_stats)
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    # Scoring uses counts from both splits, so a context can fall into a higher bucket than any seen during fitting.
    return weights[
        [
            _nearest_fitted_bucket(bucket, {row.bucket for row in bucket_stats})
            for bucket in range(len(weights))
        ]
    ]


def _nearest_fitted_bucket(bucket: int, fitted_buckets: set[int]) -> int:
    """Return the nearest fitted bucket with the same context length (the lower on ties), or ``bucket`` if none exists."""
    candidates = sorted(
        other
        for other in fitted_buckets
        if other // COUNT_BUCKETS == bucket // COUNT_BUCKETS
    )
    return min(candidates, key=lambda other: abs(other - bucket), default=bucket)


def _compute_responsibilities(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    responsibilities = np.zeros(weights.shape)
    log_likelihood = np.zeros(weights.shape)
    for batch in batches:
        for buckets, estimates in zip(batch["buckets"], batch["estimates"]):
            buckets = np.frombuffer(buckets.as_py(), np.int16).astype(np.intp)
            components = np.frombuffer(estimates.as_py(), np.float32).reshape(
                -1, len(buckets)
            ) * weights.T.take(buckets, 1)
            mixture_probs = components.sum(axis=0)
            log_likelihood[:, 0] += np.bincount(
                buckets, np.log(mixture_probs), len(weights)
            )
            for length, component in enumerate(components):
                responsibilities[:, length] += np.bincount(
                    buckets, component / mixture_probs, len(weights)
                )
    indices = np.nonzero(responsibilities)
    yield pa.record_batch(
        [*indices, responsibilities[indices], log_likelihood[indices]],
        ["bucket", "length", "share", "log_likelihood"],
    )


def _score_block(
    block: pa.Table,
    replies: pa.Table,
    order: int,
    totals: CorpusTotals,
    weights: np.ndarray,
    base_smoothing: float,
) -> pa.Table:
    tokens = _read_block_tokens(block)
    buckets, estimates, counts = _estimate_token_probabilities(
        tokens, replies, "trained", order, totals
    )
    mixture_probs = sum(
        estimate * weight[buckets] for estimate, weight in zip(estimates, weights.T)
    )
    unigram_probs = (counts + base_smoothing) / (
        totals.tokens + base_smoothing * (totals.vocabulary + 1)
    )
    doc_bounds = np.append(0, np.flatnonzero(tokens == _END) + 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": np.full(
                len(doc_bounds) - 1, block["role"][0].as_py() == ONLY_SCORED
            ),
            "n_tokens": np.diff(doc_bounds),
            "n_known": np.add.reduceat(counts > 0, doc_bounds[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_bounds[:-1]),
            "score": np.add.reduceat(np.log10(mixture_probs), doc_bounds[:-1]),
        }
    )
