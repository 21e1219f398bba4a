"""Detect benchmark contamination in training documents using suffix arrays of the training text.

Each task splits its documents into shards and builds a word-level suffix array per shard. Suffixes of the benchmark
items are looked up by binary search, and the LCP array propagates their matches to all other occurrences. This finds
every occurrence of a window and the longest verbatim matches in roughly linear time, however repetitive the text is.
A hash prefilter skips suffixes whose first window does not appear in the shard, so a large benchmark costs little
more than a small one.

Words are runs of digits, letters a-z (case-insensitive) and non-ASCII characters. A *window* is an n-gram of
``window_words`` consecutive words of an item; a shorter item forms a single window.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from touchline.llm.batches import (
    offsets,
    ranges,
    run_start_mask,
    chunk_texts_by_bytes,
    to_utf8_bytes,
    words,
)
from touchline.llm.staging import stage
from touchline.llm.suffix_index import STOP_TOKEN, SuffixIndex
from touchline.operators.skew import skew_join
from touchline.sources.storage import release

SHARD_BYTES = 4 * 2**20

# Maximum size of the benchmark text per broadcast, unless a single item is larger.
BLOCK_BYTES = 16 * 2**20

# In documents, STOP_TOKEN marks both the end of the text and out-of-vocabulary words. The item end marker never matches.
_ITEM_END_MARKER = -1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_MATCHES_SCHEMA = """n_words long, hits array<struct<start long, end long>>, item_ids array<string>,
    longest struct<words long, start long, item_id string, item_start long>"""


class _BenchmarkIndex(NamedTuple):
    """A block of items as one token id sequence, with sorted window hashes and start offsets keyed by window length."""

    ids: list[str]
    vocabulary: dict[bytes, int]
    words: np.ndarray
    bounds: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the overlap between each row of ``docs`` and a ``benchmark`` with columns ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``hits`` (word spans covered by matching windows), ``n_hit`` (the number of words
    in those spans), ``item_ids`` (the matched items, as sorted strings) and ``longest``: the longest verbatim match
    containing a window, with its offsets in the document and the item, or null. Ties are broken by position in the
    document, then by item order.

    A null text has no words, a very long text gets its own shard, and an item without words never matches. Items with
    the same id are treated as one, and a null item id is treated as the empty string. Documents are evaluated row by
    row, so null and duplicate ids pass through. Other columns are ignored. Empty ``docs`` yields no rows, and an empty
    benchmark yields no hits.

    A benchmark larger than ``block_bytes`` is searched block by block. Each block requires one pass over the
    documents, and only its matches are materialized.
    """
    prior_matches, last_block = _search_blocks(
        docs, benchmark, window_words, block_bytes
    )
    rows = docs.select(
        "doc_id",
        _text_digest("text"),
        _find_block_matches("text", last_block).alias("found"),
    )
    matches = (
        rows.select("doc_id", "found.*")
        if prior_matches is None
        else _merge_block_matches(rows, prior_matches)
    )
    return matches.withColumn(
        "n_hit",
        F.expr("aggregate(hits, 0L, (words, hit) -> words + hit.end - hit.start)"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, for which :func:`find_contamination` finds no hits.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and an empty benchmark keeps all rows.
    """
    prior_matches, last_block = _search_blocks(
        docs, benchmark, window_words, block_bytes
    )
    rows = docs.select(F.struct("*").alias("row"))
    if prior_matches is not None:
        rows = rows.select("row", _text_digest("row.text")).join(
            prior_matches, "digest", "anti"
        )
    return rows.where(
        F.size(_find_block_matches("row.text", last_block).hits) == 0
    ).select("row.*")


def _text_digest(text: str) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _search_blocks(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> tuple[DataFrame | None, Broadcast]:
    """Search all benchmark blocks except the last.

    Returns their matches keyed by text ``digest`` (None if there is only one block) and the last block's broadcast.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word")
    staged_matches, block = [], None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if block is not None:
            matched_docs = docs.select(
                "text", _find_block_matches("text", block).alias("found")
            ).where("size(found.hits) > 0")
            block_matches = matched_docs.select(
                _text_digest("text"),
                F.lit(len(staged_matches)).alias("block"),
                "found.*",
            )
            staged_matches.append(stage(block_matches.dropDuplicates(["digest"])))
            block.destroy()
        block = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_benchmark_index(items, window_words))
        )
    if not staged_matches:
        return None, block
    grouped = reduce(DataFrame.union, staged_matches).groupBy("digest")
    array_aggs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "item_ids")
    ]
    prior_matches = stage(
        grouped.agg(
            *array_aggs,
            F.expr(
                "min_by(longest, struct(-longest.words, longest.start, block)) longest"
            ),
        )
    )
    release(*staged_matches)
    return prior_matches, block


def _merge_block_matches(rows: DataFrame, prior_matches: DataFrame) -> DataFrame:
    """Merge each row's matches from the last block (the ``found`` column) with those from prior blocks."""
    hits_sql = "concat(found.hits, coalesce(hits, array()))"
    joined = skew_join(rows, prior_matches, ["digest"], "left").selectExpr(
        "*",
        f"sort_array({hits_sql}.start) AS starts",
        f"sort_array({hits_sql}.end) AS ends",
    )
    # Merge overlapping spans: with starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    merged_spans_sql = """zip_with(
        filter(starts, (start, n) -> n = 0 OR start > ends[n - 1]),
        filter(ends, (stop, n) -> n = size(ends) - 1 OR starts[n + 1] > stop),
        (start, stop) -> named_struct('start', start, 'end', stop))"""
    keep_prior_sql = "array(longest.words, -longest.start) >= array(found.longest.words, -found.longest.start)"
    return joined.selectExpr(
        "doc_id",
        "found.n_words",
        f"{merged_spans_sql} AS hits",
        "sort_array(array_union(found.item_ids, coalesce(item_ids, array()))) AS item_ids",
        f"if({keep_prior_sql}, longest, found.longest) AS longest",
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield blocks of items ordered by id. Always yields at least one block, which may be empty."""
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "binary(text) AS text"
    ).dropna()
    block, size = [], 0
    for item_id, text in items.distinct().orderBy("item_id", "text").toLocalIterator():
        if block and size + len(item_id) + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(item_id) + len(text)
    yield block


def _build_benchmark_index(
    items: list[tuple[str, bytes]], window_words: int
) -> _BenchmarkIndex:
    vocabulary, token_ids, bounds = {}, [], [0]
    for _, text in items:
        token_ids += [
            vocabulary.setdefault(word, len(vocabulary) + 1)
            for word in words(text.translate(_NORMALIZATION_TABLE))
        ]
        token_ids.append(_ITEM_END_MARKER)
        bounds.append(len(token_ids))
    token_ids = np.array(token_ids, np.int32)
    bounds = np.array(bounds)
    windows = {}
    lengths = np.minimum(np.diff(bounds) - 1, window_words)
    for length, hashes in _window_hashes(token_ids, set(lengths.tolist())):
        starts = ranges(
            bounds[:-1][lengths == length], bounds[1:][lengths == length] - length
        )[1]
        starts = starts[np.argsort(hashes[starts])].astype(np.int32)
        windows[length] = hashes[starts], starts
    return _BenchmarkIndex(
        [item_id for item_id, _ in items], vocabulary, token_ids, bounds, windows
    )


def _window_hashes(
    token_ids: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length, in ascending order, with the hash of the window starting at every position."""
    hashes = np.zeros(len(token_ids) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = (
            hashes[:-1] + token_ids[length - 1 :].astype(np.uint64)
        ) * _HASH_MULTIPLIER
        if length in lengths:
            yield length, hashes


def _find_block_matches(text: str, block: Broadcast) -> Column:
    result_type = DataType.fromDDL(_MATCHES_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = (
            to_utf8_bytes(texts[bounds])
            for bounds in chunk_texts_by_bytes(texts, SHARD_BYTES)
        )
        benchmark_index = _BenchmarkIndex(*block.value)
        return pa.array(
            [
                result
                for shard in shards
                for result in _search_shard(shard, benchmark_index)
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice, for a filter and for the projection.
    return search_shards.asNondeterministic()(text)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _find_candidate_suffixes(
    shard: np.ndarray, benchmark_index: _BenchmarkIndex
) -> dict[int, np.ndarray]:
    """Return the item suffixes whose first window's hash occurs in the shard, keyed by ascending window length."""
    suffixes = {}
    for length, hashes in _window_hashes(shard, set(benchmark_index.windows)):
        (item_hashes, starts), hashes = benchmark_index.windows[
            length
        ], _deduplicate_sorted(hashes)
        left = np.searchsorted(item_hashes, hashes)
        is_match = item_hashes.take(left, mode="clip") == hashes
        if is_match.any():
            suffixes[length] = starts[
                ranges(
                    left[is_match],
                    np.searchsorted(item_hashes, hashes[is_match], "right"),
                )[1]
            ]
    return suffixes


def _search_shard(texts: list[bytes], benchmark_index: _BenchmarkIndex) -> list[dict]:
    """Return the match result for each text in a shard."""
    # The appended period is never in the vocabulary, so it terminates every text with STOP_TOKEN.
    tokenized = [
        np.fromiter(
            map(
                benchmark_index.vocabulary.get,
                words(text.translate(_NORMALIZATION_TABLE) + b" ."),
                repeat(STOP_TOKEN),
            ),
            np.int32,
        )
        for text in texts
    ]
    results = [
        {"n_words": len(tokens) - 1, "hits": [], "item_ids": [], "longest": None}
        for tokens in tokenized
    ]
    bounds = offsets([len(tokens) for tokens in tokenized])
    shard = np.concatenate(tokenized)
    if not (suffixes := _find_candidate_suffixes(shard, benchmark_index)):
        return results

    # Every match consists of candidate windows, so the probe only needs those windows and the word following each.
    probe_positions = _deduplicate_sorted(
        np.concatenate(
            [
                candidates + n
                for window, candidates in suffixes.items()
                for n in range(window + 1)
            ]
        )
    )
    suffix_index = SuffixIndex(shard, benchmark_index.words[probe_positions])
    probe_items = np.searchsorted(benchmark_index.bounds, probe_positions, "right") - 1
    # For each shard position: the length of the longest match starting there, and that match's offset in the probe.
    match_lengths = np.zeros(len(shard), np.int64)
    probe_offsets = np.zeros(len(shard), np.int64)
    for window, candidates in suffixes.items():
        starts = np.searchsorted(probe_positions, candidates)
        depth, low, high = suffix_index.search(starts, window)
        starts, low, high = (values[depth == window] for values in (starts, low, high))
        if not len(starts):
            continue
        first_slots, unique_indices, window_ids = np.unique(
            low, return_index=True, return_inverse=True
        )
        hit_window_ids, slots = ranges(first_slots, high[unique_indices])
        positions = suffix_index.order[slots]
        match_lengths[positions], probe_offsets[positions] = (
            suffix_index.longest_matches(starts, slots)
        )
        rows = np.searchsorted(bounds, positions, "right") - 1
        for row, matched_items in _iter_matched_items_by_row(
            rows, hit_window_ids, window_ids, probe_items[starts]
        ):
            results[row]["item_ids"] += [
                benchmark_index.ids[item] for item in matched_items
            ]

    for row, result in (
        (row, result) for row, result in enumerate(results) if result["item_ids"]
    ):
        lengths = match_lengths[bounds[row] : bounds[row + 1]]
        starts = np.flatnonzero(lengths)
        ends = np.maximum.accumulate(starts + lengths[starts])
        is_gap = starts[1:] > ends[:-1]
        longest_start = lengths.argmax()
        result["hits"] = list(
            zip(starts[np.append(True, is_gap)], ends[np.append(is_gap, True)])
        )
        result["item_ids"] = sorted(set(result["item_ids"]))
        suffix, item = (
            probe_positions[probe_offsets[bounds[row] + longest_start]],
            probe_items[probe_offsets[bounds[row] + longest_start]],
        )
        result["longest"] = (
            lengths[longest_start],
            longest_start,
            benchmark_index.ids[item],
            suffix - benchmark_index.bounds[item],
        )
    return results


def _iter_matched_items_by_row(
    rows: np.ndarray,
    hit_window_ids: np.ndarray,
    window_ids: np.ndarray,
    items: np.ndarray,
) -> Iterator[tuple[int, list[int]]]:
    """Join (row, window) pairs to (window, item) pairs and yield each row with its distinct items."""
    rows, hit_window_ids = np.divmod(
        _deduplicate_sorted(rows * 2**32 + hit_window_ids), 2**32
    )
    window_ids, items = np.divmod(
        _deduplicate_sorted(window_ids * 2**32 + items), 2**32
    )
    item_offsets = offsets(np.bincount(window_ids))
    row_starts = np.flatnonzero(run_start_mask(rows))
    for row, row_windows in zip(
        rows[row_starts], np.split(hit_window_ids, row_starts[1:])
    ):
        yield row, _deduplicate_sorted(
            items[ranges(item_offsets[row_windows], item_offsets[row_windows + 1])[1]]
        ).tolist()
