"""Exact substring deduplication across documents with a sparse suffix array. Only the first document keeps a passage.

A *window* is ``min_words`` consecutive words, compared exactly but ignoring the whitespace between them. Each window
selects its minimiser as an *anchor*: the run of ``anchor_words`` words with the smallest hash. Identical windows select
the same offset, so only suffixes that start at an anchor are needed, about two per ``min_words - anchor_words`` words.

Spark sorts those suffixes. Tasks compare adjacent suffixes to extend each match to the right, and then extend it to
the left word by word. Every repeated window is found.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from touchline.llm.batches import (
    offsets,
    ranges,
    run_start_mask,
    split_text_batches,
    to_utf8_bytes,
    hash_words,
)
from touchline.llm.staging import stage, stage_bucketed
from touchline.operators.skew import skew_join
from touchline.sources.storage import release

SHARD_SUFFIXES = 1_000

# Odd 64-bit constant for multiplicative hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# The version is a hash of the text, which distinguishes rows with the same doc_id.
_DOCUMENT_KEY = ["doc_id", "version"]


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 20,
    suffixes_per_shard: int = SHARD_SUFFIXES,
) -> DataFrame:
    """Return the maximal word spans ``start .. end - 1`` covered by windows that also occur in another document.

    ``is_copy`` is true if the span's windows occur under a lower ``doc_id``, and false for the first occurrence.
    ``version`` is Spark's ``hash`` of the text. An anchor with more than ``suffixes_per_shard`` occurrences is split into
    shards, whose matches are then reconciled. Neither that setting nor ``anchor_words`` affects the result.

    Repeats within a document, or between rows with the same id, do not count. Null ids and null, empty or short texts
    produce no spans. Long texts are not truncated. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    return _compute_spans(
        _partition_by_document(docs.select("doc_id", "text")),
        min_words,
        anchor_words,
        suffixes_per_shard,
    )


def build_repeat_report(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with passages that occur in an earlier document removed.

    The report also has ``removed_words``, ``removed_spans`` (word offsets) and ``has_repeats``, which is true even for
    the document that keeps the passage. Texts with no copied passages, including nulls, are unchanged. Every row is
    returned, regardless of null or duplicate ids and of text length. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    return _strip_copied_spans(
        docs.select("doc_id", "text"), min_words, anchor_words
    ).selectExpr(
        "row.doc_id",
        "has_repeats",
        "aggregate(removed_spans, 0L, (words, span) -> words + span.end - span.start) AS removed_words",
        "removed_spans",
        "text",
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 20,
    length_column: str | None = None,
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that become empty as a result.

    For modified documents, ``length_column`` is set to the new character count. All other columns pass through,
    regardless of name. Rows with a null id or a null or empty text are unchanged, duplicate rows get the same edits,
    and long texts are not truncated. Empty input returns an empty DataFrame.
    """
    stripped = _strip_copied_spans(docs, min_words, anchor_words).filter(
        "size(removed_spans) = 0 OR text != ''"
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if length_column:
        updated_row = updated_row.withField(
            length_column, F.length("text").cast(docs.schema[length_column].dataType)
        )
    row = F.when(F.size("removed_spans") > 0, updated_row).otherwise(F.col("row"))
    return stripped.select(row.alias("row")).select("row.*")


def _partition_by_document(docs: DataFrame) -> DataFrame:
    """Wrap each record in a ``row`` struct and bucket by document key, so later joins do not shuffle the text."""
    keyed = docs.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        F.struct("*").alias("row"),
    )
    return stage_bucketed(keyed, _DOCUMENT_KEY)


def _compute_spans(
    docs: DataFrame,
    min_words: int,
    anchor_words: int,
    suffixes_per_shard: int = SHARD_SUFFIXES,
) -> DataFrame:
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts = docs.select(*_DOCUMENT_KEY, "row.text").dropna()
    sampled_suffixes = stage(
        texts.mapInArrow(
            partial(_sample_suffixes, min_words=min_words, anchor_words=anchor_words),
            "doc_id long, version int, anchor long, first int, position int, stop int",
        )
    )
    # A suffix whose anchor occurs in only one document cannot match, so filter it out before the sort.
    shared_anchors = (
        sampled_suffixes.groupBy("anchor")
        .agg(
            F.ceil(F.count("*") / suffixes_per_shard).alias("shards"),
            F.expr("min(doc_id) < max(doc_id) AS is_shared"),
        )
        .filter("is_shared")
    )
    candidate_suffixes = stage(
        skew_join(sampled_suffixes, shared_anchors, ["anchor"])
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.collect_set(
                F.struct("anchor", "shards", "first", "position", "stop")
            ).alias("suffixes")
        )
    )
    release(sampled_suffixes)
    suffix_array = (
        texts.join(candidate_suffixes, _DOCUMENT_KEY)
        .mapInArrow(
            _read_suffixes,
            "doc_id long, version int, anchor long, shards long, position int, before binary, suffix binary",
        )
        .repartition(
            "anchor", F.pmod(F.xxhash64("doc_id", "position"), F.col("shards"))
        )
        .sortWithinPartitions("anchor", "suffix")
    )
    matches = stage(
        suffix_array.mapInArrow(
            lambda batches: (
                spans
                for batch in batches
                for spans in _match_adjacent_suffixes(batch, min_words)
            ),
            "doc_id long, version int, start long, end long, is_copy boolean, undecided binary",
        )
    )
    release(candidate_suffixes)
    return _merge_overlapping_spans(_reconcile_shards(matches))


def _strip_copied_spans(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    bucketed_docs = _partition_by_document(docs)
    spans = _compute_spans(bucketed_docs, min_words, anchor_words)
    copied_spans = F.expr(
        "array_sort(collect_list(struct(start, end)) FILTER (WHERE is_copy)) AS spans"
    )
    return bucketed_docs.join(
        stage(spans.groupBy(*_DOCUMENT_KEY).agg(copied_spans)), _DOCUMENT_KEY, "left"
    ).select(
        "row",
        F.col("spans").isNotNull().alias("has_repeats"),
        F.coalesce("spans", F.array()).alias("removed_spans"),
        F.coalesce(
            _remove_spans(
                F.when(F.size("spans") > 0, F.col("row.text")), F.col("spans")
            ),
            "row.text",
        ).alias("text"),
    )


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each minimiser's hash, its ``position``, and the word range ``first .. stop - 1`` its windows cover."""
    for batch in split_text_batches(batches):
        hashes = [hash_words(text) for text in to_utf8_bytes(batch["text"])]
        doc_offsets = offsets([len(doc_hashes) for doc_hashes in hashes])
        row_idx, window_starts = ranges(
            doc_offsets[:-1],
            np.maximum(doc_offsets[:-1], doc_offsets[1:] - min_words + 1),
        )
        if not len(window_starts):
            continue
        hashes = np.concatenate(hashes)
        anchor_hashes = np.zeros(len(hashes) - anchor_words + 1, np.uint64)
        for shift in range(anchor_words):
            anchor_hashes += hashes[shift : shift + len(anchor_hashes)]
            anchor_hashes *= _HASH_MULTIPLIER
        anchor_positions = _sliding_argmin(anchor_hashes, min_words - anchor_words + 1)[
            window_starts
        ]
        run_starts = np.flatnonzero(run_start_mask(anchor_positions))
        run_ends = np.append(run_starts[1:], len(anchor_positions)) - 1
        doc_starts = doc_offsets[row_idx[run_starts]]
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_idx[run_starts])
                    for name in _DOCUMENT_KEY
                },
                "anchor": anchor_hashes[anchor_positions[run_starts]].view(np.int64),
                "first": (window_starts[run_starts] - doc_starts).astype(np.int32),
                "position": (anchor_positions[run_starts] - doc_starts).astype(
                    np.int32
                ),
                "stop": (window_starts[run_ends] + min_words - doc_starts).astype(
                    np.int32
                ),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every ``width`` consecutive hashes by their upper 32 bits, taking the leftmost on ties."""
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)


def _word_start_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset of each word, followed by the length of the text."""
    is_space = np.frombuffer(b" " + text.translate(_WHITESPACE_TABLE), np.uint8) == ord(
        " "
    )
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def _read_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate suffix and its left context as space-terminated words, limited to its windows' range."""

    def normalize_whitespace(passage: bytes) -> bytes:
        return b" ".join([*passage.split(), b""])

    for batch in split_text_batches(batches):
        candidates = batch["suffixes"].flatten()
        counts = pc.list_value_length(batch["suffixes"]).to_numpy()
        positions = np.stack(
            [
                candidates.field(name).to_numpy()
                for name in ("first", "position", "stop")
            ],
            axis=1,
        )
        left_contexts, suffixes = [], []
        for text, doc_positions in zip(
            to_utf8_bytes(batch["text"]), np.split(positions, np.cumsum(counts))
        ):
            for start, position, stop in _word_start_offsets(text)[
                doc_positions
            ].tolist():
                left_contexts.append(normalize_whitespace(text[start:position]))
                suffixes.append(normalize_whitespace(text[position:stop]))
        yield pa.record_batch(
            {
                **{
                    name: np.repeat(batch[name].to_numpy(), counts)
                    for name in _DOCUMENT_KEY
                },
                **{
                    name: candidates.field(name)
                    for name in ("anchor", "shards", "position")
                },
                "before": pa.array(left_contexts, pa.binary()),
                "suffix": pa.array(suffixes, pa.binary()),
            }
        )


def _build_word_id_matrix(
    passages: pa.Array, backwards: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word ids with one row per passage, padded with -1, and each passage's word count."""
    tokens = pc.split_pattern(passages, b" ")
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    row_offsets = tokens.offsets.to_numpy()
    lengths = np.diff(row_offsets) - 1
    row_idx, word_idx = ranges(row_offsets[:-1], row_offsets[1:] - 1)
    matrix = np.full((len(passages), lengths.max() + 1), -1, np.int32)
    matrix[
        row_idx,
        (
            row_offsets[row_idx + 1] - 2 - word_idx
            if backwards
            else word_idx - row_offsets[row_idx]
        ),
    ] = word_ids[word_idx]
    return matrix, lengths


def _group_equal_windows(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group the identical windows that start 0, 1, ... words to the left of the sorted suffixes.

    Yields each shift, the rows that have a window at that shift, and their group ids. Adjacent suffixes share a window
    if their common prefix is long enough and their left contexts match on every word up to the shift.
    """
    right, right_lengths = _build_word_id_matrix(batch["suffix"])
    left, left_lengths = _build_word_id_matrix(batch["before"], backwards=True)
    lcp = np.append(0, ((right[1:] != right[:-1]) | (right[1:] < 0)).argmax(axis=1))
    left_groups = np.zeros(batch.num_rows, np.int64)
    for shift in range(left.shape[1]):
        rows = np.flatnonzero(
            (left_lengths >= shift) & (right_lengths >= min_words - shift)
        )
        right_groups = np.cumsum(lcp < min_words - shift)
        yield shift, rows, np.unique(
            (right_groups[rows] << 32) + left_groups[rows], return_inverse=True
        )[1]
        left_groups = np.unique(
            (left_groups << 32) + left[:, shift], return_inverse=True
        )[1]


def _match_adjacent_suffixes(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows for a batch of sorted suffixes.

    An anchor that is sharded or lies on a batch boundary may also occur in other batches. For each of its windows, the
    first and last document in this batch are therefore marked ``undecided`` with a 128-bit digest of the words.
    """
    doc_ids, anchors, positions = (
        batch[name].to_numpy() for name in ("doc_id", "anchor", "position")
    )
    is_cross_batch = (
        (batch["shards"].to_numpy() > 1)
        | (anchors == anchors[0])
        | (anchors == anchors[-1])
    )

    def hash_window(row: int, shift: int) -> bytes:
        left_context = batch["before"][row].as_py().split()
        suffix = batch["suffix"][row].as_py().split()
        return xxh3_128_digest(
            b" ".join(
                left_context[len(left_context) - shift :] + suffix[: min_words - shift]
            )
        )

    def build_spans(
        rows: np.ndarray,
        min_shift,
        max_shift,
        is_copy: bool,
        digests: list[bytes] | None = None,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
                "start": positions[rows].astype(np.int64) - max_shift,
                "end": positions[rows].astype(np.int64) - min_shift + min_words,
                "is_copy": np.full(len(rows), is_copy),
                "undecided": pa.array(digests or [None] * len(rows), pa.binary()),
            }
        )

    original_mask, copy_mask = np.zeros((2, len(doc_ids), min_words), bool)
    for shift, rows, group_ids in _group_equal_windows(batch, min_words):
        min_doc_ids = np.full(len(rows), doc_ids.max())
        max_doc_ids = np.full(len(rows), doc_ids.min())
        np.minimum.at(min_doc_ids, group_ids, doc_ids[rows])
        np.maximum.at(max_doc_ids, group_ids, doc_ids[rows])
        is_first = doc_ids[rows] == min_doc_ids[group_ids]
        is_last = doc_ids[rows] == max_doc_ids[group_ids]
        original_mask[rows, shift], copy_mask[rows, shift] = (
            is_first & ~is_last & ~is_cross_batch[rows],
            ~is_first,
        )
        if len(undecided_rows := rows[(is_first | is_last) & is_cross_batch[rows]]):
            yield build_spans(
                undecided_rows,
                shift,
                shift,
                False,
                [hash_window(row, shift) for row in undecided_rows],
            )

    for is_copy, mask in ((False, original_mask), (True, copy_mask)):
        rows = np.flatnonzero(mask.any(axis=1))
        yield build_spans(
            rows,
            mask[rows].argmax(axis=1),
            min_words - 1 - mask[rows, ::-1].argmax(axis=1),
            is_copy,
        )


def _reconcile_shards(matches: DataFrame) -> DataFrame:
    """Resolve the ``undecided`` windows, which may occur in more than one batch."""
    undecided = matches.filter("undecided IS NOT NULL")
    doc_id_ranges = undecided.groupBy("undecided").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    resolved = skew_join(undecided, doc_id_ranges.filter("first < last"), ["undecided"])
    return matches.filter("undecided IS NULL").unionByName(
        resolved.withColumn("is_copy", F.expr("doc_id > first")).select(
            *matches.columns
        )
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_DOCUMENT_KEY, "is_copy").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*_DOCUMENT_KEY, "is_copy", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(*_DOCUMENT_KEY, "start", "end", "is_copy")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted word spans and their trailing whitespace. If a span ends the text, right-trim the result."""

    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *_word_start_offsets(text)[
                [pos for span in spans for pos in (span["start"], span["end"])]
            ],
            len(text),
        ]
        remaining = b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        return remaining.rstrip() if bounds[-2] == len(text) else remaining

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                None if text is None else remove_from_text(text, doc_spans)
                for text, doc_spans in pairs
            ],
            pa.binary(),
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call into a filter on its result.
    return remove_spans_udf.asNondeterministic()(text.cast("binary"), spans).cast(
        "string"
    )
