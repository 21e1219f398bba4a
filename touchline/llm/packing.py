"""Pack tokenised documents into training sequences with the sum-of-squares online bin packing algorithm.

Each task packs its own partition sequentially, so no shuffle is needed. A histogram tracks the number of open windows
(bins) at each fill level, and each document is added at the level that minimises the sum of the squared counts. This
keeps windows open at many different levels, so later documents are likely to find a close fit.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from touchline.llm.batches import split_text_batches
from touchline.llm.tokens import ENCODE_BYTES, ID_TYPE, build_encoder

SEQUENCES_SCHEMA = """sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""

# Limit on the total token capacity of a task's open windows. Once it is exceeded, they are flushed and packing restarts.
MAX_OPEN_TOKENS = 2**24

_TOKENS_PER_BATCH = 2**20


class Piece(NamedTuple):
    """A contiguous slice of token ids, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    max_gap: int = 16,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Every token is packed exactly once. ``ids`` holds little-endian unsigned 32-bit integers, padded to the capacity
    unless ``n_tokens`` is a power of two. ``pieces`` records each document slice and its offset in the sequence.
    Documents are split when they exceed the capacity, and to fill windows left with more than ``max_gap`` free slots.

    Null or empty text yields only the end id. Rows are not deduplicated and null ids are preserved. Empty input produces
    no sequences. The result depends on the partitioning but not on row order, so a retried task writes the same
    sequences.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = to_arrow_schema(DataType.fromDDL(SEQUENCES_SCHEMA))
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()

    def encode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encode = build_encoder(tokenizer_broadcast.value)
        for batch in split_text_batches(batches, ENCODE_BYTES):
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"].fill_null(""))
            ):
                ids = np.frombuffer(encoded.as_py() + end_id_bytes, ID_TYPE)
                yield Piece(doc_id, 0, len(ids), ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        windows = fill_windows(
            encode_documents(chain([first_batch], batches)), capacity, max_gap
        )
        indexed_windows = enumerate(windows, first_batch["task"][0].as_py() << 32)
        rows = (
            _build_sequence_row(sequence_id, window, capacity, pad_id)
            for sequence_id, window in indexed_windows
        )
        while batch_rows := list(islice(rows, _TOKENS_PER_BATCH // capacity + 1)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    # The algorithm works best on randomly ordered input. Sorting by hash provides that even if the input is sorted by length.
    input_df = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        F.xxhash64("doc_id"), "text"
    )
    input_df = input_df.withColumns(
        {"text": F.make_valid_utf8("text"), "task": F.spark_partition_id()}
    )
    return input_df.mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their CRC-32 checksum."""
    ids_expr = f"substring(ids, int(piece.offset * {ID_TYPE.itemsize} + 1), int(piece.length * {ID_TYPE.itemsize}))"
    return sequences.selectExpr(
        "sequence_id", f"inline(transform(pieces, piece -> (piece, {ids_expr} AS ids)))"
    ).selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(ids) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "ids",
    )


def fill_windows(
    documents: Iterable[Piece],
    capacity: int,
    max_gap: int,
    max_open_tokens: int = MAX_OPEN_TOKENS,
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into windows, yielding each window as soon as it is closed."""
    level_counts = np.zeros(capacity + 1, np.int32)
    windows_by_level = defaultdict(list)
    n_open_windows = 0
    for piece in documents:
        while len(piece.ids) > capacity:
            full_piece, piece = piece.split(capacity)
            yield [full_piece]
        level = choose_fill_level(level_counts, len(piece.ids))
        window = windows_by_level[level].pop() if level else []
        # Copy the slice so that the tail of a long document does not keep the whole array in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        if level:
            level_counts[level] -= 1
            n_open_windows -= 1
        level += len(piece.ids)
        if level == capacity:
            yield window
            continue
        windows_by_level[level].append(window)
        level_counts[level] += 1
        n_open_windows += 1
        if n_open_windows * capacity > max_open_tokens:
            yield from _flush_open_windows(windows_by_level, capacity, max_gap)
            level_counts[:], windows_by_level, n_open_windows = 0, defaultdict(list), 0
    yield from _flush_open_windows(windows_by_level, capacity, max_gap)


def choose_fill_level(level_counts: np.ndarray, n_tokens: int) -> int:
    """Return the fill level at which to add ``n_tokens`` tokens, or 0 for a new window. Ties go to the highest level.

    ``level_counts`` holds the number of open windows at each level from 0 to the capacity. Empty and full windows are
    excluded from the sum of squares.
    """
    candidate_counts = level_counts[: len(level_counts) - n_tokens]
    source_cost = 1 - 2 * candidate_counts
    target_cost = 1 + 2 * level_counts[n_tokens:]
    source_cost[candidate_counts == 0] = 2**30
    source_cost[0] = target_cost[-1] = 0
    return len(candidate_counts) - 1 - int((source_cost + target_cost)[::-1].argmin())


def _flush_open_windows(
    windows_by_level: dict[int, list[list[Piece]]], capacity: int, max_gap: int
) -> Iterator[list[Piece]]:
    """Close all open windows, splitting pieces from the emptiest windows to fill gaps in the others."""
    pending = deque(
        window
        for level in sorted(windows_by_level)
        for window in windows_by_level[level]
    )
    while pending:
        window = pending.pop()
        gap = capacity - sum(len(piece.ids) for piece in window)
        while gap > max_gap and pending:
            head, remainder = pending[0].pop().split(gap)
            window.append(head)
            gap -= len(head.ids)
            if len(remainder.ids):
                pending[0].append(remainder)
            elif not pending[0]:
                pending.popleft()
        yield window


def _build_sequence_row(
    sequence_id: int, window: list[Piece], capacity: int, pad_id: int
) -> dict:
    ids = np.full(capacity, pad_id, ID_TYPE)
    piece_metadata = []
    n_tokens = 0
    for piece in window:
        ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    padded_length = n_tokens if n_tokens.bit_count() == 1 else capacity
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids[:padded_length].tobytes(),
        "pieces": piece_metadata,
    }
