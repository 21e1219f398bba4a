"""Helpers for processing Arrow batches of text with bounded memory per task."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
MAX_SLICE_BYTES = 2 * 2**20

_WHITESPACE_RE = re.compile(rb"\s")


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most ``limit``. Oversized items get their own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, start_offset + limit, "right"))
        )
        yield slice(start, stop)
        start = stop


def chunk_texts_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive texts totaling at most ``max_bytes``. Oversized texts get their own slice."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the byte size of each batch's ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts_by_bytes(batch["text"], max_bytes)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, treating null as empty. Note that ``bytes.lower`` and ``bytes.split`` are ASCII-only."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_at_whitespace(text: bytes, size: int = MAX_SLICE_BYTES) -> Iterator[bytes]:
    """Split text at whitespace into chunks of roughly ``size`` bytes."""
    start = 0
    while match := _WHITESPACE_RE.search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def words(text: bytes) -> Iterator[bytes]:
    """Lazily tokenize on ASCII whitespace, so the words of a very long text are never all in memory at once."""
    return chain.from_iterable(map(bytes.split, split_at_whitespace(text)))


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words(text)), np.uint64)


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[start, stop)`` into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - offsets(lengths)[:-1])[range_idx],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
