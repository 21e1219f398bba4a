"""Group spelling variants under more frequent words at edit distance 1.

Words are never compared pairwise. Instead, the hashes of each word's edits are probed against a Bloom filter of the
words of the resulting length. Only edits that pass are materialized as strings and shuffled for an exact join with the
vocabulary, which removes false positives. Each pair is generated in one direction only: by deletion from the longer
word or, for words of equal length, by substituting a higher code point.

The Bloom filters are *blocked*: all of a word's bits are in one 64-bit block, so a probe costs one memory access.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import run_start_mask
from touchline.llm.staging import shuffle_partitions, stage
from touchline.operators.skew import skew_join
from touchline.sources.storage import compute_with_cleanup

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Bloom filter bits allocated and set per word. These values give a false positive rate of about 1 in 250.
BITS_PER_WORD, BITS_SET = 16, 6

# Longer words have more edits and larger false positives, so bits per word scale with length above this value.
_TYPICAL_WORD_LENGTH = 8

# Maximum size of one broadcast filter chunk. Each chunk is probed only by words of the relevant lengths.
FILTER_BYTES = 32 * 2**20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS_PER_BATCH = 2**17
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each pattern match in each document's full text, with A-Z lowercased.

    Null or empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    lowercased = F.translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


def vocabulary(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    eligible_words = occurrences.select("word").filter(F.length("word") >= min_length)
    return (
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_spelling_variants(
    word_counts: DataFrame,
    min_ratio: int = 2,
    bits_per_word: int = BITS_PER_WORD,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Map each ``word`` with count ``n`` to its likely correct spelling, ``form``, and the ``root`` of its group.

    Two words are *neighbours* if they differ by one inserted, deleted or substituted code point; ``n_near`` counts a
    word's neighbours. The most frequent neighbour (first in code-point order on ties) becomes the form if its count,
    ``form_n``, is at least ``min_ratio`` times the word's. The root is the end of the chain of forms, or the word
    itself if it has no form.

    Counts are summed per word. Null or empty words and words without a positive total are dropped. Words may be of
    any length. Other columns are ignored, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could lead in a circle"
        )

    def build_groups() -> DataFrame:
        totals = (
            word_counts.groupBy("word")
            .agg(F.sum("n").alias("n"))
            .filter("word != '' AND n > 0")
        )
        words = stage(totals)
        pairs = find_near_word_pairs(words, bits_per_word, filter_bytes)
        candidates = pairs.selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
        )
        best_candidates = candidates.groupBy("word").agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-form_n, form)).form AS form"),
            F.max("form_n").alias("most"),
        )
        forms = words.join(best_candidates, "word", "left").selectExpr(
            "word",
            f"if(most >= {min_ratio} * n, form, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if(most >= {min_ratio} * n, most, NULL) AS form_n",
        )
        return _resolve_roots(forms)

    return compute_with_cleanup(build_groups).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_near_word_pairs(
    words: DataFrame,
    bits_per_word: int = BITS_PER_WORD,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``other``, ``n`` and ``other_n``. Words must be distinct."""
    other_words = words.selectExpr("word AS other", "n AS other_n")
    return generate_candidate_edits(words, bits_per_word, filter_bytes).join(
        other_words, "other"
    )


def generate_candidate_edits(
    words: DataFrame,
    bits_per_word: int = BITS_PER_WORD,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return each edit that passes the Bloom filters as ``other``, with its source ``word`` and count ``n``."""
    spark = words.sparkSession
    length = F.length("word")
    schema = "word string, n long, other string"
    candidate_dfs = [words.selectExpr("word", "n", "word AS other").limit(0)]
    for chunk in _Layout.of(words, bits_per_word).parts(max(1, filter_bytes // 8)):
        min_length = min(chunk.shards)
        max_length = max(chunk.shards)
        broadcast_filter = spark.sparkContext.broadcast(
            _build_filter_blocks(
                words.filter(length.between(min_length, max_length)), chunk
            )
        )
        probe_words = words.select("word", "n").filter(
            length.between(min_length, max_length + 1)
        )
        # Repartition because the CPU cost per word is much higher than its size suggests.
        repartitioned = probe_words.repartition(shuffle_partitions(spark), "word")
        candidate_dfs.append(
            stage(
                repartitioned.mapInArrow(
                    partial(_passing_edits, layout=chunk, sent=broadcast_filter), schema
                )
            )
        )
        broadcast_filter.destroy()
    return reduce(DataFrame.union, candidate_dfs)


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer jumping.

    Each iteration doubles the hops followed, and counts grow with every hop, so six iterations are enough.
    """
    df = stage(
        forms.selectExpr("*", "coalesce(form, word) AS root", "form IS NULL AS arrived")
    )
    while not (unresolved := df.filter("NOT arrived")).isEmpty():
        next_hops = df.selectExpr("word AS root", "root AS further", "arrived")
        updated = skew_join(unresolved.drop("arrived"), next_hops, ["root"]).withColumn(
            "root", F.col("further")
        )
        df = stage(df.filter("arrived").unionByName(updated.drop("further")))
    return df


@dataclass(frozen=True)
class _Layout:
    """Bloom filter layout: the alphabet and the block range of the filter for each word length.

    Only the blocks in ``held`` are loaded, and ``shards`` lists only the filters that overlap them.
    """

    alphabet: list[int]
    shards: dict[int, range]
    lone_lengths: set[int]
    held: range

    @classmethod
    def of(cls, words: DataFrame, bits_per_word: int) -> "_Layout":
        # Safe to collect: even a thousand distinct lengths would require half a million characters.
        counts = sorted(words.groupBy(F.length("word")).count().collect())
        letters = (
            words.select("word")
            .mapInArrow(_distinct_letters, "letter long")
            .distinct()
            .collect()
        )
        shards, n_blocks = {}, 0
        for length, count in counts:
            n_bits = count * bits_per_word * max(1, length / _TYPICAL_WORD_LENGTH)
            shards[length] = range(n_blocks, n_blocks + math.ceil(n_bits / 64))
            n_blocks = shards[length].stop
        singleton_lengths = {length for length, count in counts if count == 1}
        return cls(
            sorted(row.letter for row in letters),
            shards,
            singleton_lengths,
            range(n_blocks),
        )

    def parts(self, max_blocks: int) -> Iterator["_Layout"]:
        """Split the layout into chunks of at most ``max_blocks``. A filter is split only if it exceeds that size."""
        start = self.held.start
        while start < self.held.stop:
            shard_ends = (
                shard.stop
                for shard in self.shards.values()
                if start < shard.stop <= start + max_blocks
            )
            stop = max(shard_ends, default=start + max_blocks)
            shards = {
                length: shard
                for length, shard in self.shards.items()
                if shard.start < stop and start < shard.stop
            }
            yield replace(self, shards=shards, held=range(start, stop))
            start = stop

    def locate(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and bitmask for each hashed word of the given length."""
        shard, mixed = self.shards[length], (hashes ^ hashes >> np.uint64(32)) * _MIXER
        blocks = (
            (mixed >> np.uint64(32)) * np.uint64(len(shard)) >> np.uint64(32)
        ).astype(np.int64) + shard.start
        mixed = (mixed ^ mixed >> np.uint64(32)) * _MIXER
        bits = (
            np.uint64(1) << (mixed >> np.uint64(58 - 6 * i) & np.uint64(63))
            for i in range(BITS_SET)
        )
        return blocks, reduce(np.bitwise_or, bits)


def _distinct_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = set().union(
        *(set("".join(batch["word"].to_pylist())) for batch in batches)
    )
    yield pa.record_batch({"letter": pa.array(map(ord, letters), pa.int64())})


def _batch_by_word_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches of equal-length words with their code point matrix and per-position hash weights."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        order = np.argsort(lengths, kind="stable")
        for indices in np.split(order, np.flatnonzero(run_start_mask(lengths[order])))[
            1:
        ]:
            length = int(lengths[indices[0]])
            weights, batch_size = np.cumprod(np.full(length, _MULTIPLIER)), max(
                1, _LETTERS_PER_BATCH // length
            )
            for rows in (
                batch.take(indices[i : i + batch_size])
                for i in range(0, len(indices), batch_size)
            ):
                letters = np.frombuffer(
                    "".join(rows["word"].to_pylist()).encode("utf-32-le"), "<u4"
                )
                yield rows, letters.reshape(-1, length).astype(np.uint64), weights


def _build_filter_blocks(words: DataFrame, layout: _Layout) -> np.ndarray:
    """Build the layout's filter blocks from words of the lengths it covers. Tasks compute bitmasks and Spark ORs them."""
    start, stop = layout.held.start, layout.held.stop

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, letters, weights in _batch_by_word_length(batches):
            blocks, bits = layout.locate(letters @ weights, len(weights))
            in_range = (start <= blocks) & (blocks < stop)
            yield pa.record_batch(
                {
                    "block": blocks[in_range] - start,
                    "bits": bits[in_range].view(np.int64),
                }
            )

    bitmasks = words.select("word").mapInArrow(
        compute_bitmasks, "block long, bits long"
    )
    merged = (
        bitmasks.groupBy(F.col("block").cast("int").alias("block"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    filter_blocks = np.zeros(stop - start, np.int64)
    filter_blocks[merged["block"].to_numpy()] = merged["bits"].to_numpy()
    return filter_blocks.view(np.uint64)


def _generate_edit_hashes(
    letters: np.ndarray, weights: np.ndarray, layout: _Layout
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each replacement (empty for deletions), the edited flat indices of ``letters`` and the resulting hashes."""
    length, terms = len(weights), letters * weights
    hashes = terms.sum(axis=1, keepdims=True)
    if length - 1 in layout.shards:
        # Deleting any letter in a run of identical letters gives the same word, so delete only the first.
        flat_indices = np.flatnonzero(np.diff(letters, axis=1, prepend=~letters[:, :1]))
        prefix_sums = np.cumsum(terms, axis=1) - terms
        shifted_sums = np.cumsum(letters * np.roll(weights, 1), axis=1)
        yield "", flat_indices, (
            prefix_sums + shifted_sums[:, -1:] - shifted_sums
        ).ravel()[flat_indices]
    if length in layout.shards and length not in layout.lone_lengths:
        order = np.argsort(letters, axis=None)
        sorted_letters = letters.ravel()[order]
        base_hashes = (hashes - terms).ravel()[order]
        sorted_weights = weights[order % length]
        for letter, n_smaller in zip(
            layout.alphabet,
            np.searchsorted(sorted_letters, np.array(layout.alphabet, np.uint64)),
        ):
            yield chr(letter), order[:n_smaller], base_hashes[:n_smaller] + np.uint64(
                letter
            ) * sorted_weights[:n_smaller]


def _passing_edits(
    batches: Iterator[pa.RecordBatch], layout: _Layout, sent: Broadcast
) -> Iterator[pa.RecordBatch]:
    # Zero-pad so that blocks outside this chunk read as empty.
    filter_blocks = np.pad(sent.value, 1)
    start = layout.held.start
    for rows, letters, weights in _batch_by_word_length(batches):
        words = rows["word"].to_pylist()
        length = len(weights)
        source_rows = []
        edits = []
        for replacement, flat_indices, hashes in _generate_edit_hashes(
            letters, weights, layout
        ):
            blocks, bits = layout.locate(hashes, length - 1 + len(replacement))
            for flat_index in flat_indices[
                filter_blocks.take(blocks - start + 1, mode="clip") & bits == bits
            ].tolist():
                row, position = divmod(flat_index, length)
                source_rows.append(row)
                edits.append(
                    words[row][:position] + replacement + words[row][position + 1 :]
                )
        yield rows.take(pa.array(source_rows, pa.int64())).append_column(
            "other", pa.array(edits, pa.string())
        )
