"""Byte-pair encoding via a join on distinct words, and decoding via a lookup table of token pieces.

Spark splits the texts into words. Each distinct word in the corpus is encoded once, and its token ids are joined back
to its occurrences. For that join, documents are packed into dictionary-encoded blocks within their input partitions: a
block stores its distinct words and, for each position, the *slot* (dictionary index) of the word. Only the dictionaries
are shuffled, so even the most frequent word costs one row per block, and the full text is never shuffled.

A *word* extends to the next space or newline and includes its leading whitespace. Supported tokenizers never merge
across word boundaries, so the ids exactly match what the ``tokenizers`` library produces for the whole text.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.errors import InputError
from touchline.llm.batches import offsets, chunk_by_size
from touchline.llm.staging import stage, stage_bucketed
from touchline.session import changed_settings
from touchline.sources.storage import release

# Target words per block. Larger blocks have a lower fraction of distinct words, which reduces the join input.
BLOCK_WORDS = 2**22

# The word join runs in this many sequential passes, so only one pass's shuffle files are on disk at a time.
JOIN_PASSES = 4

# Maximum vocabulary size, because the piece lookup table is broadcast.
MAX_PIECES = 2**22

# A word starts at a space or newline that is not preceded by Unicode whitespace.
_WORD_START_PATTERN = r"(?=[ \n])(?<![ \t-\r\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])"

# Cases where a tokenizer might cross word boundaries: whitespace, casing, punctuation, digits and combining marks.
_PROBE_WORDS = [
    "It's",
    "  the",
    " 'turn',",
    "\tisn't",
    " it?!",
    "\n\nYes.",
    " \n 3.14",
    " 15",
    " ́x",
    " ΟΔΟΣ",
    "\xa0語",
    "  ",
]

# Per-row overhead far exceeds the cost of a broadcast lookup, so each row of the decode join carries several ids.
_IDS_PER_ROW = 8

# Spark interprets lambdas, so the lambda only slices the array into chunks, which are then exploded in generated code.
# Chunks are small enough to be copied into each exploded row when codegen does not apply.
_IDS_PER_CHUNK = 64 * _IDS_PER_ROW

_WORDS_PER_BATCH = 2**16
_WORDS_PER_CALL = 2_000

_BLOCKS_SCHEMA = "block long, doc_ids array<long>, doc_words array<long>, words array<string>, slots binary"
_ENCODED_SCHEMA = "doc_id long, ids array<int>, id_bytes binary"


@dataclass(frozen=True)
class Codec:
    """The JSON definition of a ``tokenizers`` BPE tokenizer. Its truncation and padding settings are ignored."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> "Codec":
        """Load a tokenizer and validate that it encodes each word and decodes each piece independently."""
        codec = cls(Path(path).read_text(encoding="utf-8"))
        config = json.loads(codec.definition)
        tokenizer = _load_tokenizer(codec.definition)
        text_encoding, *word_encodings = tokenizer.encode_batch_fast(
            ["".join(_PROBE_WORDS), *_PROBE_WORDS], add_special_tokens=False
        )
        cross_word_tokens = [
            token
            for token in config["added_tokens"]
            if token["rstrip"] or len(token["content"].split()) != 1
        ]
        checks = {
            "is not BPE without dropout": config["model"].get("type") != "BPE"
            or config["model"].get("dropout"),
            "encodes across words": cross_word_tokens
            or text_encoding.ids
            != [token_id for encoding in word_encodings for token_id in encoding.ids],
            "has an unknown decoder": config["decoder"]
            and config["decoder"]["type"] != "ByteLevel",
            f"has over {MAX_PIECES} pieces": tokenizer.get_vocab_size() > MAX_PIECES,
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise InputError(f"The tokenizer in {path} {' and '.join(errors)}")
        return codec

    def pieces(self, spark: SparkSession) -> tuple[DataFrame, bytes]:
        """Return the ``id`` to ``piece`` (bytes) lookup table and the separator prefixed to all but a text's first piece."""
        tokenizer = _load_tokenizer(self.definition)
        tokens, ids = zip(*tokenizer.get_vocab().items())
        separator, to_bytes = (
            (b"", _token_to_bytes) if tokenizer.decoder else (b" ", str.encode)
        )
        table = pa.table(
            {
                "id": pa.array(ids, pa.int32()),
                "piece": [separator + to_bytes(token) for token in tokens],
            }
        )
        return stage(spark.createDataFrame(table).coalesce(1)), separator


def encode(
    docs: DataFrame,
    codec: Codec,
    block_words: int = BLOCK_WORDS,
    join_passes: int = JOIN_PASSES,
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``, without adding special tokens.

    ``id_bytes`` holds the same ids as little-endian unsigned 32-bit integers, the layout that training code
    memory-maps. Null or empty text yields no ids. A very long text forms its own block and needs tens of times its size
    in task memory. Every row is encoded and returned, including those with null or duplicate ids, and other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    words_df = docs.select(
        F.col("doc_id").cast("long"),
        F.split(F.coalesce("text", F.lit("")), _WORD_START_PATTERN).alias("words"),
        F.spark_partition_id().alias("task"),
    )
    packed_df = words_df.mapInArrow(
        partial(_pack_blocks, block_words=block_words), _BLOCKS_SCHEMA
    )
    with changed_settings(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    ):
        blocks_df = stage_bucketed(packed_df, ["block"], shuffle=False)
    dictionary_df = blocks_df.select(
        "block", F.posexplode("words").alias("slot", "word")
    )

    def lookup_ids_by_block(words: DataFrame) -> DataFrame:
        # Encoding a megabyte of distinct words takes seconds, so even small inputs are worth parallelizing.
        with changed_settings(
            words.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"},
        ):
            word_table = stage(build_word_table(words, codec))
        grouped = (
            words.join(word_table.hint("merge"), "word").drop("word").groupBy("block")
        )
        packed_ids_df = stage(
            grouped.applyInArrow(
                _pack_ids, "block long, steps binary, lengths binary, ids binary"
            )
        )
        release(word_table)
        return packed_ids_df

    word_bucket = F.pmod(F.xxhash64("word"), F.lit(join_passes))
    packed_ids_df = reduce(
        DataFrame.union,
        [
            lookup_ids_by_block(dictionary_df.filter(word_bucket == bucket))
            for bucket in range(join_passes)
        ],
    )
    block_ids_df = packed_ids_df.groupBy("block").agg(
        F.collect_list(F.struct("steps", "lengths", "ids")).alias("found")
    )
    joined_df = blocks_df.drop("words").join(
        block_ids_df.hint("merge"), "block", "left"
    )
    # The join output is already partitioned by block, so this adds no shuffle. It only limits each batch to one block.
    return joined_df.groupBy("block").applyInArrow(
        _expand_ids_by_position, _ENCODED_SCHEMA
    )


def build_word_table(words: DataFrame, codec: Codec) -> DataFrame:
    """Return each distinct non-null ``word`` with its token ``ids``, packed as little-endian 32-bit integers."""
    broadcast_definition = words.sparkSession.sparkContext.broadcast(codec.definition)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(broadcast_definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, _WORDS_PER_CALL):
                chunk = batch.slice(start, _WORDS_PER_CALL)
                ids = [
                    encoding.ids
                    for encoding in tokenizer.encode_batch_fast(
                        chunk["word"].to_pylist(), add_special_tokens=False
                    )
                ]
                flat_ids = np.fromiter(chain.from_iterable(ids), "<i4")
                yield chunk.append_column(
                    "ids", _ids_to_binary(flat_ids, offsets(list(map(len, ids))))
                )

    return (
        words.select("word")
        .dropna()
        .distinct()
        .mapInArrow(encode_words, "word string, ids binary")
    )


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Ids are resolved to pieces with broadcast joins, so nothing is shuffled. Null or unknown ids are skipped, a null or
    empty array decodes to an empty string, and invalid UTF-8 becomes U+FFFD. All other columns pass through regardless
    of their names, and duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    pieces_df, separator = codec.pieces(df.sparkSession)
    output_template = df.drop("ids", "text").withColumn(
        "text", F.lit(None).cast("string")
    )
    nested_df = df.drop("text").select(
        F.struct("*", F.lit("").alias("text")).dropFields("ids").alias("row"), "ids"
    )
    id_indices = range(_IDS_PER_ROW)
    chunks_df = nested_df.selectExpr(
        f"""inline(transform(sequence(0, greatest(size(ids) - 1, 0), {_IDS_PER_CHUNK}), start -> struct(
            if(start = 0, row, NULL) AS row, start AS start, slice(ids, start + 1, {_IDS_PER_CHUNK}) AS ids)))"""
    )
    runs_df = chunks_df.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(ids) - 1, 0), {len(id_indices)})) AS step",
    ).selectExpr(
        "if(step = 0, row, NULL) AS row",
        "start + step AS position",
        *[f"get(ids, step + {n}) AS id_{n}" for n in id_indices],
    )
    for n in id_indices:
        runs_df = runs_df.join(
            F.broadcast(pieces_df.toDF(f"id_{n}", f"piece_{n}")), f"id_{n}", "left"
        )
    run_bytes_df = runs_df.select(
        "row",
        "position",
        F.concat(*[F.nvl(f"piece_{n}", F.lit(b"")) for n in id_indices]).alias("run"),
    )
    return run_bytes_df.mapInArrow(
        partial(_concat_pieces, separator=separator),
        output_template.schema.toNullable(),
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    # Each Spark task has a single core, so disable tokenizer parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole documents into blocks and dictionary-encode the words of each block."""

    def build_block(buffered: list[pa.RecordBatch], block_index: int) -> pa.RecordBatch:
        docs = pa.Table.from_batches(buffered)
        encoded = pc.list_flatten(docs["words"]).dictionary_encode()
        words = (
            encoded.chunk(0).dictionary
            if encoded.num_chunks
            else pa.array([], pa.string())
        )
        slots = np.concatenate(
            [
                np.empty(0, "<i4"),
                *[chunk.indices.to_numpy() for chunk in encoded.chunks],
            ]
        )
        # Give frequent words low slots and sort the rest alphabetically, so both slots and words compress better.
        frequency_bucket = -np.frexp(np.bincount(slots, minlength=len(words)) // 4)[1]
        order = np.lexsort([pc.rank(words).to_numpy(), frequency_bucket])
        words = words.take(order)
        slots = np.argsort(order).astype("<i4")[slots]
        word_counts = pc.list_value_length(docs["words"]).cast("int64")
        list_columns = (
            docs["doc_id"].combine_chunks(),
            word_counts.combine_chunks(),
            words,
        )
        return pa.record_batch(
            [
                [docs["task"][0].as_py() << 32 | block_index],
                *[
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in list_columns
                ],
                [_encode_byte_planes(slots)],
            ],
            ["block", "doc_ids", "doc_words", "words", "slots"],
        )

    buffered, buffered_size, block_index = [], 0, 0
    for batch in batches:
        doc_sizes = pc.list_value_length(batch["words"]).to_numpy() + 1
        for doc_slice in chunk_by_size(doc_sizes, min(block_words, _WORDS_PER_BATCH)):
            buffered.append(batch[doc_slice])
            # Account for very long words by their byte size.
            buffered_size += max(doc_sizes[doc_slice].sum(), buffered[-1].nbytes // 16)
            if buffered_size >= block_words:
                yield build_block(buffered, block_index)
                buffered, buffered_size, block_index = [], 0, block_index + 1
    if buffered:
        yield build_block(buffered, block_index)
        buffered.clear()
    # The Python worker stays alive alongside those of later stages and would otherwise retain a whole block's memory.
    pa.default_memory_pool().release_unused()


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Serialize integers as the largest value's byte width, then one plane per byte position, which compresses well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return (
        bytes([width])
        + np.ascontiguousarray(values, "<i4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T[:width]
        .tobytes()
    )


def _decode_byte_planes(data: pa.BinaryScalar) -> np.ndarray:
    raw_bytes = np.frombuffer(data.as_buffer(), np.uint8)
    planes = raw_bytes[1:].reshape(raw_bytes[0], -1)
    value_bytes = np.zeros((planes.shape[1], 4), np.uint8)
    value_bytes[:, : len(planes)] = planes.T
    return value_bytes.view("<i4").ravel()


def _ids_to_binary(ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer((4 * id_offsets).astype(np.int32)), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(id_offsets) - 1, buffers)


def _pack_ids(found: pa.Table) -> pa.Table:
    """Pack the token ids for a subset of a block's words into one row, with delta-encoded slots."""
    found = found.sort_by("slot")
    ids = found["ids"].combine_chunks()
    id_buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(ids)], ids), b"")[
        0
    ].as_buffer()
    slot_deltas = np.diff(found["slot"].to_numpy(), prepend=0)
    lengths = pc.binary_length(ids).to_numpy() // 4
    columns = {
        "steps": slot_deltas,
        "lengths": lengths,
        "ids": np.frombuffer(id_buffer, "<i4"),
    }
    return pa.table(
        {"block": found["block"][:1]}
        | {name: [_encode_byte_planes(values)] for name, values in columns.items()}
    )


def _unpack_ids_by_slot(found: pa.ListScalar) -> pa.Array:
    slots = [np.empty(0, np.int64)]
    ids = [pa.array([], pa.list_(pa.int32()))]
    for packed in found.values or []:
        slots.append(np.cumsum(_decode_byte_planes(packed["steps"])))
        ids.append(
            pa.ListArray.from_arrays(
                offsets(_decode_byte_planes(packed["lengths"])),
                _decode_byte_planes(packed["ids"]),
            )
        )
    return pa.concat_arrays(ids).take(np.argsort(np.concatenate(slots)))


def _expand_ids_by_position(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, doc_words, slots, packed_ids in zip(
            *batch.select(["doc_ids", "doc_words", "slots", "found"]).columns
        ):
            ids_by_slot = _unpack_ids_by_slot(packed_ids)
            slots = _decode_byte_planes(slots)
            word_counts = doc_words.values.to_numpy()
            word_offsets = offsets(word_counts)
            for doc_slice in chunk_by_size(word_counts + 1, _WORDS_PER_BATCH):
                ids_by_position = ids_by_slot.take(
                    slots[word_offsets[doc_slice.start] : word_offsets[doc_slice.stop]]
                )
                ids = ids_by_position.flatten().to_numpy()
                id_offsets = offsets(pc.list_value_length(ids_by_position).to_numpy())[
                    offsets(word_counts[doc_slice])
                ]
                columns = (
                    doc_ids.values[doc_slice],
                    pa.ListArray.from_arrays(id_offsets, ids),
                    _ids_to_binary(ids, id_offsets),
                )
                yield pa.record_batch(list(columns), ["doc_id", "ids", "id_bytes"])


def _concat_pieces(
    batches: Iterator[pa.RecordBatch], separator: bytes
) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's pieces into text. Pieces arrive in order, but a row may span any number of batches."""

    def build_batch(rows: pa.Array, text_parts: list[list[bytes]]) -> pa.RecordBatch:
        raw_texts = (b"".join(parts).removeprefix(separator) for parts in text_parts)
        decoded = pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )
        return (
            pa.RecordBatch.from_struct_array(rows)
            .drop_columns("text")
            .append_column("text", decoded)
        )

    pending_row, text_parts, expected_position = [], [[]], 0
    for batch in batches:
        positions = batch["position"].to_numpy()
        if (
            (positions > 0)
            & (positions != np.append(expected_position, positions[:-1] + _IDS_PER_ROW))
        ).any():
            raise RuntimeError("The join did not keep the ids of a row in order")
        row_starts = np.flatnonzero(positions == 0)
        expected_position = positions[-1] + _IDS_PER_ROW
        runs_by_row = pa.ListArray.from_arrays(
            [0, *row_starts, len(positions)], batch["run"]
        )
        continuation, *new_texts = pc.binary_join(runs_by_row, b"").to_pylist()
        text_parts[-1].append(continuation)
        if new_texts:
            rows = pa.concat_arrays([*pending_row, batch["row"].take(row_starts)])
            text_parts = [
                *text_parts[: len(pending_row)],
                *[[part] for part in new_texts],
            ]
            yield build_batch(rows[:-1], text_parts[:-1])
            pending_row, text_parts = [rows[-1:]], text_parts[-1:]
    if pending_row:
        yield build_batch(pending_row[0], text_parts)


# Byte-level tokenizers map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = {
    chr(
        0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    ): byte
    for byte in range(256)
}


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
