import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import sorted_rows
from tests.llm.corpora import create_df, edge_case_documents, with_conflicting_columns
from touchline.llm import packing
from touchline.llm.queries import packed_pieces, table, tokenizer_file
from touchline.llm.tokens import ID_TYPE, build_encoder


@cache
def both_encoders(name: str = "word_bpe_49k.json"):
    path = Path(tokenizer_file()).with_name(name)
    return Tokenizer.from_file(str(path)), build_encoder(
        path.read_text(encoding="utf-8")
    )


def reference_token_ids(text: str | None) -> list[int]:
    return [*both_encoders()[0].encode(text or "", add_special_tokens=False).ids, 1]


FRAGMENTS = [
    *"aZ9 .,!'\n\t\v\u0301\u00a0Σİé",
    "'s",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=3,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    tokenizer, encode = both_encoders(name)
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=11, max_size=11), st.integers(1, 12))
def test_fill_level_minimizes_sum_of_squares(open_windows, size):
    counts = np.array([0, *open_windows, 0], np.int32)

    def sum_of_squares_after(level: int) -> int:
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return (updated_counts[1:-1] ** 2).sum()

    candidate_levels = [
        level for level in range(13 - size) if level == 0 or counts[level]
    ]
    assert packing.choose_fill_level(counts, size) == min(
        reversed(candidate_levels), key=sum_of_squares_after
    )


@pytest.mark.parametrize(
    "tolerated_gap, open_tokens", [(100, 10**6), (0, 10**6), (3, 1_000)]
)
def test_windows_contain_every_token_exactly_once(tolerated_gap, open_tokens):
    sizes = [random.Random(doc_id).randint(1, 250) for doc_id in range(500)]
    docs = [
        packing.Piece(doc_id, 0, size, np.arange(size))
        for doc_id, size in enumerate(sizes)
    ]
    windows = list(packing.fill_windows(docs, 100, tolerated_gap, open_tokens))
    pieces = sum(windows, [])
    fill_levels = [sum(len(piece.ids) for piece in window) for window in windows]
    assert (
        all(piece.ids[0] == piece.start for piece in pieces) and max(fill_levels) <= 100
    )
    assert sorted((piece.doc_id, pos) for piece in pieces for pos in piece.ids) == [
        (doc_id, pos) for doc_id, size in enumerate(sizes) for pos in range(size)
    ]
    assert sum(fill_levels) > 0.96 * 100 * len(fill_levels)
    if tolerated_gap == 100:
        assert len(pieces) == sum(-(-size // 100) for size in sizes)


def test_sample_pieces_reconstruct_documents_and_sequences(spark, samples):
    data_dir = str(samples / "sf0.01")
    token_ids = {
        doc_id: reference_token_ids(text)
        for doc_id, text in sorted_rows(
            table(spark, data_dir, "documents"), "doc_id", "text"
        )
    }
    pieces = sorted_rows(packed_pieces(spark, data_dir))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4").tobytes()
        )
        doc_offsets[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_documents_keep_all_tokens(spark):
    docs = [
        (doc_id, text.replace("w", "")[:300_000] if doc_id == 4 else text)
        for doc_id, text in edge_case_documents()
    ]
    sequences_df = packing.pack_sequences(
        with_conflicting_columns(create_df(spark, docs)), tokenizer_file(), 1
    )
    pieces = sorted_rows(
        packing.pieces(sequences_df),
        "doc_id",
        "start",
        "doc_tokens",
        "length",
        "sequence_id",
        "offset",
    )
    sizes = [(doc_id, len(reference_token_ids(text))) for doc_id, text in docs]
    assert sorted(
        ((doc_id, size) for doc_id, start, size, *_ in pieces if start == 0), key=str
    ) == sorted(sizes, key=str)
    assert sum(piece[3] for piece in pieces) == sum(size for _, size in sizes)
    assert len({piece[4:] for piece in pieces}) == len(pieces)


def test_very_long_text_is_not_truncated():
    short_ids, long_ids = both_encoders()[1](
        pa.array(["Many words. ", "Many words. " * 400_000])
    ).to_pylist()
    assert short_ids and long_ids == short_ids * 400_000


@pytest.mark.parametrize("text, padding", [("a b", 13), ("a b c", 0)])
def test_pads_sequence_unless_length_is_power_of_two(spark, text, padding):
    [(ids,)] = sorted_rows(
        packing.pack_sequences(
            create_df(spark, [(1, text)]), tokenizer_file(), 1, capacity=16, pad_id=7
        ),
        "ids",
    )
    assert (
        np.frombuffer(ids, "<u4").tolist() == reference_token_ids(text) + [7] * padding
    )


def test_packing_ignores_row_order_and_handles_empty_input(spark):
    docs = [(doc_id, "word " * (doc_id % 17)) for doc_id in range(60)]
    forward_result, reversed_result, empty_result = (
        sorted_rows(
            packing.pieces(
                packing.pack_sequences(
                    create_df(spark, rows, partitions=1),
                    tokenizer_file(),
                    1,
                    capacity=20,
                )
            )
        )
        for rows in (docs, docs[::-1], [])
    )
    assert forward_result == reversed_result and empty_result == []
