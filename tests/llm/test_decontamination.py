import hashlib
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_executed_plan, sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from touchline.llm import decontamination
from touchline.llm.decontamination import find_contamination, decontaminate
from touchline.llm.queries import benchmark_overlap, table
from touchline.llm.staging import stage
from touchline.llm.suffix_index import build_suffix_array

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(
    docs: list[tuple], items: list[tuple], window_size: int
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        for start in range(max(1, len(words) - window_size + 1)):
            ngram_index[words[start : start + window_size]].add(str(item_id))
    ngram_lengths = set(map(len, ngram_index))
    result = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        spans = [
            (i, i + n)
            for n in ngram_lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        item_ids = sorted(
            set().union(*(ngram_index[words[start:end]] for start, end in spans))
        )
        result.append(
            (
                doc_id,
                len(words),
                len({position for span in spans for position in range(*span)}),
                tuple(item_ids),
            )
        )
    return result


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_sorts_all_suffixes(word_ids):
    sequence = [*word_ids, 0]
    assert build_suffix_array(np.array(sequence)).tolist() == sorted(
        range(len(sequence)), key=lambda start: sequence[start:]
    )


def search_one_shard(
    texts: list[str], items: list[str], window_size: int
) -> list[dict]:
    benchmark_index = decontamination._build_benchmark_index(
        [(str(item_id), text.encode()) for item_id, text in enumerate(items)],
        window_size,
    )
    return decontamination._search_shard(
        [text.encode() for text in texts], benchmark_index
    )


@settings(database=None, deadline=None, max_examples=400)
@given(
    *[
        st.lists(st.text(alphabet, max_size=25), min_size=1, max_size=5)
        for alphabet in ("aabc", "ab")
    ],
    st.integers(1, 6),
)
def test_shard_search_returns_earliest_longest_match(texts, items, window_size):
    spaced_inputs = [list(map(" ".join, strings)) for strings in (texts, items)]
    expected_overlaps = reference_overlap(
        *[list(enumerate(strings)) for strings in spaced_inputs], window_size
    )
    for text, result, (_, _, n_hit, item_ids) in zip(
        texts, search_one_shard(*spaced_inputs, window_size), expected_overlaps
    ):
        matches = [
            (start - end, start, str(item_id), item.index(text[start:end]))
            for item_id, item in enumerate(items)
            for end in range(len(text) + 1)
            for start in range(end)
            if end - start >= min(window_size, len(item)) and text[start:end] in item
        ]
        assert result["longest"] == (
            (-min(matches)[0], *min(matches)[1:]) if matches else None
        )
        assert (
            sum(end - start for start, end in result["hits"]),
            tuple(result["item_ids"]),
        ) == (n_hit, item_ids)


def test_search_scales_near_linearly_on_repetitive_text():
    def measure_cpu_seconds(length: int) -> float:
        start_time = time.process_time()
        [result] = search_one_shard(["ha " * 50 * length], ["ha " * length], 10)
        assert result["hits"] == [(0, 50 * length)] and result["longest"] == (
            length,
            0,
            "0",
            0,
        )
        return time.process_time() - start_time

    # A quadratic algorithm would take 64x as long on 8x the input.
    assert measure_cpu_seconds(8_000) < 24 * measure_cpu_seconds(1_000)


def test_results_staged_between_blocks_exclude_document_text(spark, monkeypatch):
    staged_schemas = []
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df: staged_schemas.append(df.schema.toDDL()) or stage(df),
    )
    docs_df = with_conflicting_columns(
        create_df(
            spark, [(1, "x a b"), (1, "x a b"), (2, "c d x"), (3, "b c"), (4, None)]
        )
    )
    clean_df = decontaminate(
        docs_df, create_df(spark, [(1, "a b"), (2, "c d")], ITEMS_SCHEMA), block_bytes=1
    )
    assert (
        sorted_rows(clean_df, "doc_id") == [(3,), (4,)]
        and clean_df.dtypes == docs_df.dtypes
    )
    assert staged_schemas and not any("text" in schema for schema in staged_schemas)


@pytest.mark.parametrize("block_bytes", [10_000, 120])
def test_hits_and_longest_matches_equal_brute_force(spark, block_bytes):
    rng = random.Random(3)

    def generate_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "7"]) + rng.choice([" ", ", ", "_"])
            for _ in range(length)
        )

    docs = [(doc_id, generate_text(rng.randrange(60))) for doc_id in range(60)]
    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([0, 4, 5, 6, 25, 25, 30, 12], 5)
    ]
    docs += [
        (60, f"x {items[4][1]} {items[5][1]}"),
        (61, "a " * 40),
        (62, items[6][1][9:] + "x"),
    ]
    actual = find_contamination(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA), 6, block_bytes
    ).toArrow()
    assert sorted_rows(
        actual, "doc_id", "n_words", "n_hit", "item_ids"
    ) == reference_overlap(docs, items, 6)

    words_by_item_id = {str(item_id): split_words(text) for item_id, text in items}
    passages = {
        item_words[start:end]
        for item_words in words_by_item_id.values()
        for start in range(len(item_words))
        for end in range(start + min(6, len(item_words)), len(item_words) + 1)
    }
    for row in actual.to_pylist():
        words, longest_match = split_words(docs[row["doc_id"]][1]), row["longest"]
        spans = [
            (start, end)
            for end in range(len(words) + 1)
            for start in range(end)
            if words[start:end] in passages
        ]
        assert bool(spans) == bool(longest_match)
        if longest_match:
            start, end = min(spans, key=lambda span: (span[0] - span[1], span[0]))
            assert (longest_match["start"], longest_match["words"]) == (
                start,
                end - start,
            )
            assert (
                words_by_item_id[longest_match["item_id"]][
                    longest_match["item_start"] :
                ][: end - start]
                == words[start:end]
            )


def test_sample_matches_brute_force_without_shuffle(spark, samples):
    sf_dir = str(samples / "sf0.01")
    docs = sorted_rows(table(spark, sf_dir, "documents"), "doc_id", "text")
    items = sorted_rows(table(spark, sf_dir, "benchmark"))
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_overlap(docs, items, 10)
    ]
    overlap_df = benchmark_overlap(spark, sf_dir)
    assert (
        any(row[-1] for row in expected)
        and sorted_rows(overlap_df, *overlap_df.columns[:6]) == expected
    )
    assert "Exchange" not in get_executed_plan(overlap_df)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs_df = with_conflicting_columns(create_df(spark, edge_case_documents()))
    long_item = " ".join(random_text(4, 450_000).split()[1_000:3_000])
    items = [
        (1, None),
        (2, "?!"),
        (None, "DÉJÀ"),
        (None, "déjà"),
        (3, "an id"),
        (3, "an id"),
        (4, long_item),
    ]
    benchmark_df = with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA))
    contaminated_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("n_hit > 0")
        .select("doc_id", "n_hit", "item_ids", "longest.start")
    )
    assert sorted_rows(contaminated_df) == [
        (4, 2_000, ("4",), 1_000),
        (5, 1, ("",), 3),
        (5, 1, ("",), 3),
        (None, 2, ("3",), 3),
    ]
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted_rows(clean_df, "doc_id") == [(1,), (2,), (3,), (6,), (6,), (None,)]


def test_handles_empty_tables(spark):
    assert (
        sorted_rows(
            find_contamination(
                create_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
            )
        )
        == []
    )
    assert sorted_rows(
        decontaminate(create_df(spark, [(1, "a")]), create_df(spark, [], ITEMS_SCHEMA))
    ) == [(1, "a")]
