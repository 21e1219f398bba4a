import random
from collections import defaultdict

import pytest

from tests.compare import sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from touchline.llm import repeats
from touchline.llm.queries import repeated_passages
from touchline.session import changed_settings


def reference_repeated_words(docs: list[tuple], window_size: int) -> set[tuple]:
    """Return (doc_id, word position, is_copy) for every word in a window shared by two or more documents."""
    occurrences_by_window = defaultdict(list)
    for doc_id, text in docs:
        words = text.encode().split()
        for start in range(len(words) - window_size + 1):
            occurrences_by_window[b" ".join(words[start : start + window_size])].append(
                (doc_id, start)
            )
    return {
        (doc_id, pos, doc_id > min(occurrences)[0])
        for occurrences in occurrences_by_window.values()
        if min(occurrences)[0] < max(occurrences)[0]
        for doc_id, start in occurrences
        for pos in range(start, start + window_size)
    }


@pytest.mark.parametrize(
    "min_words, anchor_words, shard_suffixes, batch_rows",
    [(9, 2, 1_000, 10_000), (9, 4, 5, 50), (8, 8, 1_000, 10_000)],
)
def test_spans_match_brute_force_across_shard_and_batch_sizes(
    spark, min_words, anchor_words, shard_suffixes, batch_rows
):
    rng = random.Random(min_words)
    words = ["a", "ab", "a\x01", "é"]
    separators = [" ", " ", "\n", " \t"]
    docs = [
        (
            doc_id,
            "".join(
                rng.choices(words, [5, 3, 1, 1])[0] + rng.choice(separators)
                for _ in range(rng.randrange(80))
            ),
        )
        for doc_id in range(-5, 40)
    ]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        spans = repeats.find_repeated_spans(
            create_df(spark, docs), min_words, anchor_words, shard_suffixes
        )
        spans = sorted_rows(spans, "doc_id", "start", "end", "is_copy")
    actual = [
        (doc_id, pos, is_copy)
        for doc_id, start, end, is_copy in spans
        for pos in range(start, end)
    ]
    assert actual and sorted(actual) == sorted(
        reference_repeated_words(docs, min_words)
    )


def test_sample_removes_exactly_the_duplicated_words(spark, samples):
    data_dir = samples / "sf0.001"
    docs = sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    repeated_words = reference_repeated_words(docs, 50)
    actual = sorted_rows(
        repeated_passages(spark, str(data_dir)),
        "doc_id",
        "text",
        "removed_words",
        "has_repeats",
    )
    assert repeated_words and {
        doc_id for doc_id, *_, has_repeats in actual if has_repeats
    } == {doc_id for doc_id, _, _ in repeated_words}
    for (doc_id, original_text), (_, deduped_text, n_removed, _) in zip(
        docs, actual, strict=True
    ):
        expected_words = [
            word
            for pos, word in enumerate(original_text.encode().split())
            if (doc_id, pos, True) not in repeated_words
        ]
        assert deduped_text.encode().split() == expected_words and n_removed == len(
            original_text.encode().split()
        ) - len(expected_words)
        assert n_removed or deduped_text == original_text


def test_removes_repeated_passages_and_preserves_other_content(spark):
    passage = random_text(1, 50)
    short_passage = random_text(2, 49)
    docs_with_copies = {
        11: f"Before.\n{passage}\n\nAfter.",
        12: f"{passage} end",
        13: f"start  {passage}\n",
        14: passage,
    }
    unchanged_docs = [
        *edge_case_documents(),
        (10, f"x {passage} {short_passage}"),
        (15, f"y {short_passage}"),
        (None, passage),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*unchanged_docs, *docs_with_copies.items()])
    ).selectExpr("*", "-1 AS n_chars")
    result_df = repeats.remove_repeats(docs_df, length_column="n_chars")
    assert result_df.dtypes == docs_df.dtypes
    expected = [(*row, -1) for row in unchanged_docs] + [
        (11, "Before.\nAfter.", 14),
        (12, "end", 3),
        (13, "start", 5),
    ]
    assert sorted(
        sorted_rows(result_df, "doc_id", "text", "n_chars"), key=str
    ) == sorted(expected, key=str)


def test_empty_input(spark):
    assert sorted_rows(repeats.build_repeat_report(create_df(spark, []))) == []
