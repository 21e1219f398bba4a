"""The misspelled words in this module are synthetic test data."""

import random

import pytest

from tests.compare import assert_rows_equal, run_duckdb_query, sorted_rows
from tests.llm.corpora import create_df, with_conflicting_columns
from touchline.llm import spelling
from touchline.llm.definitions import SPELLING_VARIANTS_SQL, WORD_OCCURRENCES_SQL
from touchline.llm.queries import spelling_variants

WORD_COUNTS_SCHEMA = "word string, n long"


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: sorted(other for other in counts if is_one_edit_apart(word, other))
        for word in counts
    }
    top_neighbour = {
        word: max(candidates, key=counts.get)
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def test_sample_matches_reference_sql(spark, samples):
    sql = f"WITH occurrences AS ({WORD_OCCURRENCES_SQL}) FROM ({SPELLING_VARIANTS_SQL})"
    assert_rows_equal(
        spelling_variants(spark, str(samples / "sf0.01")),
        run_duckdb_query(samples / "sf0.01", sql),
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"bits_per_word": 1, "filter_bytes": 64}],
    ids=["roomy", "full_and_in_parts"],
)
def test_groups_match_brute_force_regardless_of_bloom_filter_size(spark, options):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abé😀Ａ", k=rng.randint(1, 6))): 2 ** rng.randrange(6)
        for _ in range(900)
    }
    counts |= {"z" * length: 2**length for length in range(7, 40)}
    counts |= {"x" * 3_000: 9, "x" * 2_999: 1, "x" * 1_500 + "y" + "x" * 1_499: 4}
    assert sorted_rows(
        spelling.group_spelling_variants(
            create_df(spark, list(counts.items()), WORD_COUNTS_SCHEMA), **options
        )
    ) == brute_force_variants(counts)


def test_bloom_filters_prune_most_out_of_vocabulary_edits_before_join(spark):
    rng = random.Random(2)
    words = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(9, 11)))
        for _ in range(3_000)
    }
    # Each word has about 130 edits, almost none of which are in the vocabulary.
    n_candidates = spelling.generate_candidate_edits(
        create_df(spark, [(word, 1) for word in words], WORD_COUNTS_SCHEMA)
    ).count()
    assert 0 < n_candidates < 0.01 * 130 * len(words)


def test_very_long_words_produce_few_false_positive_candidates(spark):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)) for _ in range(4)
    ]
    words_df = create_df(
        spark, [(word, 1) for word in [*words, words[0][1:]]], WORD_COUNTS_SCHEMA
    )
    # Only one of more than five million edits is in the vocabulary.
    assert (
        spelling.generate_candidate_edits(words_df).count() < 5
        and spelling.find_near_word_pairs(words_df).count() == 1
    )


def test_word_probes_only_filter_partitions_for_its_two_edit_lengths(
    spark, monkeypatch
):
    probed_rows = spark.sparkContext.accumulator(0)
    original_passing_edits = spelling._passing_edits

    def spy_passing_edits(batches, **kwargs):
        for batch in batches:
            probed_rows.add(batch.num_rows)
            yield from original_passing_edits([batch], **kwargs)

    monkeypatch.setattr(spelling, "_passing_edits", spy_passing_edits)
    counts = {
        letter + "z" * length: 2**length + ord(letter)
        for length in range(2, 7)
        for letter in "abcdefghijkl"
    }
    # The 12 words of each length fill three blocks, so each of the five filters needs its own partition.
    pairs_df = spelling.find_near_word_pairs(
        create_df(spark, list(counts.items()), WORD_COUNTS_SCHEMA), filter_bytes=5 * 8
    )
    assert 2 * pairs_df.count() == sum(
        is_one_edit_apart(word, other) for word in counts for other in counts
    )
    assert probed_rows.value == 2 * len(counts) - 12


def test_extracts_and_counts_words(spark):
    texts = [
        (1, "House HOUSE house, ÉCOLE a×b×c tiny"),
        (None, "hause-École2École"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*texts, texts[0], (4, "hause " * 200_000)])
    )
    word_counts_df = spelling.vocabulary(spelling.extract_words(docs_df), min_count=2)
    assert sorted_rows(word_counts_df) == [
        ("a×b×c", 2),
        ("hause", 200_001),
        ("house", 6),
        ("École", 4),
    ]


def test_edge_case_rows_and_empty_input(spark):
    words = [
        ("cat", 1),
        ("cat", 1),
        ("cut", 4),
        ("cot", 4),
        ("", 9),
        (None, 9),
        ("at", None),
        ("ct", 0),
    ]
    words_df = create_df(spark, words, WORD_COUNTS_SCHEMA).selectExpr(
        "*", "1 AS other", "2 AS form", "3 AS root"
    )
    assert sorted_rows(spelling.group_spelling_variants(words_df)) == [
        ("cat", "cot", "cot", 2, 2, 4),
        ("cot", None, "cot", 4, 2, None),
        ("cut", None, "cut", 4, 2, None),
    ]
    assert (
        sorted_rows(
            spelling.group_spelling_variants(create_df(spark, [], WORD_COUNTS_SCHEMA))
        )
        == []
    )
