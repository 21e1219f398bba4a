import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.compare import sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from touchline.llm import simhash
from touchline.llm.queries import near_duplicates


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(bits)) << 63 - bit_index
        for bit_index, bits in enumerate(zip(*hashes))
    )


def reference_duplicate_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    groups = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            min_label, max_label = sorted([groups[a], groups[b]])
            groups = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in groups.items()
            }
    return groups


def test_sample_with_near_duplicates_matches_brute_force(spark, samples, tmp_path):
    docs = sorted_rows(
        spark.read.parquet(f"{samples}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    docs += [
        (
            10_000 + n_extra_words,
            f"{random_text(1, 900)} {random_text(2, n_extra_words)}",
        )
        for n_extra_words in range(0, 200, 4)
    ]
    create_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    groups = reference_duplicate_groups(fingerprints)
    assert (
        len(set(groups.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    assert sorted_rows(near_duplicates(spark, str(tmp_path))) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]


def test_fingerprints_of_short_and_edge_case_texts(spark):
    texts = [
        "One",
        "one TWO",
        "a b c d",
        "É é\u00a0x\x1cy\vz\fw",
        "tie tie tie tie",
        None,
        " ",
    ]
    result_df = create_df(spark, list(enumerate(texts))).select(
        "doc_id", simhash.simhash("text")
    )
    assert [value % 2**64 for _, value in sorted_rows(result_df)] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("max_distance, task_leaves", [(0, 1_000), (3, 1_000), (2, 4)])
def test_trie_join_finds_each_pair_within_max_distance_once(
    spark, max_distance, task_leaves
):
    rng, fingerprints = random.Random(1), {0, 1, 2**63, 2**64 - 1}
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        fingerprints |= {
            centre ^ (1 << rng.randrange(64)) ^ (1 << rng.choice([0, 1, 62, 63]))
            for _ in range(40)
        }
    fingerprints = sorted(fingerprints)
    signed_rows = [
        (value - 2**64 * (value >= 2**63), leaf)
        for leaf, value in enumerate(fingerprints)
    ]
    links_df = simhash.find_hamming_links(
        create_df(spark, signed_rows, "fingerprint long, leaf long"),
        max_distance,
        task_leaves,
    )
    pairs = [
        (a, b, (fingerprints[a] ^ fingerprints[b]).bit_count())
        for a, b in combinations(range(len(fingerprints)), 2)
    ]
    assert sorted(
        (min(a, b), max(a, b), distance) for a, b, distance in sorted_rows(links_df)
    ) == [pair for pair in pairs if pair[2] <= max_distance]


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = random_text(1, 20_000)
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            [
                *edge_case_documents(),
                (7, long_text),
                (8, long_text + " more"),
                (9, long_text.upper()),
            ],
        )
    )
    deduped = simhash.drop_near_duplicates(docs_df).toArrow()
    assert deduped.column_names == docs_df.columns
    assert sorted_rows(deduped, "doc_id", "row") == [
        (doc_id, "row") for doc_id in (1, 4, 5, 6, 7, None, None)
    ]
    assert (6, "another text altogether") in sorted_rows(deduped, "doc_id", "text")


def test_empty_input(spark):
    assert sorted_rows(simhash.near_duplicate_groups(create_df(spark, []))) == []
