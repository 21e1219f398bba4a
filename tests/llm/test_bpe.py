"""Tests for BPE encoding and decoding. The garbled input texts are synthetic."""

import hashlib
import json
import os
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import get_executed_plan, sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_df,
    edge_case_documents,
    with_conflicting_columns,
)
from touchline.errors import InputError
from touchline.llm import bpe
from touchline.llm.queries import table, token_digests, tokenizer_file
from touchline.session import changed_settings


def byte_level_file() -> str:
    return os.path.join(os.path.dirname(tokenizer_file()), "byte_bpe_50k.json")


def test_sample_matches_reference_tokenizer(spark, samples):
    sf_dir = str(samples / "sf0.01")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in sorted_rows(
        table(spark, sf_dir, "documents"), "doc_id", "text"
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(data).hexdigest() for data in hash_inputs],
            )
        )
    assert sorted_rows(token_digests(spark, sf_dir)) == expected


@pytest.mark.parametrize("file", [tokenizer_file, byte_level_file])
def test_adversarial_and_edge_case_texts_match_reference_tokenizer(spark, file):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(file())
    codec = bpe.Codec.from_file(file())
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "᠎",
        "​",
        "﻿",
    ]
    fragments = [
        *"    \n'.,aeΣİß19\0😀語́가",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments * 3 + whitespace, k=rng.randrange(30))))
        for doc_id in range(10, 1_500)
    ]
    docs += [*edge_case_documents(), (7, "x" * 100_000)]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_df(spark, docs)),
        codec,
        block_words=900,
        join_passes=2,
    )
    decoded_df = bpe.decode(
        encoded_df.selectExpr("doc_id", "ids AS kept", "ids"), codec
    )

    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in docs
    ]
    expected = [
        (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(docs, expected_ids)
    ]
    assert sorted(sorted_rows(decoded_df), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("file", [tokenizer_file, byte_level_file])
def test_whitespace_marks_and_cased_letters_respect_word_boundaries(spark, file):
    skipped_categories = {"Cn", "Co", "Cs", "Lo", "So"}
    tokenizer = Tokenizer.from_file(file())
    chars = [
        char
        for char in map(chr, range(0x110000))
        if unicodedata.category(char) not in skipped_categories
    ]
    texts = ["a_ _b_\n_ _  _\n\n'_ s".replace("_", char) for char in chars]
    encoded_df = bpe.encode(
        create_df(spark, list(enumerate(texts))),
        bpe.Codec.from_file(file()),
        join_passes=1,
    )
    expected = [
        tuple(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert sorted_rows(encoded_df, "doc_id", "ids") == list(enumerate(expected))


def test_each_distinct_word_is_encoded_once(spark):
    words_df = create_df(
        spark, [(" the",)] * 50 + [(" !",), (" ",), (None,)], "word string"
    )
    actual = sorted_rows(
        bpe.build_word_table(words_df, bpe.Codec.from_file(tokenizer_file()))
    )
    assert [(word, np.frombuffer(ids, "<i4").tolist()) for word, ids in actual] == [
        (" ", []),
        (" !", [256]),
        (" the", [518]),
    ]


@pytest.mark.parametrize("file", [tokenizer_file, byte_level_file])
def test_decodes_edge_case_ids_across_batches_without_shuffle(spark, file):
    tokenizer = Tokenizer.from_file(file())
    id_lists = [
        None,
        [],
        [None, 99_999],
        [99_999, 99_999, 99_999, 5, None, 6],
        [127, 127, 102],
        list(range(400, 420)),
        [7],
    ]
    input_df = with_conflicting_columns(
        create_df(
            spark, list(enumerate(id_lists)), "number long, ids array<int>", 1
        ).checkpoint()
    )
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        decoded_df = bpe.decode(input_df, bpe.Codec.from_file(file()))
        actual = sorted_rows(decoded_df, "number", "text")
    non_null_ids = [
        [token_id for token_id in ids or [] if token_id is not None] for ids in id_lists
    ]
    assert actual == list(
        enumerate(tokenizer.decode_batch(non_null_ids, skip_special_tokens=False))
    )
    assert decoded_df.columns == ["number", *CONFLICTING_COLUMN_NAMES, "text"]
    assert "BroadcastHashJoin" in get_executed_plan(
        decoded_df
    ) and "ShuffleQueryStage" not in get_executed_plan(decoded_df)


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_decodes_full_id_lists_across_chunk_boundaries(spark, generated_code):
    id_lists = [
        [i % 49_000 for i in range(size)]
        for size in (511, 512, 513, 1_024, 0, 1_025, 300_000)
    ]
    input_df = create_df(
        spark, list(enumerate(id_lists)), "start long, ids array<int>", 1
    ).withColumn("step", F.lit("kept"))
    with changed_settings(spark, {"spark.sql.codegen.wholeStage": generated_code}):
        actual = sorted_rows(
            bpe.decode(input_df, bpe.Codec.from_file(tokenizer_file()))
        )
    expected_texts = Tokenizer.from_file(tokenizer_file()).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert actual == [(i, "kept", text) for i, text in enumerate(expected_texts)]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_encodes_empty_input_and_null_text(spark, docs):
    encoded_df = bpe.encode(
        create_df(spark, docs), bpe.Codec.from_file(tokenizer_file()), join_passes=1
    )
    assert sorted_rows(encoded_df) == [(1, (), b"")] * len(docs)


def test_rejects_tokenizer_that_encodes_across_word_boundaries(tmp_path):
    config = json.loads(Tokenizer.from_file(byte_level_file()).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(InputError, match="encodes across words"):
        bpe.Codec.from_file(f"{tmp_path}/prefixed.json")
