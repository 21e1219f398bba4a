"""The documents injected by these tests, including the toxic one, are synthetic."""

import runpy

import pytest

import corpus_pipeline
from tests.compare import sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from touchline.llm.queries import table
from touchline.llm.staging import stage
from touchline.llm.toxicity import InsufficientExamplesError


def test_each_stage_removes_only_its_targeted_content(spark, samples):
    data_dir = str(samples / "sf0.01")
    corpus_df = table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark_text = table(spark, data_dir, "benchmark").first().text
    passage = random_text(1, 60)
    original = random_text(2, 50_000)
    injected_docs = [
        (-20, f"{random_text(3, 60)} you stupid idiot, you pathetic moron"),
        (-19, original),
        (-18, original + " again"),
        (-17, f"{random_text(5, 200)} {passage}"),
        (-16, f"{random_text(6, 200)} {passage}"),
        (-15, f"{random_text(7, 200)} {benchmark_text}"),
    ]
    edge_cases = [
        (doc_id and doc_id - 10, text) for doc_id, text in edge_case_documents()
    ]
    docs_df = with_conflicting_columns(
        corpus_df.union(create_df(spark, injected_docs + edge_cases))
    )
    expected_dtypes = docs_df.dtypes
    remaining = dict(injected_docs + edge_cases)
    removed_ids = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(stage_fn(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        previous = remaining
        remaining = dict(
            sorted_rows(
                docs_df.filter("doc_id < 0 OR doc_id IS NULL"), "doc_id", "text"
            )
        )
        removed_ids.append(previous.keys() - remaining.keys())
    assert removed_ids == [{-20}, {-18, -8, -7}, set(), {-15}]
    assert (remaining[-17], remaining[-16]) == (
        f"{random_text(5, 200)} {passage}",
        random_text(6, 200),
    )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted_rows(pieces_df.filter("start = 0"), "doc_id") == sorted_rows(
        docs_df, "doc_id"
    )


def test_warns_and_keeps_all_documents_when_labels_are_all_toxic(
    spark, samples, tmp_path
):
    docs_df = table(spark, str(samples / "sf0.001"), "documents")
    table(spark, str(samples / "sf0.001"), "labels").filter("toxic = 1").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    with pytest.warns(InsufficientExamplesError):
        assert (
            corpus_pipeline.drop_toxic(spark, docs_df, str(tmp_path)).count()
            == docs_df.count()
        )


@pytest.mark.filterwarnings("ignore:.*too few")
def test_run_on_empty_tables(spark, samples, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, str(samples / "sf0.001"), name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_runs_query_and_saves_output(spark, samples, tmp_path, monkeypatch):
    data_dir = str(samples / "sf0.001")
    monkeypatch.setattr("touchline.cli.build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv",
        [
            "",
            "formatted_conversations",
            data_dir,
            "--save",
            f"{tmp_path}/texts.parquet",
        ],
    )
    runpy.run_module("touchline.llm")
    conv_ids_df = table(spark, data_dir, "conversations").select("conv_id").distinct()
    assert sorted_rows(table(spark, tmp_path, "texts"), "conv_id") == sorted_rows(
        conv_ids_df
    )
