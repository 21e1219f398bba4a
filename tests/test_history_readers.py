"""Tests for read consistency during history writes, in both the unbucketed and bucketed layouts."""

import re
from itertools import islice

import pytest

from tests.builders import (
    RULES,
    capture,
    create_df,
    match,
    match_page_html,
    read_arrow_table,
    team_request,
    write_tables,
)
from tests.compare import get_executed_plan, sorted_rows
from touchline.errors import InputError, IncompleteWriteError
from touchline.plans import ingestion, maintenance
from touchline.plans.budget import remaining_bonuses, team_side_bonus_sums
from touchline.plans.stages import games_bonus_join
from touchline.session import changed_settings
from touchline.sources.tables import Tables


@pytest.fixture
def data(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        history=[
            *[match("Home", "Away", h_ubereats=1)] * 2,
            *[match(f"T{number}", "Away") for number in range(20)],
        ],
        match_pages=[capture(1, match_page_html(home_cards=["Uber Eats"]))],
        team_requests=[team_request(1, "Home")],
        bonus_rules=RULES,
    )


@pytest.fixture
def bucketed(spark, data, tmp_path) -> str:
    maintenance.bucket_history(spark, data, f"{tmp_path}/bucketed", 4)
    return f"{tmp_path}/bucketed"


def played(spark, data: str, history_dir: str) -> int:
    return (
        remaining_bonuses(spark, data, history_dir=history_dir)
        .filter("bonus = 'ubereats'")
        .first()
        .played
    )


def create_replacement_df(spark):
    return create_df(spark, "ingested_captures", [match("Home", "Away", h_ubereats=1)])


@pytest.mark.parametrize("layout", ["data", "bucketed"])
def test_read_fails_without_side_effects_at_each_step_of_incomplete_upsert(
    spark, data, tmp_path, request, layout
):
    writer = Tables.for_history(spark, request.getfixturevalue(layout))
    assert played(spark, data, writer.folder) == 4
    writer.stage_replacement(create_replacement_df(spark))
    for _ in range(4):
        paths_before = set(tmp_path.rglob("*"))
        with pytest.raises(IncompleteWriteError, match="is unfinished"):
            played(spark, data, writer.folder)
        assert set(tmp_path.rglob("*")) == paths_before
        next(writer.finishing_steps())
    assert played(spark, data, writer.folder) == 1
    assert sorted_rows(maintenance.finish_history_write(spark, writer.folder)) == []


def test_partially_written_batch_fails_reads_until_run_is_resumed(spark, data):
    run = ingestion.run_resumable_ingestion(
        Tables(spark, data).pages(), Tables.for_history(spark, data), "weekly", 1
    )
    assert list(islice(run, 1)) == [(0, "games")]
    with pytest.raises(IncompleteWriteError, match="resume weekly"):
        played(spark, data, data)
    ingestion.ingest_in_batches(spark, data, data, "weekly")
    assert played(spark, data, data) == 9


@pytest.mark.parametrize("read_both", [Tables.history, Tables.checked_history])
def test_detects_write_committed_between_table_listings(
    spark, data, monkeypatch, read_both
):
    original_read = Tables._read
    pending_writes = [
        lambda: Tables(spark, data).append_matches(create_replacement_df(spark))
    ]

    def read_with_concurrent_write(tables: Tables, name: str):
        table = original_read(tables, name)
        while pending_writes:
            pending_writes.pop()()
        return table

    monkeypatch.setattr(Tables, "_read", read_with_concurrent_write)
    assert [table.count() for table in read_both(Tables(spark, data))] == [23, 23]


def test_query_planned_before_upsert_fails_instead_of_dropping_rows(spark, data):
    with changed_settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        stale_df = remaining_bonuses(spark, data)
        Tables(spark, data).replace_matches(create_replacement_df(spark))
        with pytest.raises(Exception, match="FILE_NOT_EXIST"):
            stale_df.collect()


def test_bucketed_history_avoids_match_id_shuffle_after_upserts_and_appends(
    spark, data, bucketed, tmp_path
):
    original_files = set(tmp_path.glob("bucketed/games.parquet/*.parquet"))
    maintenance.upsert_recaptured_matches(spark, data, bucketed)
    ingestion.ingest_matches(spark, data, bucketed)
    ingestion.ingest_in_batches(spark, data, bucketed, "weekly")
    assert (
        played(spark, data, bucketed) == 9
        and read_arrow_table(bucketed, "games").num_rows == 23
    )
    assert [file.exists() for file in original_files].count(True) == 3

    def count_match_id_shuffles(df) -> int:
        return len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*match_id", get_executed_plan(df)
            )
        )

    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_match_id_shuffles(remaining_bonuses(spark, data)) > 0
        assert (
            count_match_id_shuffles(
                remaining_bonuses(spark, data, history_dir=bucketed)
            )
            == 0
        )
        assert [
            count_match_id_shuffles(job(spark, bucketed))
            for job in (games_bonus_join, team_side_bonus_sums)
        ] == [0, 0]


def test_bucketing_history_in_place_raises(spark, data):
    with pytest.raises(InputError, match="holds a history already"):
        maintenance.bucket_history(spark, data, data)
