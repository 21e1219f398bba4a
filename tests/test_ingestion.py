"""Tests for the output of ingestion jobs, including failed and interrupted runs."""

from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import (
    arrow_table,
    board,
    capture,
    league_request,
    match,
    match_page_html,
    results_page,
    read_arrow_table,
    write_tables,
)
from tests.compare import assert_rows_equal, sorted_rows
from tests.messy import MessyLeagueGenerator
from touchline.errors import RejectedInputError, SchemaMismatchError
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.plans import extraction, ingestion
from touchline.plans.audits import backfill_plan
from touchline.sources import storage
from touchline.sources.schemas import BONUS_COLUMNS, GAMES_COLUMNS, SCHEMAS
from touchline.sources.tables import Tables

VALID_CAPTURE = capture(
    1, match_page_html(goals=(2, 1), home_cards=["Miroir", "Miroir", "Capitaine"])
)
INVALID_CAPTURE = capture(2, match_page_html(visitor_cards=["Joker"]))


def assert_history_contains(folder, expected_df, times: int = 1):
    for name, columns in (("games", GAMES_COLUMNS), ("bonus", BONUS_COLUMNS)):
        assert_rows_equal(
            read_arrow_table(folder, name),
            pa.concat_tables([expected_df.select(columns).toArrow()] * times),
        )


def test_pages_are_appended_to_both_tables_and_rejects_quarantined(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        match_pages=[VALID_CAPTURE, VALID_CAPTURE, INVALID_CAPTURE, INVALID_CAPTURE],
    )
    out = str(tmp_path / "out")
    result = ingestion.ingest_matches(spark, data, out)
    assert sorted_rows(result, "capture_id", "h_total_goals", "h_miroir") == [(1, 2, 2)]
    assert_history_contains(out, result)
    quarantined = sorted_rows(
        read_arrow_table(out, "rejected_pages"),
        "capture_id",
        "html",
        "fault",
        "unknown_label",
    )
    assert quarantined == [(2, INVALID_CAPTURE["html"], "bad_card", "joker")]
    assert_history_contains(out, ingestion.ingest_matches(spark, data, out), times=2)


def test_append_interrupted_between_tables_is_completed_by_next_job(
    spark, tmp_path, monkeypatch
):
    data = write_tables(tmp_path / "data", match_pages=[VALID_CAPTURE])
    out = str(tmp_path / "out")
    original_publish_files = storage.publish_files

    def publish_then_fail(*args):
        original_publish_files(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "publish_files", publish_then_fail)
        ingestion.ingest_matches(spark, data, out)
    assert len(list(tmp_path.glob("out/*.parquet"))) == 1
    assert_history_contains(out, ingestion.ingest_matches(spark, data, out), times=2)


def test_strict_mode_reports_rejection_reason_and_writes_nothing(spark, tmp_path):
    data = write_tables(tmp_path / "data", match_pages=[VALID_CAPTURE, INVALID_CAPTURE])
    with pytest.raises(RejectedInputError, match="fault=bad_card, unknown_label=joker"):
        ingestion.ingest_matches(spark, data, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_accepts_custom_css_class_names(spark, tmp_path):
    data = write_tables(
        tmp_path,
        match_pages=[
            capture(1, match_page_html().replace(DEFAULT_CLASSES.panel[0], "board"))
        ],
    )
    assert ingestion.ingest_matches(spark, data).count() == 0
    assert (
        ingestion.ingest_matches(
            spark, data, classes=PageClasses(panel=("board",)), strict=True
        ).count()
        == 1
    )


def test_nothing_is_appended_to_history_with_schema_mismatch_or_corrupt_file(
    spark, tmp_path
):
    data = write_tables(tmp_path / "data", match_pages=[VALID_CAPTURE])
    for name in ("mistyped", "unreadable"):
        (tmp_path / name / "bonus.parquet").mkdir(parents=True)
    pq.write_table(
        pa.table({"match_id": [1]}), tmp_path / "mistyped/bonus.parquet/old.parquet"
    )
    (tmp_path / "unreadable/bonus.parquet/old.parquet").write_text(
        "made up, and not Parquet"
    )

    with pytest.raises(
        SchemaMismatchError,
        match="match_id should be string but is bigint; h_valise .* missing",
    ):
        ingestion.ingest_matches(spark, data, str(tmp_path / "mistyped"))
    with pytest.raises(Py4JJavaError):
        ingestion.ingest_matches(spark, data, str(tmp_path / "unreadable"))
    assert not list(tmp_path.glob("*/games.parquet"))


def test_league_ingestion_reports_every_gap(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        league_requests=[
            league_request(1, 5, [1, 1, 2, 3, 9]),
            league_request(2, 4, []),
        ],
        result_pages=[
            results_page(1, "Résultat J.1 /6", ["outdated", "outdated"]),
            results_page(2, "Résultat J.1 /6", ["a", "b", "beyond the slots"]),
            results_page(3, "Résultat J.2 /6", ["dead"]),
            results_page(4, "Résultat J.3 /6", ["a", "spoiled"]),
        ],
        match_pages=[
            capture(1, match_page_html("A", "B"), week=7, link="a", league_id="Wrong"),
            capture(2, match_page_html("C", "D"), link="b"),
            capture(3, match_page_html(), link="spoiled"),
            capture(4, "<p>Session expirée</p>", link="spoiled"),
            capture(5, None, link="not requested"),
        ],
    )
    out = str(tmp_path / "out")
    result = ingestion.ingest_leagues(spark, data, out)
    expected = [(1, "L_1_1_A_B")] * 2 + [(1, "L_1_1_C_D")] * 2 + [(3, "L_1_1_A_B")]
    assert sorted_rows(result, "game_season_nb", "match_id") == expected
    assert_history_contains(out, result)
    missing_slots = sorted_rows(
        read_arrow_table(out, "missing_slots"),
        "matchweek",
        "slot",
        "last_slot",
        "status",
    )
    assert missing_slots == [
        (2, 0, 0, "no_page"),
        (2, 1, 1, "no_link"),
        (9, 0, 1, "no_week"),
    ]
    assert sorted_rows(
        read_arrow_table(out, "rejected_pages"), "capture_id", "fault"
    ) == [(4, "no_panel")]
    assert sorted_rows(read_arrow_table(out, "finished_weeks")) == [
        (1, (1,), (2, 3, 9)),
        (2, (), ()),
    ]


def test_oversized_league_does_not_block_ingestion(spark, tmp_path):
    data = write_tables(
        tmp_path,
        league_requests=[league_request(1, 10**10), league_request(2, 2)],
        result_pages=[results_page(1, "J.1", ["link/1", "link/2"])],
        match_pages=[
            capture(1, match_page_html("A", "B")),
            capture(2, match_page_html("C", "D")),
            capture(3, None),
        ],
    )
    assert sorted_rows(
        ingestion.ingest_leagues(spark, data, data), "request_id", "slot"
    ) == [(1, 0), (1, 1), (2, 0)]
    assert sorted_rows(
        read_arrow_table(data, "missing_slots"), "request_id", "slot", "last_slot"
    ) == [(1, 2, 5 * 10**9 - 1)]
    assert sorted_rows(read_arrow_table(data, "finished_weeks")) == [
        (1, (), (1,)),
        (2, (1,), ()),
    ]
    assert read_arrow_table(data, "rejected_pages").num_rows == 0


def test_ingesting_backfill_plan_reduces_missing_matches(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        history=[match("A", "B"), match("C", "D")],
        league_requests=[league_request(7, 4, [])],
        result_pages=[results_page(1, "J.2", ["a", "b"])],
        match_pages=[
            capture(1, match_page_html("A", "C"), link="a"),
            capture(2, match_page_html("B", "D"), link="b"),
        ],
    )
    plan_dir = str(tmp_path / "plan")
    assert sorted_rows(
        backfill_plan(spark, data, plan_dir), "matchweeks", "missing_matches"
    ) == [((2, 3, 4, 5, 6), 10)]
    assert sorted_rows(read_arrow_table(plan_dir, "league_requests"), "request_id") == [
        (8,)
    ]
    ingestion.ingest_leagues(spark, data, data, requests_dir=plan_dir)
    assert sorted_rows(backfill_plan(spark, data), "matchweeks", "missing_matches") == [
        ((3, 4, 5, 6), 8)
    ]


def test_extracted_scoreboards_are_stored_or_quarantined_with_reason(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        scoreboards=[
            board(1),
            board(2, home=None),
            board(3, score="Reporté"),
            board(4),
        ],
        scorers=[
            {
                "board_id": 1,
                "pos": 0,
                "team": "home",
                "real_goals": 1,
                "awarded_goals": 2,
                "own_goals": 1,
            }
        ],
        bonus_cards=[
            {"board_id": 1, "pos": 0, "label": "Joker"},
            {"board_id": 4, "pos": 0, "team": "home"},
        ],
    )
    out = str(tmp_path / "out")
    with pytest.raises(RejectedInputError, match="no_team"):
        ingestion.ingest_extracted_matches(spark, data, out, strict=True)
    result = ingestion.ingest_extracted_matches(spark, data, out)
    assert sorted_rows(result, "board_id", "h_total_goals", "h_own_goals") == [
        (1, 3, 0)
    ]
    assert_history_contains(out, result)
    reasons = sorted_rows(read_arrow_table(out, "rejected_boards"), "board_id", "fault")
    assert reasons == [(2, "no_team"), (3, "bad_score"), (4, "bad_card")]


def test_extract_then_ingest_matches_direct_ingestion(spark, tmp_path):
    data = write_tables(
        tmp_path / "data", match_pages=MessyLeagueGenerator(8).tables()["match_pages"]
    )
    extracted_dir = str(tmp_path / "extracted")
    extraction.extract_pages(spark, data, extracted_dir)
    two_step_df = ingestion.ingest_extracted_matches(
        spark, extracted_dir
    ).withColumnRenamed("board_id", "capture_id")
    goal_kind_columns = [
        f"{side}_{kind}_goals" for side in "hv" for kind in ("real", "awarded")
    ]
    assert_rows_equal(
        two_step_df.drop(*goal_kind_columns),
        ingestion.ingest_matches(spark, data).drop(*goal_kind_columns),
    )
    home_icons_df = extraction.goal_icon_kinds(spark, data).filter("team = 'home'")
    assert sorted_rows(two_step_df, "capture_id", "h_awarded_goals") == sorted_rows(
        home_icons_df, "capture_id", "awarded_goals"
    )


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3, 4])
def test_resumed_run_performs_only_remaining_writes(
    spark, tmp_path, writes_before_stop
):
    captures = [
        capture(n, match_page_html(f"T{n}", goals=(n, 0), home_cards=["Zahia"]))
        for n in range(10, 20)
    ]
    pages_df = Tables(
        spark, write_tables(tmp_path / "data", match_pages=[*captures, INVALID_CAPTURE])
    ).pages()
    out = Tables(spark, str(tmp_path / "out"))

    initial_writes = list(
        islice(
            ingestion.run_resumable_ingestion(pages_df, out, "march", 2),
            writes_before_stop,
        )
    )
    files_before = set(tmp_path.glob("out/*.parquet/*.parquet"))
    resumed_writes = list(
        ingestion.run_resumable_ingestion(pages_df.filter("false"), out, "march", 5)
    )

    assert initial_writes + resumed_writes == [
        (0, "games"),
        (0, "bonus"),
        (1, "games"),
        (1, "bonus"),
    ]
    assert files_before <= set(tmp_path.glob("out/*.parquet/*.parquet"))
    assert sorted_rows(read_arrow_table(out.folder, "games"), "h_total_goals") == [
        (n,) for n in range(10, 20)
    ]
    assert sorted_rows(
        read_arrow_table(out.folder, "bonus"), "match_id"
    ) == sorted_rows(read_arrow_table(out.folder, "games"), "match_id")
    assert read_arrow_table(out.folder, "rejected_pages").num_rows == 1


def test_page_export_and_import_round_trip_is_byte_identical(spark, tmp_path):
    htmls = ["﻿é\r\nline\rline\n\n", "🦊\x00", "", None, "to be lost"]
    captures = [capture(number, html) for number, html in enumerate(htmls, -1)]
    data = write_tables(tmp_path / "data", match_pages=captures * 2)
    archive = tmp_path / "an archive é"
    out = str(tmp_path / "out")

    assert extraction.export_page_folder(spark, data, str(archive)).count() == 5
    next(archive.rglob("3.html")).unlink()
    report_df = extraction.import_page_folder(spark, str(archive), out)

    assert sorted_rows(report_df.filter("loaded"), "capture_id", "n_bytes") == [
        (-1, 18),
        (0, 5),
    ]
    assert (
        read_arrow_table(out, "match_pages").column_names
        == SCHEMAS["match_pages"].names
    )
    assert_rows_equal(
        Tables(spark, out)["match_pages"], arrow_table("match_pages", captures[:2])
    )
    assert sorted_rows(read_arrow_table(out, "missing_pages"), "file_name") == [
        (f"pages/0/{number}.html",) for number in (1, 2, 3)
    ]
