"""Tests for streaming jobs with late data, corrections, restarts and replayed batches."""

import os
from pathlib import Path

import pytest

from tests.builders import (
    RULES,
    timestamp_at,
    board,
    capture,
    league_request,
    match,
    match_page_html,
    read_arrow_table,
    team_request,
    write_tables,
)
from tests.compare import sorted_rows
from touchline.sources import storage
from touchline.sources.tables import Tables
from touchline.streaming import history, monitoring, scoreboards


class StreamHarness:
    """Writes rows to a stream's input directory and resumes the stream from its checkpoint."""

    def __init__(self, spark, base_dir: Path, job, **options):
        self.inbox = base_dir / "inbox"
        self.out = base_dir / "out"
        self.catch_up = lambda: job(spark, str(self.inbox), str(self.out), **options)

    def deliver(self, **tables):
        write_tables(self.inbox, **tables)
        return self.catch_up()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash after its writes but before its checkpoint commit."""
        last_commit = max(self.out.glob("_checkpoints/*/commits/[0-9]"))
        for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
            commit_file.unlink()
        return self.catch_up()


def test_ingestion_is_exactly_once_despite_duplicates_and_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    stream = StreamHarness(spark, tmp_path, history.ingest_arriving_pages)
    first = capture(1, match_page_html("A"))
    late = capture(2, match_page_html("B"), minute=-99_999)
    invalid = capture(3, "")
    stream.deliver(match_pages=[first, first, invalid])

    append_once = Tables.append_once

    def fail_before_bonus_write(tables, name, *args):
        assert name != "bonus", "stopped on purpose"
        return append_once(tables, name, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Tables, "append_once", fail_before_bonus_write)
        stream.deliver(match_pages=[first, late, invalid])
    assert (
        read_arrow_table(stream.out, "games").num_rows,
        read_arrow_table(stream.out, "bonus").num_rows,
    ) == (2, 1)

    assert (
        sorted_rows(stream.catch_up(), "capture_id")
        == sorted_rows(stream.repeat_last_batch(), "capture_id")
        == [(1,), (2,)]
    )
    for table in ("games", "bonus"):
        assert sorted_rows(read_arrow_table(stream.out, table), "match_id") == [
            ("L_1_1_A_Away",),
            ("L_1_1_B_Away",),
        ]
    assert sorted_rows(
        read_arrow_table(stream.out, "rejected_pages"), "capture_id", "fault"
    ) == [(3, "no_panel")]


def test_games_and_bonus_rows_join_in_any_arrival_order(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, history.pair_arriving_rows)
    match_ab = match("A", "B")
    match_cd = match("C", "D")
    corrected = match("A", "B", goals=(1, 0), h_zahia=1)
    assert stream.deliver(games=[match_ab], bonus=[match_cd]).isEmpty()
    stream.deliver(
        games=[match_ab, match_cd, corrected], bonus=[match_ab, corrected, match_cd]
    )
    expected = [("L_1_A", goals, cards) for goals in (0, 1) for cards in (0, 1)] + [
        ("L_1_C", 0, 0)
    ]
    assert (
        sorted_rows(stream.repeat_last_batch(), "h_teamid", "h_total_goals", "h_zahia")
        == expected
    )
    assert (
        "RocksDB"
        in (stream.out / "_checkpoints/complete_matches/offsets/0").read_text()
    )


def test_each_version_pair_is_emitted_once_using_only_deduplication_state(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path, history.pair_arriving_rows)
    versions = [match("A", "B", goals=(i, 0), h_zahia=i) for i in range(80)]
    stream.deliver(games=versions[:70], bonus=[])
    stream.deliver(games=versions[60:75], bonus=versions[:70])
    stream.deliver(games=versions, bonus=versions)
    expected = [(goals, cards) for goals in range(80) for cards in range(80)]
    assert (
        sorted_rows(stream.repeat_last_batch(), "h_total_goals", "h_zahia") == expected
    )
    state = spark.read.format("state-metadata").load(
        str(stream.out / "_checkpoints/complete_matches")
    )
    assert set(sorted_rows(state, "operatorName")) == {("dedupe",)}


def test_played_totals_accumulate_once_per_input_row(spark, tmp_path):
    played = match("A", "B", h_ubereats=1)
    static_dir = write_tables(
        tmp_path,
        games=[played] * 2,
        team_requests=[team_request(1, "A")],
        bonus_rules=RULES,
    )
    stream = StreamHarness(
        spark, tmp_path, history.track_remaining_bonuses, tables_dir=static_dir
    )

    def get_balance(df):
        return sorted_rows(df.filter("bonus = 'ubereats'"), "played", "remaining")

    assert get_balance(stream.deliver(bonus=[match("No", "Game", h_ubereats=1)])) == [
        (0, 2)
    ]
    assert get_balance(stream.deliver(bonus=[played])) == [(2, 0)]
    assert (
        get_balance(stream.deliver(bonus=[played]))
        == get_balance(stream.repeat_last_batch())
        == [(4, -2)]
    )
    assert len(list(stream.out.glob("_match_teams/*/*"))) == 1

    write_tables(tmp_path, games=[played])
    assert get_balance(stream.deliver(bonus=[played])) == [(7, -5)]


def test_failure_between_partition_moves_does_not_double_count_or_lose_totals(
    spark, tmp_path, monkeypatch
):
    played = [match(f"T{i}", "Away", h_zahia=1) for i in range(20)]
    static_dir = write_tables(
        tmp_path, games=played, team_requests=[], bonus_rules=RULES
    )
    stream = StreamHarness(
        spark, tmp_path, history.track_remaining_bonuses, tables_dir=static_dir
    )
    move = storage.move
    move_calls = []
    stream.deliver(bonus=played)

    def fail_with_one_partition_replaced_and_one_missing(*args):
        move_calls.append(args)
        assert len(move_calls) < 4, "stopped on purpose"
        move(*args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(storage, "move", fail_with_one_partition_replaced_and_one_missing)
        stream.deliver(bonus=played)
    stream.catch_up()
    assert (
        sorted_rows(read_arrow_table(stream.out, "bonuses_played"), "zahia")
        == [(2,)] * 20
    )


def test_correction_retracts_previous_result_across_divisions(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, scoreboards.track_standings)

    def collect_standings(standings):
        return sorted_rows(standings, "division", "team_id", "points", "position")

    initial = stream.deliver(scoreboards=[board(2, "A", "B", "1 - 0", link="x")])
    assert collect_standings(initial) == [(1, "L_1_A", 3, 1), (1, "L_1_B", 0, 2)]
    corrected = [(2, "L_1_A", 1, 1), (2, "L_1_C", 1, 1)]
    stream.deliver(scoreboards=[board(3, "A", "C", "1 - 1", link="x", division=2)])
    assert collect_standings(stream.repeat_last_batch()) == corrected
    stale = board(1, "A", "B", "5 - 0", link="x")
    unparseable = board(4, "A", "B", "?", link="x")
    assert (
        collect_standings(stream.deliver(scoreboards=[stale, unparseable])) == corrected
    )
    assert (
        collect_standings(read_arrow_table(stream.out, "live_standings")) == corrected
    )


def test_late_scoreboard_moves_week_completion_earlier(spark, tmp_path):
    static_dir = write_tables(
        tmp_path / "still", league_requests=[league_request(1, 4)]
    )
    stream = StreamHarness(
        spark, tmp_path, scoreboards.track_week_completion, tables_dir=static_dir
    )

    def status_after(*boards):
        return sorted_rows(
            stream.deliver(scoreboards=list(boards)), "seen", "first_at", "completed_at"
        )

    assert status_after(board(10, link="a"), board(11, link="a")) == [
        (1, timestamp_at(10), None)
    ]
    assert status_after(board(30, link="b")) == [
        (2, timestamp_at(10), timestamp_at(30))
    ]
    assert status_after(board(5, link="b"), board(40, link="c")) == [
        (3, timestamp_at(5), timestamp_at(10))
    ]
    assert sorted_rows(stream.repeat_last_batch(), "seen") == [(3,)]


def test_late_pages_are_counted_in_their_event_time_hour(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, monitoring.track_capture_health)
    stream.deliver(match_pages=[capture(1, "é", minute=60)])
    stream.deliver(
        match_pages=[
            capture(1, "é", minute=60),
            capture(2, None, minute=59.99),
            capture(3, "", minute=119),
        ]
    )
    assert sorted_rows(stream.repeat_last_batch()) == [
        (timestamp_at(0), 1, 1, 1, 0, 0),
        (timestamp_at(60), 2, 1, 2, 0, 2),
    ]


def test_reads_file_with_old_modification_time(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, monitoring.track_capture_health)
    stream.deliver(match_pages=[capture(1, None)])
    write_tables(stream.inbox, match_pages=[capture(2, None)])
    os.utime(max(stream.inbox.glob("*/*.parquet")), (86_400, 86_400))
    assert sorted_rows(stream.catch_up(), "captures") == [(2,)]


def test_late_capture_merges_adjacent_runs_and_leaves_older_runs_unchanged(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path, monitoring.track_capture_runs)
    captures = [
        capture(minute, None, link=link)
        for minute, link in ((-90, "z"), (1, "a"), (5, "b"), (25, "a"))
    ]
    assert (
        stream.deliver(
            match_pages=[*captures, capture(36, None, minute=35.001)]
        ).count()
        == 4
    )
    stream.deliver(match_pages=[capture(15, None, link="c"), captures[1]])
    assert sorted_rows(stream.repeat_last_batch().drop("league_id")) == [
        (timestamp_at(-90), timestamp_at(-90), 1, 1, "z"),
        (timestamp_at(1), timestamp_at(25), 4, 3, "a"),
        (timestamp_at(35.001), timestamp_at(35.001), 1, 1, "link/36"),
    ]


def test_single_league_batch_prunes_other_partitions(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, monitoring.track_capture_runs)
    stream.deliver(
        match_pages=[capture(i, None, minute=0, league_id=f"L{i}") for i in range(20)]
    )
    partition = dict(
        sorted_rows(read_arrow_table(stream.out, "capture_runs"), "league_id", "part")
    )["L0"]
    other_files = [
        file
        for file in stream.out.glob("capture_*/*/*.parquet")
        if file.parent.name != f"part={partition}"
    ]
    for file in other_files:
        file.write_text("Damaged on purpose, so that reading it would fail.")
    stream.deliver(match_pages=[capture(99, None, minute=5, league_id="L0")])
    league_runs = spark.read.parquet(
        f"{stream.out}/capture_runs.parquet/part={partition}"
    ).filter("league_id = 'L0'")
    assert other_files and sorted_rows(league_runs, "ended_at", "captures") == [
        (timestamp_at(5), 2)
    ]
