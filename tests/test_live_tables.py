"""Tests for reading a stream's output tables during and after an interrupted micro-batch."""

import pytest

from tests.builders import RULES, match, team_request, write_tables
from tests.compare import sorted_rows
from touchline.errors import InputError, IncompleteWriteError
from touchline.sources import storage
from touchline.streaming.history import track_remaining_bonuses
from touchline.streaming.live import (
    finish_live_tables,
    live_remaining_bonuses,
    read_live_table,
)


def test_reads_fail_from_first_file_move_until_batch_commit_completes(
    spark, tmp_path, monkeypatch
):
    matches = [match(f"T{number}", "Away", h_zahia=1) for number in range(20)]
    requests = [team_request(number, f"T{number}") for number in range(20)]
    static_dir = write_tables(
        tmp_path, games=matches, team_requests=requests, bonus_rules=RULES
    )
    out = str(tmp_path / "out")
    source_dir = write_tables(tmp_path / "inbox", bonus=matches)
    original_move = storage.move
    move_calls = []

    def get_played_counts(df):
        return sorted_rows(df.filter("bonus = 'zahia'"), "played")

    def check_read_and_fail_mid_partition_swap(*args):
        with pytest.raises(IncompleteWriteError):
            read_live_table(spark, out, "bonuses_played")
        move_calls.append(args)
        assert len(move_calls) < 4, "stopped on purpose"
        original_move(*args)

    track_remaining_bonuses(spark, source_dir, out, static_dir)
    assert (
        get_played_counts(live_remaining_bonuses(spark, out, static_dir)) == [(1,)] * 20
    )
    stale_df = read_live_table(spark, out, "bonuses_played")

    write_tables(tmp_path / "inbox", bonus=matches)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(storage, "move", check_read_and_fail_mid_partition_swap)
        track_remaining_bonuses(spark, source_dir, out, static_dir)
    with pytest.raises(IncompleteWriteError, match="unfinished"):
        live_remaining_bonuses(spark, out, static_dir)

    [(stream, moved_count)] = sorted_rows(finish_live_tables(spark, out))
    assert (
        stream == "bonuses_played"
        and moved_count > 0
        and sorted_rows(finish_live_tables(spark, out)) == [(stream, 0)]
    )
    assert (
        get_played_counts(live_remaining_bonuses(spark, out, static_dir)) == [(2,)] * 20
    )
    assert (
        get_played_counts(track_remaining_bonuses(spark, source_dir, out, static_dir))
        == [(2,)] * 20
    )
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


@pytest.mark.parametrize(
    "table, problem", [("live_standings", "No batch"), ("games", "No stream keeps")]
)
def test_wrong_folder_or_table_name_raises_instead_of_returning_empty_table(
    spark, tmp_path, table, problem
):
    with pytest.raises(InputError, match=problem):
        read_live_table(spark, str(tmp_path), table)
    assert not list(tmp_path.iterdir())
