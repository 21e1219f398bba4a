"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tests.builders import (
    RULES,
    capture,
    match,
    match_page_html,
    read_arrow_table,
    write_tables,
)
from tests.compare import sorted_rows
from touchline.catalog import JOBS
from touchline.cli import build_parser, main
from touchline.page_classes import DEFAULT_CLASSES


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("touchline.cli.build_session", lambda: spark)


def test_help_and_docs_list_every_job():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(JOBS)
    assert set(build_parser().format_help().split()) >= JOBS.keys()


def test_ingest_accepts_directories_and_css_class_overrides(tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        match_pages=[
            capture(7, match_page_html().replace(DEFAULT_CLASSES.panel[0], "board"))
        ],
    )
    (tmp_path / "classes.json").write_text('{"panel": "board"}')
    command = ["ingest_matches", data_dir, "--out-dir", str(tmp_path), "--strict"]
    with pytest.raises(SystemExit, match="fault=no_panel"):
        main(command)
    main(
        [
            *command,
            "--classes",
            str(tmp_path / "classes.json"),
            "--save",
            str(tmp_path / "result.parquet"),
        ]
    )
    assert sorted_rows(read_arrow_table(tmp_path, "result"), "capture_id") == [(7,)]
    assert read_arrow_table(tmp_path, "games").num_rows == 1


def test_team_remaining_bonuses_prints_result(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, history=[match("Les_Bleus", "Away", h_chapron=1)], bonus_rules=RULES
    )
    main(["team_remaining_bonuses", data_dir, "L", "1", "Les Bleus", "6"])
    assert "|L_1_Les_Bleus|chapron|0|1|-1|" in capsys.readouterr().out.replace(" ", "")


def test_run_sql_queries_tables(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, history=[match("Home", "Away", h_5defenseurs=1)] * 2
    )
    main(
        [
            "run_sql",
            data_dir,
            "SELECT sum(h_5defenseurs) AS n FROM games JOIN bonus USING (match_id)",
        ]
    )
    assert "|4|" in capsys.readouterr().out.replace(" ", "")
