"""Tests for file-based ingestion through the CLI. All settings, including the password, are dummy values."""

import json

import pytest

from tests.builders import (
    ALLOWANCES,
    CONTEXT,
    capture,
    league_request,
    match_page_html,
    results_page,
    read_arrow_table,
    write_tables,
)
from tests.compare import assert_matches_sql_definition, sorted_rows
from touchline.cli import main
from touchline.errors import InputError
from touchline.functions import markup
from touchline.plans import files
from touchline.sources.schemas import SCHEMAS

SETTINGS = {
    "login": {"password": "not-a-real-one"},
    "league": CONTEXT | {"nb_players": 6, "matchweeks": [2]},
    "team": {"name": "Les Bleus"},
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("touchline.cli.build_session", lambda: spark)


@pytest.fixture
def saved(tmp_path):
    """Create a new user's input folder: rules, settings, saved pages and a manifest, but no tables."""
    file_contents = {
        "rules.json": json.dumps(ALLOWANCES),
        "settings.json": json.dumps(SETTINGS, indent=2),
        "week 1.html": match_page_html("Les Bleus", "Away", home_cards=["Miroir"]),
        "week 2.html": match_page_html(
            "Other", "Les Bleus", visitor_cards=["Uber Eats"]
        ),
        "login.html": "<form></form>",
        "empty.html": "",
    }
    file_names = [
        "week 1.html",
        "week 2.html",
        "login.html",
        "empty.html",
        "absent.html",
    ]
    manifest_lines = [
        json.dumps(CONTEXT | {"file_name": name, "game_season_nb": week})
        for week, name in enumerate(file_names, 1)
    ]
    for name, text in (
        file_contents | {"manifest.json": "\n".join(manifest_lines)}
    ).items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    return tmp_path


def test_computes_team_remaining_bonuses_from_rules_file_and_single_page(saved, capsys):
    out = f"{saved}/out"
    main(["load_rules_file", f"{saved}/rules.json", out])
    main(
        [
            "ingest_page_file",
            f"{saved}/week 1.html",
            "L",
            "1",
            "1",
            "1",
            "--out-dir",
            out,
        ]
    )
    for name, expected_error in (
        ("login", "no_panel"),
        ("empty", "Empty page"),
        ("absent", "does not exist"),
    ):
        with pytest.raises(SystemExit, match=expected_error):
            main(
                [
                    "ingest_page_file",
                    f"{saved}/{name}.html",
                    "L",
                    "1",
                    "1",
                    "2",
                    "--out-dir",
                    out,
                ]
            )
    with pytest.raises(SystemExit, match="loaded already"):
        main(["load_rules_file", f"{saved}/rules.json", out])
    main(["team_remaining_bonuses", out, "L", "1", "Les Bleus", "6"])
    assert "|L_1_Les_Bleus|miroir|1|1|0|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("job", ["answer_from_files", "answer_team_from_files"])
def test_end_to_end_run_requires_no_input_tables(saved, job):
    request_args = (
        [f"{saved}/settings.json"]
        if job == "answer_from_files"
        else ["L", "1", "Les Bleus", "6"]
    )
    out = saved / "out"
    main(
        [
            job,
            str(saved),
            f"{saved}/rules.json",
            *request_args,
            "--out-dir",
            str(out),
            "--save",
            f"{out}/answer.parquet",
        ]
    )
    played_bonuses = [
        row
        for row in sorted_rows(
            read_arrow_table(out, "answer"), "bonus", "played", "remaining"
        )
        if row[1]
    ]
    assert played_bonuses == [("miroir", 1, 0), ("ubereats", 1, 1)]
    assert sorted_rows(read_arrow_table(out, "missing_pages"), "file_name") == [
        ("absent.html",),
        ("empty.html",),
    ]
    assert sorted_rows(
        read_arrow_table(out, "rejected_pages"), "game_link", "fault"
    ) == [("login.html", "no_panel")]


def test_ingests_league_from_arguments_or_settings_file(saved):
    data = write_tables(
        saved / "data",
        result_pages=[
            results_page(week, f"J.{week}", [f"link/{week}"]) for week in (1, 2, 3)
        ],
        match_pages=[capture(week, match_page_html()) for week in (1, 2, 3)],
    )
    main(
        [
            "ingest_one_league",
            data,
            "L",
            "1",
            "1",
            "6",
            "--matchweeks",
            "1",
            "1",
            "--out-dir",
            data,
        ]
    )
    main(["ingest_league_settings", data, f"{saved}/settings.json", "--out-dir", data])
    assert sorted_rows(read_arrow_table(data, "games"), "game_season_nb") == [
        (1,),
        (1,),
        (2,),
    ]


def write_results_pages(folder, links_by_week: dict[int, list | None]) -> None:
    entries = [
        CONTEXT | {"file_name": f"results {week}.html", "game_links": links}
        for week, links in links_by_week.items()
    ]
    (folder / "results.json").write_text("\n".join(map(json.dumps, entries)))
    for week in filter(links_by_week.get, links_by_week):
        (folder / f"results {week}.html").write_text(
            results_page(week, f"Résultat J.{week} /10", [])["html"], "utf-8"
        )


def test_ingests_league_from_saved_files_only(saved):
    write_results_pages(
        saved,
        {
            1: ["week 1.html", None, "login.html"],
            2: ["absent.html", "week 2.html", "dead"],
            3: None,
        },
    )
    out = saved / "out"
    request_args = ["L", "1", "1", "6", "--matchweeks", "1", "2", "2", "3"]
    main(
        [
            "ingest_saved_league",
            str(saved),
            *request_args,
            "--out-dir",
            str(out),
            "--save",
            f"{out}/weeks.parquet",
        ]
    )
    assert sorted_rows(read_arrow_table(out, "weeks")) == [
        (1, 3, 0, 1, 0, 1, 1, 0, 1),
        (2, 6, 0, 0, 2, 2, 2, 0, 2),
        (3, 3, 3, *[0] * 6),
    ]
    assert (
        sorted_rows(read_arrow_table(out, "games"), "game_season_nb")
        == [(1,), (2,), (2,)]
        and read_arrow_table(out, "bonus").num_rows == 3
    )
    assert sorted_rows(read_arrow_table(out, "rejected_pages"), "game_link") == [
        ("absent.html",),
        ("login.html",),
    ]
    missing_files = sorted_rows(
        read_arrow_table(out, "absent_files"), "source", "file_name"
    )
    assert missing_files == [
        ("match_pages", "absent.html"),
        ("result_pages", "results 3.html"),
    ]


def test_import_result_pages_preserves_link_order(spark, saved):
    write_results_pages(saved, {1: ["b", None, "a"], 2: None})
    result_pages_df = files.import_result_pages(spark, str(saved))
    assert result_pages_df.schema == SCHEMAS["result_pages"]
    assert sorted_rows(result_pages_df.selectExpr("html IS NULL", "game_links")) == [
        (False, ("b", None, "a")),
        (True, None),
    ]


def test_unreadable_folder_raises_before_any_write(spark, saved):
    def assert_raises_input_error(folder: str, expected_error: str) -> None:
        with pytest.raises(InputError, match=expected_error):
            files.ingest_saved_league(
                spark, folder, "L", 1, 1, 6, out_dir=f"{saved}/out"
            )

    assert_raises_input_error("ftp://made-up.test/pages", "Unsupported address")
    assert_raises_input_error(f"{saved}/nowhere", "does not exist")
    (saved / "results.json").write_text(
        json.dumps(CONTEXT | {"file_name": "x", "game_links": "no list"})
    )
    assert_raises_input_error(str(saved), "unreadable")
    assert not (saved / "out").exists()


def test_settings_import_reports_invalid_files_and_drops_extra_keys(spark, tmp_path):
    file_contents = {
        "settings/good.json": json.dumps([SETTINGS | {"request_id": 7}]),
        "settings/cut.json": json.dumps(SETTINGS) + json.dumps(SETTINGS)[:-3],
        "settings/typed.json": json.dumps(
            SETTINGS | {"league": CONTEXT | {"nb_players": "six"}}
        ),
        "settings/bare.json": "{}",
        "rules/cut.json": '{"4_players"',
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    settings_df = files.import_settings_files(
        spark, f"{tmp_path}/settings", f"{tmp_path}/rules", f"{tmp_path}/out"
    )
    assert sorted_rows(settings_df) == [
        ("league", "7", "L", 1, 1, 6, (2,), None, None),
        ("rules", "cut", *[None] * 6, '{"4_players"'),
        ("team", "7", "L", 1, None, 6, None, "Les Bleus", None),
    ]
    errors = [
        (file.rpartition("/")[2], reason)
        for file, reason in sorted_rows(
            read_arrow_table(tmp_path / "out", "invalid_settings")
        )
    ]
    truncation_errors = [("cut.json", "not_json")] * 2
    assert sorted(errors) == [
        ("bare.json", "no_league"),
        *truncation_errors,
        ("typed.json", "wrong_type"),
    ]
    with pytest.raises(InputError, match="does not exist"):
        files.import_settings_files(spark, f"{tmp_path}/absent", f"{tmp_path}/rules")


def test_special_characters_and_empty_strings_round_trip_through_files(spark, tmp_path):
    rules = [
        {"rule_set": name, "rules_json": text}
        for name, text in (("", ""), ("_a/b é%", "{\r\n}"), (".x", " "))
    ]
    requests = [league_request(1, None, [None, 2, 2], league_id=' "\n\\ ')]
    folder = write_tables(
        tmp_path, bonus_rules=rules, league_requests=requests, team_requests=[]
    )
    assert_matches_sql_definition(
        files.load_settings_files(spark, folder), "load_settings_files", folder
    )


def test_page_files_are_parsed_in_size_limited_arrow_batches(
    spark, tmp_path, monkeypatch
):
    padding = f"<!--{'x' * 400_000}-->"
    original_split = markup._split

    def split_with_size_limit(pages):
        if pages.nbytes > 2_000_000:
            raise MemoryError(f"{pages.nbytes} bytes of pages at once")
        return original_split(pages)

    links = [
        f"link/{number}" for number in range(8 * spark.sparkContext.defaultParallelism)
    ]
    folder = write_tables(
        tmp_path,
        match_pages=[
            capture(number, match_page_html(f"T{number}") + padding)
            for number in range(len(links))
        ],
        result_pages=[results_page(1, "J.1", links)],
        league_requests=[league_request(1, 2 * len(links), [1])],
    )
    monkeypatch.setattr(markup, "_split", split_with_size_limit)
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert sorted_rows(files.ingest_leagues_from_files(spark, folder), "ingested") == [
        (len(links),)
    ]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
