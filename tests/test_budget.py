"""Tests for allowance parsing and remaining bonus calculations."""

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
from tests.compare import sorted_rows
from touchline.domain import BUDGETED_BONUSES
from touchline.errors import RejectedInputError
from touchline.operators.allowances import parse_allowances
from touchline.plans.budget import (
    allowance_scan,
    remaining_bonuses,
    team_remaining_bonuses,
)
from touchline.plans.ingestion import ingest_matches


def get_remaining_bonuses(result_df, request_id: int) -> list[int]:
    counts = dict(
        sorted_rows(
            result_df.filter(f"request_id = {request_id}"), "bonus", "remaining"
        )
    )
    return [counts[bonus] for bonus in BUDGETED_BONUSES]


def test_remaining_bonuses_end_to_end(spark, tmp_path):
    html_pages = [
        match_page_html(
            "Les Bleus",
            "FC Nantes",
            (3, 1),
            ["Uber Eats", "Capitaine", "4 défenseurs"],
            ["La Valise à Nanard"],
        ),
        match_page_html(
            "AS Étoile", "Les Bleus", (0, 0), [], ["Uber Eats", "Chapron Rouge"]
        ),
        match_page_html("FC Nantes", "AS Étoile", (2, 0), ["Miroir"], score="1 - 0"),
    ]
    teams = ["Les Bleus", "FC_Nantes", "AS Étoile", "Never Played"]
    data_dir = write_tables(
        tmp_path,
        match_pages=[
            capture(week, html, week) for week, html in enumerate(html_pages, 1)
        ],
        team_requests=[
            team_request(request_id, name) for request_id, name in enumerate(teams)
        ],
        bonus_rules=RULES,
    )
    ingest_matches(spark, data_dir, out_dir=data_dir)
    assert sorted_rows(
        read_arrow_table(data_dir, "games"),
        "game_season_nb",
        "match_id",
        "h_total_goals",
        "v_total_goals",
    ) == [
        (1, "L_1_1_Les__FC_N", 3, 1),
        (2, "L_1_1_AS_É_Les_", 0, 0),
        (3, "L_1_1_FC_N_AS_É", 2, 0),
    ]
    result_df = remaining_bonuses(spark, data_dir)
    assert [
        get_remaining_bonuses(result_df, request_id) for request_id in range(4)
    ] == [
        [1, 0, 1, 1, 1, -1, 0, 1],
        [0, 2, 1, 1, 0, 0, 0, 1],
        [1, 2, 1, 1, 1, 0, 0, 1],
        [1, 2, 1, 1, 1, 0, 0, 1],
    ]


@pytest.fixture
def folder(tmp_path) -> str:
    duplicate_matches = [match("L'Équipe_B", "Away", h_miroir=1)] * 2
    requests = [
        team_request(1, "L'Équipe B", 4),
        team_request(2, "Away", 5),
        team_request(3, None),
    ]
    return write_tables(
        tmp_path / "data",
        games=[*duplicate_matches, match("Orphan", "L'Équipe_B")],
        bonus=[*duplicate_matches, match("Unplayed", "L'Équipe_B", v_valise=1)],
        team_requests=requests,
        bonus_rules=RULES,
    )


def test_duplicates_fan_out_in_join_and_unmatched_rows_are_ignored(spark, folder):
    assert get_remaining_bonuses(remaining_bonuses(spark, folder), 1) == [
        1,
        1,
        0,
        0,
        -4,
        0,
        0,
        0,
    ]


def test_invalid_requests_are_reported_or_raise_in_strict_mode(spark, folder, tmp_path):
    remaining_bonuses(spark, folder, str(tmp_path / "out"))
    invalid_rows = sorted_rows(
        read_arrow_table(tmp_path / "out", "invalid_requests"), "request_id", "problem"
    )
    assert invalid_rows == [(2, "invalid_size"), (3, "no_team_name")]
    with pytest.raises(RejectedInputError, match="nb_players=5"):
        remaining_bonuses(spark, folder, strict=True)


def test_single_team_result_matches_batch_result(spark, folder):
    single_team_df = team_remaining_bonuses(spark, folder, "L", 1, "L'Équipe B", 4)
    assert sorted_rows(single_team_df) == sorted_rows(
        remaining_bonuses(spark, folder).drop("request_id")
    )
    with pytest.raises(RejectedInputError):
        team_remaining_bonuses(spark, folder, "L", 1, "Away", 5)


def test_parse_allowances_accepts_only_json_integers_under_valid_size_keys(spark):
    json_by_rule_set = {
        "values": '{"4_players": {"a": 0, "b": "1", "c": 1.0, "d": 1e2, "e": true, "f": [1], "g": -3, "h": null}}',
        "width": '{"4_players": {"fits": 9223372036854775807, "too wide": 9223372036854775808}}',
        "sizes": '{"04_players": {"a": 1}, "1234567890_players": {"a": 1},'
        ' "4_players ": {"a": 1}, "7_players": {"a": 1}}',
        "repeats": '{"4_players": {"a": 1}, "4_players": {"b": 1, "b": 2, "c": 3, "c": null}, "6_players": {"a": 1},'
        ' "6_players": 5}',
        "quoting": '{"4\\u005fplayers": {"d\\u00e9\\"j\\\\": 1, "": 2}, "6_players": "{\\"a\\": 1}"}',
        "layout": '\n\t{ "4_players" :\r\n{ "a" : 1 } }\n',
        "array": '[{"4_players": {"a": 1}}]',
        "nested array": '{"4_players": [{"a": 1}]}',
        "trailing": '{"4_players": {"a": 1}} x',
        "extra brace": '{"4_players": {"a": 1}}}',
        "forged end": '{"4_players": {"a": 1}},"end":0}',
        "single quotes": "{'4_players': {'a': 1}}",
        "cut off": '{"4_players": {"a": 1}',
        "empty": "",
    }
    rules_df = create_df(
        spark,
        "bonus_rules",
        [
            {"rule_set": name, "rules_json": text}
            for name, text in json_by_rule_set.items()
        ],
    )
    assert sorted_rows(parse_allowances(rules_df)) == [
        ("layout", 4, "a", 1),
        ("quoting", 4, "", 2),
        ("quoting", 4, 'dé"j\\', 1),
        ("repeats", 4, "b", 2),
        ("sizes", 7, "a", 1),
        ("values", 4, "a", 0),
        ("values", 4, "g", -3),
        ("width", 4, "fits", 2**63 - 1),
    ]


def test_skipped_rules_are_reported(spark, tmp_path):
    json_by_rule_set = {
        "draft": '{"4_players"',
        "festive": '{"final": {"a": 1}, "4_players": {"a": 1, "b": null}}',
    }
    rules = [
        {"rule_set": name, "rules_json": text}
        for name, text in json_by_rule_set.items()
    ]
    data_dir = write_tables(tmp_path, bonus_rules=rules)
    assert sorted_rows(allowance_scan(spark, data_dir, data_dir)) == [
        ("festive", 4, "a", 1)
    ]
    assert sorted_rows(read_arrow_table(data_dir, "skipped_rules")) == [
        ("draft", None, None, "unreadable_file"),
        ("festive", "4_players", "b", "bad_count"),
        ("festive", "final", "a", "bad_size"),
    ]
