"""Tests for report jobs on small tables with hand-computed expected results."""

import pytest
from pytest import approx

from tests.builders import (
    RULES,
    capture,
    league_request,
    match,
    match_page_html,
    results_page,
    team_request,
    write_tables,
)
from tests.compare import sorted_rows
from touchline.catalog import JOBS
from touchline.errors import InputError

A, B, C, D = (f"L_1_{name}" for name in "ABCD")

# The first two weeks of a four-team league. Each team's allowance is one valise and one ubereats.
TWO_WEEKS_OF_MATCHES = [
    match("A", "B", 1, (2, 0), h_valise=1),
    match("C", "D", 1, (1, 1), v_miroir=1),
    match("B", "C", 2, (0, 1)),
    match("D", "A", 2, (3, 2), h_ubereats=1, v_valise=1),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, defaulting to TWO_WEEKS_OF_MATCHES with its first match duplicated."""

    def run_job(job_name: str, **tables):
        default_tables = {
            "history": [*TWO_WEEKS_OF_MATCHES, TWO_WEEKS_OF_MATCHES[0]],
            "league_requests": [league_request(1, 4)],
            "bonus_rules": RULES,
        }
        return JOBS[job_name](spark, write_tables(tmp_path, **default_tables | tables))

    return run_job


def test_league_standings(run):
    assert [row[3:] for row in sorted_rows(run("league_standings"))] == [
        (A, 2, 1, 0, 1, 4, 3, 3, 3, 3),
        (B, 2, 0, 0, 2, 0, 3, 0, 0, 4),
        (C, 2, 1, 1, 0, 2, 1, 4, 1, 2),
        (D, 2, 1, 1, 0, 4, 3, 4, 3, 1),
    ]


def test_standings_by_week(run):
    assert [row[3:] for row in sorted_rows(run("standings_by_week"))] == [
        (1, A, 3, 2, 2, 1, None),
        (1, B, 0, -2, 0, 4, None),
        (1, C, 1, 0, 1, 2, None),
        (1, D, 1, 0, 1, 2, None),
        (2, A, 3, 1, 4, 3, -2),
        (2, B, 0, -3, 0, 4, 0),
        (2, C, 4, 1, 2, 2, 0),
        (2, D, 4, 1, 4, 1, 1),
    ]


def test_luckiest_teams(run):
    assert [row[3:] for row in sorted_rows(run("luckiest_teams"))] == [
        (A, 2, 3, 5, -2, 4),
        (B, 2, 0, 0, 0, 2),
        (C, 2, 4, approx(7 / 3), 1.666667, 1),
        (D, 2, 4, approx(13 / 3), -0.333333, 3),
    ]


def test_team_streaks(run):
    expected = [
        (A, 1, 1, 1, "WL", 1),
        (B, 0, 0, 2, "LL", 2),
        (C, 1, 2, 0, "DW", 1),
        (D, 1, 2, 0, "DW", 1),
    ]
    assert [row[3:] for row in sorted_rows(run("team_streaks"))] == expected


def test_head_to_head(run):
    history = [
        match("A", "B", 1, (2, 0)),
        match("B", "A", 4, (1, 1)),
        match("B", "A", 1, (5, 1), season_nb=3),
    ]
    assert sorted_rows(run("head_to_head", history=history * 2)) == [
        ("L", "A", "B", 3, 1, 1, 1, 4, 6, 2, 3, 4)
    ]


def test_division_moves(run):
    first_season = [match("A", "B"), match("C", "D", division=2)]
    second_season = [
        match("A", "C", season_nb=2),
        match("B", "New", season_nb=2, division=2),
    ]
    assert sorted_rows(
        run("division_moves", history=first_season + second_season),
        "club",
        "division",
        "next_division",
        "move",
    ) == [
        ("A", 1, 1, "stayed"),
        ("B", 1, 2, "relegated"),
        ("C", 2, 1, "promoted"),
        ("D", 2, None, "gone"),
    ]


def test_opponent_bonuses_left(run):
    columns = (
        "game_season_nb",
        "opponent_id",
        "mirrors_left",
        "bonuses_left",
        "mirror_played",
    )
    assert sorted_rows(run("opponent_bonuses_left"), *columns) == [
        *[(1, team, 0, 2, team == D) for team in (A, B, C, D)],
        (2, A, 0, 1, False),
        (2, B, 0, 2, False),
        (2, C, 0, 2, False),
        (2, D, -1, 2, False),
    ]


def test_bonus_balance_by_week(run):
    balances = sorted_rows(
        run("bonus_balance_by_week"),
        "team_id",
        "game_season_nb",
        "valise",
        "ubereats",
        "miroir",
    )
    assert balances == [
        (A, 1, 0, 1, 0),
        *[(A, week, -1, 1, 0) for week in range(2, 7)],
        *[(team, week, 1, 1, 0) for team in (B, C) for week in range(1, 7)],
        (D, 1, 1, 1, -1),
        *[(D, week, 1, 0, -1) for week in range(2, 7)],
    ]


def test_overspent_bonuses(run):
    assert [row[3:] for row in sorted_rows(run("overspent_bonuses"))] == [
        (A, "valise", 1, 2, 2),
        (D, "miroir", 0, 1, 1),
    ]


def test_unspent_bonuses(run):
    full_season = [
        match("Steady", f"T{week}", week, h_valise=int(week < 3))
        for week in range(1, 7)
    ]
    unspent_df = run(
        "unspent_bonuses", history=full_season + TWO_WEEKS_OF_MATCHES
    ).filter("allowance > 0")
    assert sorted_rows(unspent_df) == [
        (4, "ubereats", 1, 1, 1, 1),
        (4, "valise", 1, 1, 0, 0),
    ]


def test_team_match_log(run):
    match_log_df = run(
        "team_match_log",
        team_requests=[team_request(1, "A"), team_request(2, "A", None)],
    )
    columns = (
        "game_season_nb",
        "side",
        "opponent_id",
        "goals_for",
        "goals_against",
        "valise",
        "ubereats",
    )
    assert sorted_rows(match_log_df, *columns) == [(1, "home", B, 2, 0, 1, 0)] * 4 + [
        (2, "visitor", D, 2, 3, 1, 0)
    ]


def test_team_side_bonus_sums(run):
    sums = sorted_rows(
        run("team_side_bonus_sums"), "team_id", "side", "joined_rows", "valise"
    )
    assert len(sums) == 12 and sums[:3] == [
        (A, "both", 5, 5),
        (A, "home", 4, 4),
        (A, "visitor", 1, 1),
    ]


def test_bonus_overcount(run):
    assert sorted_rows(
        run("bonus_overcount", history=TWO_WEEKS_OF_MATCHES[:1] * 2)
    ) == [(A, "valise", 4, 1, 3)]


def test_bonus_effect(run):
    assert sorted_rows(run("bonus_effect")) == [
        ("miroir", "visitor", 1, 0, 1, 0, 1, 1, 1, 1),
        ("ubereats", "home", 1, 1, 0, 0, 3, 2, 3, approx(4 / 3)),
        ("valise", "home", 1, 1, 0, 0, 2, 0, 3, approx(4 / 3)),
        ("valise", "visitor", 1, 0, 0, 1, 2, 3, 0, approx(4 / 3)),
    ]


def test_bonus_duels(run):
    assert sorted_rows(run("bonus_duels")) == [
        ("none", "miroir", 1, 0, 1, 0, 1, 1),
        ("none", "none", 1, 0, 0, 1, 0, 1),
        ("ubereats", "valise", 1, 1, 0, 0, 3, 2),
        ("valise", "none", 1, 1, 0, 0, 2, 0),
    ]


def test_bonus_usage_cube(run):
    cube = sorted_rows(run("bonus_usage_cube"))
    expected_cells = {
        (4, 2, "valise", 1, 1, 1),
        (4, None, "valise", 2, 1, 1),
        (None, 1, None, 2, 2, 1),
    }
    assert (
        len(cube) == 20
        and expected_cells <= set(cube)
        and cube[-1] == (None, None, None, 4, 2, 1)
    )


def test_bonus_order(run):
    history = [*TWO_WEEKS_OF_MATCHES, match("A", "C", 5, h_zahia=1)]
    expected = [
        ("miroir", "ubereats", 1, 1, 1),
        ("valise", "valise", 1, 0.5, 1),
        ("valise", "zahia", 1, 0.5, 3),
    ]
    assert sorted_rows(run("bonus_order", history=history)) == expected


def test_history_reconcile(run, tmp_path):
    write_tables(
        tmp_path, games=[match("C", "D"), match("E", "F")], bonus=[match("G", "H")]
    )
    assert sorted_rows(run("history_reconcile")) == [
        ("L_1_1_A_B", 2, 2, 1, 1, 4, "repeated"),
        ("L_1_1_C_D", 2, 1, 2, 1, 2, "conflicting"),
        ("L_1_1_E_F", 1, 0, 1, 0, 0, "no_bonus"),
        ("L_1_1_G_H", 0, 1, 0, 1, 0, "no_game"),
    ]


def test_match_id_collisions(run):
    history = [match("FC_Nantes", "A", 1)] * 2 + [
        match("FC_Nancy", "A", 4),
        match("B", "C", 1),
        match("B", "C", 2),
    ]
    teams = (A, "L_1_FC_Nancy", "L_1_FC_Nantes")
    assert sorted_rows(run("match_id_collisions", history=history)) == [
        ("L_1_1_FC_N_A", 2, 3, teams, 1, 4)
    ]


def test_team_id_collisions(run):
    history = [
        *TWO_WEEKS_OF_MATCHES * 2,
        match("A", "A", division=3),
        match("E", "A", division=7),
    ]
    assert sorted_rows(run("team_id_collisions", history=history)) == [(A, 3, 1, 7, 4)]


def test_league_size_check(run):
    league_requests = [
        league_request(1, 4),
        league_request(2, 6),
        league_request(3, 5, division=2),
    ]
    team_requests = [
        team_request(1, "A", 4),
        team_request(2, "A", None),
        team_request(3, "Unknown", 8),
    ]
    assert sorted_rows(
        run(
            "league_size_check",
            league_requests=league_requests,
            team_requests=team_requests,
        )
    ) == [
        ("league", 2, 6, 4, "mismatch"),
        ("league", 3, 5, None, "invalid"),
        ("team", 2, None, 4, "missing"),
    ]


def test_recapture_queue(run):
    attempts_by_link = {
        "mended": [None, match_page_html()],
        "broken": [match_page_html(), match_page_html(score="?")],
        "never": [""],
    }
    pages = [
        (link, html) for link, attempts in attempts_by_link.items() for html in attempts
    ]
    captures = [
        capture(capture_id, html, link=link)
        for capture_id, (link, html) in enumerate(pages)
    ]
    queue = sorted_rows(
        run("recapture_queue", match_pages=captures * 2),
        "game_link",
        "fault",
        "attempts",
        "accepted_before",
    )
    assert queue == [("broken", "bad_score", 2, True), ("never", "no_panel", 1, False)]


def test_refresh_counts_reingested_match_four_times(run):
    refreshed_df = run(
        "refresh_remaining_bonuses",
        history=TWO_WEEKS_OF_MATCHES[:1],
        result_pages=[results_page(1, "J.1", ["again", "new"])],
        match_pages=[
            capture(1, match_page_html("A", "B", home_cards=["Valise"]), link="again"),
            capture(2, match_page_html("C", "D", home_cards=["Uber Eats"]), link="new"),
        ],
        team_requests=[
            team_request(request_id, name, 4) for request_id, name in enumerate("ABC")
        ],
    )
    assert sorted_rows(
        refreshed_df.filter("allowance > 0"),
        "team_id",
        "bonus",
        "remaining_before",
        "remaining_after",
    ) == [
        (A, "ubereats", 1, 1),
        (A, "valise", 0, -3),
        (B, "ubereats", 1, 1),
        (B, "valise", 1, 1),
        (C, "ubereats", 1, 0),
        (C, "valise", 1, 1),
    ]


def test_rejects_unknown_rule_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        history=TWO_WEEKS_OF_MATCHES,
        team_requests=[team_request(1, "A")],
        bonus_rules=RULES,
    )
    with pytest.raises(InputError, match="no rule set 'standrad'"):
        JOBS["remaining_bonuses"](spark, data_dir, rule_set="standrad")
