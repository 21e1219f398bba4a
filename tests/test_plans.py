"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.builders import write_tables
from tests.compare import get_executed_plan
from tests.messy import MessyLeagueGenerator
from touchline.catalog import JOBS
from touchline.plans import boards, budget, extraction
from touchline.session import changed_settings
from touchline.sources import tables

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(spark, samples):
    with changed_settings(spark, NO_BROADCAST_CONF):
        yield lambda job, *args: get_executed_plan(
            job(spark, str(samples / "sf0.001"), *args)
        )


def test_remaining_bonuses_avoids_python_udfs_and_broadcasts_only_allowances(plan_of):
    plan = plan_of(budget.remaining_bonuses)
    assert "Python" not in plan and plan.count("BroadcastExchange") == 1
    assert "ReadSchema: struct<match_id:string,h_teamid:string,v_teamid:string>" in plan
    assert "defenseurs" not in plan


def test_team_filter_is_pushed_down_to_scan(spark, samples):
    with changed_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        plan = get_executed_plan(
            budget.team_remaining_bonuses(
                spark, str(samples / "sf0.001"), "L", 1, "A b", 6
            )
        )
    assert re.search(
        r"PushedFilters: \[[^]]*Or\(EqualTo\(h_teamid,L_1_A_b\),EqualTo\(v_teamid,L_1_A_b\)\)",
        plan,
    )


@pytest.mark.parametrize(
    "job",
    [extraction.score_audit, extraction.scoreboard_extract, extraction.selector_drift],
)
def test_pages_are_parsed_once(plan_of, job):
    assert plan_of(job).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "job",
    [
        "league_standings",
        "standings_by_week",
        "luckiest_teams",
        "team_streaks",
        "score_versions",
    ],
)
def test_reports_on_small_groups_shuffle_once(plan_of, job):
    assert plan_of(JOBS[job]).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        "ingest_leagues",
        "refresh_remaining_bonuses",
        "repair_orphan_games",
        "selector_recovery",
        "first_run_from_files",
    ],
)
def test_no_shuffle_between_page_scan_and_parsing(spark, samples, monkeypatch, job):
    plans = []
    original_write = type(spark.range(0)).write.fget

    def write_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_write(df)

    def get_path_to_scan(node) -> list[str]:
        name = node.nodeName()
        return [name] + (
            []
            if re.match("Scan|MapInArrow", name)
            else get_path_to_scan(node.children().head())
        )

    def find_parser_nodes(node) -> list:
        children = [node.children().apply(i) for i in range(node.children().size())]
        return [node] * ("read_pages(" in node.simpleString(99)) + [
            parser for child in children for parser in find_parser_nodes(child)
        ]

    monkeypatch.setattr(tables, "SMALL_SPLIT_BYTES", 0)
    monkeypatch.setattr(type(spark.range(0)), "write", property(write_spy))
    with changed_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        write_spy(JOBS[job](spark, str(samples / "sf0.001")))
    scan_paths = [
        get_path_to_scan(parser) for plan in plans for parser in find_parser_nodes(plan)
    ]
    assert scan_paths and not any(
        re.search("Exchange|Join", name) for path in scan_paths for name in path
    )


def test_matchweek_select_prunes_html_column(plan_of):
    assert "html" not in plan_of(extraction.matchweek_select)


def test_top_scorers_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of(boards.top_scorers))


@pytest.mark.parametrize(
    "job",
    [
        "ingest_leagues",
        "restart_stopped_ingest",
        "upsert_recaptured_matches",
        "load_page_folder",
        "selector_recovery",
        "backfill_plan",
        "card_combinations",
        "club_elo_ratings",
        "schedule_adjusted_strength",
        "season_forecast",
        "first_run_from_files",
        "ingest_leagues_from_files",
        "answer_during_upsert",
        "answer_from_bucketed_history",
        "load_settings_files",
        "team_streaks",
        "manager_win_rank",
        "team_lineage",
        "similar_squads",
        "approx_frequent_scorers",
        "approx_already_stored",
        "match_outcome_model",
        "bonus_style_clusters",
        "scorer_recommendations",
        "stream_ingest_matches",
        "stream_games_bonus_join",
        "stream_capture_runs",
    ],
)
def test_multi_step_jobs_handle_empty_tables(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, **dict.fromkeys(MessyLeagueGenerator(1).tables(), [])
    )
    assert JOBS[job](spark, data_dir).collect() == []
