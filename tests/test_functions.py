"""Tests for the ID, text-parsing and date column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions import calendar, ids, text


def check(spark, expression: Column, cases: dict) -> None:
    """Assert that the expression maps each input in column ``given`` to its expected value, for league L, season 2, division 3."""
    input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("given"))
    df = input_df.selectExpr(
        "given", "'L' AS league_id", "2L AS season_nb", "3L AS division"
    )
    assert dict(df.select("given", expression).collect()) == cases


def test_team_id_replaces_only_ascii_spaces(spark):
    cases = {
        "Les  Bleus": "L_2_Les__Bleus",
        "L'Équipe B": "L_2_L'Équipe B",
        "": "L_2_",
        None: None,
    }
    check(spark, ids.team_id("given"), cases)


def test_match_id_takes_four_code_points_and_strips_them(spark):
    cases = {
        "FC Nantes": "L_2_3_FC_N_Away",
        "🦊🦊🦊🦊🦊": "L_2_3_🦊🦊🦊🦊_Away",
        "étoile": "L_2_3_éto_Away",
        "\nAb c": "L_2_3_Ab_Away",
        " Ab": "L_2_3__Ab_Away",
        None: None,
    }
    check(spark, ids.match_id("given", F.lit("Away team")), cases)


def test_extract_club_id_strips_only_matching_league_and_season_prefix(spark):
    check(
        spark,
        ids.extract_club_id("given"),
        {"L_2_Ab": "Ab", "L_2_L_2_Ab": "L_2_Ab", "L_20_Ab": "L_20_Ab", "L_2_": ""},
    )


def test_score_requires_numeric_first_and_third_tokens(spark):
    invalid_inputs = [
        "2-1",
        " 2 - 1",
        "2 - 1\n",
        "2 - 1*",
        "+2 - 1",
        "٢ - ١",
        "1234567890 - 1",
        "2 -",
        "",
        None,
    ]
    valid_cases = {
        "12 - 3": [12, 3],
        "02 : 1 (fin)": [2, 1],
        "2  1": [2, 1],
        "2 \n 1": [2, 1],
    }
    check(
        spark,
        F.array(*text.score("given").values()),
        valid_cases | dict.fromkeys(invalid_inputs, [None, None]),
    )


def test_parse_heading_week_reads_number_after_first_dot(spark):
    valid_cases = {"Résultat J.5 /14": 5, "J. 07": 7, "J.3.4": 3, "a/b J.2/6": 2}
    invalid_inputs = ["Résultat J5", "J..3", "J.3 4/6", "J.-1", "Rés. J.3", "", None]
    check(
        spark,
        text.parse_heading_week("given"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_normalize_bonus_label_preserves_accents_and_non_ascii_whitespace(spark):
    cases = {
        "LA VALISE À NANARD": "valise",
        "Le Chapron  Rouge !": "lechapron!",
        "5 DÉFENSEURS": "5défenseurs",
        "4 défenseurs": "4 défenseurs",
        "Suárez": "suárez",
        None: None,
    }
    check(spark, text.normalize_bonus_label("given"), cases)


def test_parse_goal_minutes_adds_stoppage_time_and_skips_invalid_entries(spark):
    cases = {"12', 90'+3": [12, 93], "4 5', x, 1+2+3, +7, 8+, 2": [45, 2], "": []}
    check(spark, text.parse_goal_minutes("given"), cases)


def test_utc_day_handles_timestamps_before_and_after_epoch(spark):
    cases = {
        "2025-03-01 23:59:59.999999Z": "2025-03-01",
        "1969-12-31 23:59:59Z": "1969-12-31",
    }
    check(spark, calendar.utc_day("timestamp(given)").cast("string"), cases)
