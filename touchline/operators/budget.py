"""Played and remaining bonuses per team, computed from the stored history without deduplication.

``games`` and ``bonus`` join many-to-many on match id, so a match stored twice in both tables counts four
times. This fan-out is never materialized: pre-aggregating ``bonus`` by match id gives the same totals from
one joined row per ``games`` row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    BUDGETED_BONUSES,
    BUDGETED_COUNT_COLUMNS,
    ACTIVE_RULE_SET,
    SIDE_PREFIXES,
    WEEK_COLUMN,
)
from touchline.functions import ids
from touchline.functions.calendar import is_valid_league_size
from touchline.functions.columns import any_column_matches, first_name_where, sums
from touchline.operators.allowances import with_allowances
from touchline.operators.sides import OWN_COUNTERS, unpivot_bonuses, unpivot_sides
from touchline.operators.skew import replicate_rows, skew_join


def filter_named_requests(team_requests: DataFrame) -> DataFrame:
    """Keep requests with a non-null team name and add ``team_id``."""
    return team_requests.filter(F.isnotnull("team_name")).withColumn(
        "team_id", ids.team_id("team_name")
    )


def filter_valid_requests(team_requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``team_id`` and ``nb_players`` for requests with a team name and a valid league size."""
    return (
        filter_named_requests(team_requests)
        .filter(is_valid_league_size())
        .select("request_id", "team_id", "nb_players")
    )


def invalid_requests(team_requests: DataFrame) -> DataFrame:
    """Return invalid requests, with the reason in ``problem``."""
    problem = first_name_where(
        {"invalid_size": ~is_valid_league_size(), "no_team_name": F.isnull("team_name")}
    )
    return team_requests.withColumn("problem", problem).filter(F.isnotnull("problem"))


def _filter_budgeted_bonus_rows(bonus: DataFrame) -> DataFrame:
    return bonus.filter(any_column_matches(BUDGETED_COUNT_COLUMNS, "!= 0"))


def _attribute_to_teams(
    games: DataFrame, per_match: DataFrame, bucketed: bool
) -> DataFrame:
    """Join per-match metrics to each ``games`` row and unpivot to one row per side."""
    teams = games.select("match_id", "h_teamid", "v_teamid")
    return unpivot_sides(
        teams.join(per_match, "match_id")
        if bucketed
        else skew_join(teams, per_match, ["match_id"])
    )


def bonuses_played(
    games: DataFrame, bonus: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Count bonuses played per ``team_id``, one column per budgeted bonus. Teams that played none may be absent.

    Tables ``bucketed`` by match id are joined without a shuffle; otherwise a skew join is used to split hot keys.
    """
    per_match = (
        _filter_budgeted_bonus_rows(bonus)
        .groupBy("match_id")
        .agg(*sums(BUDGETED_COUNT_COLUMNS))
    )
    per_side = _attribute_to_teams(games, per_match, bucketed)
    return (
        per_side.filter(any_column_matches(BUDGETED_BONUSES, "!= 0"))
        .groupBy("team_id")
        .agg(*sums(BUDGETED_BONUSES))
    )


def build_bonus_accounts(
    requests: DataFrame,
    played: DataFrame,
    bonus_rules: DataFrame,
    rule_set: str = ACTIVE_RULE_SET,
) -> DataFrame:
    """Join valid requests to their allowances and their team's played counts, which are 0 for an unknown team."""
    return with_allowances(
        skew_join(requests, played, ["team_id"], "left").fillna(0),
        bonus_rules,
        rule_set,
    )


def compute_remaining_bonuses(
    requests: DataFrame,
    played: DataFrame,
    bonus_rules: DataFrame,
    rule_set: str = ACTIVE_RULE_SET,
) -> DataFrame:
    """Return the allowance, played count and remaining count per valid request and budgeted bonus."""
    return unpivot_bonuses(
        build_bonus_accounts(requests, played, bonus_rules, rule_set),
        ["request_id", "team_id"],
        allowance="allowed_{bonus}",
        played="{bonus}",
        remaining="allowed_{bonus} - {bonus}",
    )


def compare_remaining_bonuses(
    requests: DataFrame,
    before: DataFrame,
    after: DataFrame,
    bonus_rules: DataFrame,
    rule_set: str,
) -> DataFrame:
    """Like :func:`compute_remaining_bonuses`, but compare two snapshots of the played counts."""
    before = before.withColumnsRenamed(
        {bonus: f"{bonus}_before" for bonus in BUDGETED_BONUSES}
    )
    return unpivot_bonuses(
        build_bonus_accounts(
            requests, after.join(before, "team_id", "full"), bonus_rules, rule_set
        ),
        ["request_id", "team_id"],
        allowance="allowed_{bonus}",
        remaining_before="allowed_{bonus} - {bonus}_before",
        remaining_after="allowed_{bonus} - {bonus}",
    )


def sum_bonuses_by_side(
    games: DataFrame, bonus: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Sum each team's joined rows and budgeted bonuses by side: ``home``, ``visitor`` and ``both``."""
    metric_columns = ["joined_rows", *BUDGETED_BONUSES]
    per_match = bonus.groupBy("match_id").agg(
        F.count("*").alias("joined_rows"), *sums(BUDGETED_COUNT_COLUMNS)
    )
    side_conditions = {side: f"side = '{side}'" for side in SIDE_PREFIXES} | {
        "both": "true"
    }
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            *[
                F.expr(f"sum(if({condition}, {name}, 0)) AS {name}")
                for name in metric_columns
            ],
        )
        for side, condition in side_conditions.items()
    ]
    totals = (
        _attribute_to_teams(games, per_match, bucketed)
        .groupBy("team_id")
        .agg(F.array(*side_structs).alias("lines"))
    )
    return totals.select("team_id", F.inline("lines"))


def find_duplicate_overcounts(games: DataFrame, bonus: DataFrame) -> DataFrame:
    """Return the teams and bonuses whose played count would change if exact duplicate rows were dropped."""
    stored_sums = [
        F.expr(f"sum({name} * count) AS {name}_stored")
        for name in BUDGETED_COUNT_COLUMNS
    ]
    distinct_bonus = _filter_budgeted_bonus_rows(bonus).groupBy(*bonus.columns).count()
    per_match = distinct_bonus.groupBy("match_id").agg(
        *sums(BUDGETED_COUNT_COLUMNS), *stored_sums
    )

    distinct_games = (
        games.groupBy(*games.columns)
        .count()
        .select("match_id", "h_teamid", "v_teamid", "count")
    )
    stored_sums = [
        F.expr(f"sum({name}_stored * count) AS {name}_stored")
        for name in BUDGETED_BONUSES
    ]
    sides = unpivot_sides(skew_join(distinct_games, per_match, ["match_id"]))
    per_team = sides.groupBy("team_id").agg(*sums(BUDGETED_BONUSES), *stored_sums)
    return (
        unpivot_bonuses(
            per_team,
            ["team_id"],
            played_stored="{bonus}_stored",
            played_distinct="{bonus}",
        )
        .withColumn("excess", F.col("played_stored") - F.col("played_distinct"))
        .filter("excess != 0")
    )


def get_requested_sides(team_requests: DataFrame, games: DataFrame) -> DataFrame:
    """Unpivot ``games`` to one row per side, keeping only the requested teams."""
    teams = filter_named_requests(team_requests).select("team_id").distinct()
    return skew_join(unpivot_sides(games), teams, ["team_id"], "semi").select(
        "team_id",
        "match_id",
        "division",
        WEEK_COLUMN,
        "side",
        "opponent_id",
        "goals_for",
        "goals_against",
    )


def build_match_log(
    team_requests: DataFrame, games: DataFrame, bonus: DataFrame
) -> DataFrame:
    """Return the requested teams' sides with their own bonus counts, once per ``bonus`` row of the match id.

    Duplicates are collapsed to counts before the join, then replicated across tasks by the product of those counts.
    """
    sides = get_requested_sides(team_requests, games)
    side_counts = sides.groupBy(*sides.columns).agg(F.count("*").alias("games_rows"))
    cards = unpivot_sides(
        bonus.groupBy(*bonus.columns).agg(F.count("*").alias("bonus_rows"))
    )
    joined = skew_join(side_counts, cards, ["match_id", "side"]).withColumn(
        "pairs", F.expr("games_rows * bonus_rows")
    )
    return replicate_rows(joined, "pairs", "copy").select(*sides.columns, *OWN_COUNTERS)
