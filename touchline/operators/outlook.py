"""Analyze a season's remaining matches and title race.

Seasons are double round-robins, so these operators count each *pairing* (division, home team and a different visiting
team) once, regardless of the weeks it was stored under.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    BUDGETED_BONUSES,
    BUDGETED_COUNT_COLUMNS,
    DIVISION_KEY,
    PAIRING_KEY,
    SEASON_KEY,
    SIDE_PREFIXES,
    TEAM_KEY,
)
from touchline.functions.columns import first_name_where, sums
from touchline.functions.results import WIN_POINTS, points
from touchline.operators.allowances import with_allowances
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import replicate_rows, skew_join, with_group_aggregates
from touchline.sources.storage import materialize

OPPONENTS_PER_CHUNK = 64


def get_season_teams(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the teams in ``results`` (one row per pairing) or ``schedule``, for divisions with at least one result.

    Any pairing of those teams without a result counts as unplayed, regardless of the requested league size. Each row
    has the team's ``points``, ``goals_for``, ``goals_against``, ``home_left`` and ``away_left``, plus its division's
    ``size`` and ``open_matches`` count.
    """
    sides = unpivot_sides(
        results.unionByName(schedule.select(*PAIRING_KEY), allowMissingColumns=True)
    )
    played_counts = [
        F.expr(f"count(goals_for) FILTER (WHERE side = '{side}') AS as_{side}")
        for side in SIDE_PREFIXES
    ]
    totals = sides.groupBy(*TEAM_KEY).agg(
        F.sum(points()).alias("points"),
        *sums(["goals_for", "goals_against"]),
        *played_counts,
    )
    teams = with_group_aggregates(
        materialize(totals.fillna(0)),
        DIVISION_KEY,
        {"size": "count(*)", "results": "sum(as_home)"},
    )
    return teams.filter("results > 0").selectExpr(
        "* EXCEPT (as_home, as_visitor, results)",
        "size - 1 - as_home AS home_left",
        "size - 1 - as_visitor AS away_left",
        "size * (size - 1) - results AS open_matches",
    )


def get_unplayed_sides(
    selected_teams: DataFrame, teams: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per selected team and unplayed match, with its pairing and an ``at_home`` flag.

    ``selected_teams`` holds rows from :func:`get_season_teams`. Every pairing is either stored or unplayed, so the cost
    scales with those teams' results plus the output rows. The join is salted to spread large divisions across tasks.
    """
    num_salts = F.ceil(F.col("size") / OPPONENTS_PER_CHUNK)
    opponents = teams.select(
        *DIVISION_KEY,
        F.pmod(F.hash("team_id"), num_salts).alias("part"),
        F.col("team_id").alias("other"),
    )
    team_pairs = replicate_rows(
        selected_teams.withColumn("parts", num_salts), "parts", "part"
    ).join(opponents, [*DIVISION_KEY, "part"])
    sides = team_pairs.filter("team_id != other").selectExpr(
        "* EXCEPT (part, other)",
        "stack(2, true, team_id, other, false, other, team_id) AS (at_home, h_teamid, v_teamid)",
    )
    return sides.join(results, PAIRING_KEY, "anti")


def title_race(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute points, maximum reachable points and title ``status`` for each team from :func:`get_season_teams`.

    Teams rank by points, goal difference and goals scored. Goal difference is unbounded while a team has matches
    left. A team is ``out`` if another is guaranteed to finish above it, ``champion`` if none can, and otherwise a
    ``contender``. Teams tied on all criteria share the title.
    """

    def build_ranking_key(final_points: str, difference_bound: str) -> str:
        difference = f"if(matches_left > 0, double('{difference_bound}'), goals_for - goals_against)"
        return (
            f"struct({final_points} AS points, {difference} AS difference, goals_for)"
        )

    teams = materialize(
        get_season_teams(results, schedule)
        .withColumn("matches_left", F.col("home_left") + F.col("away_left"))
        .withColumn("reachable", F.col("points") + WIN_POINTS * F.col("matches_left"))
        .selectExpr(
            "*",
            f"{build_ranking_key('points', '-inf')} AS worst",
            f"{build_ranking_key('reachable', 'inf')} AS best",
        )
    )
    teams = with_group_aggregates(teams, DIVISION_KEY, {"assured": "max(worst)"})
    race_aggregates = {
        "in_race": "count_if(best >= assured)",
        "is_open": "any(best >= assured AND matches_left > 0)",
    }
    status = first_name_where(
        {
            "out": F.expr("best < assured"),
            "contender": F.expr("in_race > 1 AND is_open"),
        },
        otherwise="champion",
    )
    teams = with_group_aggregates(teams, DIVISION_KEY, race_aggregates)
    return teams.select(
        *TEAM_KEY, "points", "matches_left", "reachable", status.alias("status")
    )


def find_pending_return_matches(
    games: DataFrame, bonus: DataFrame, sizes: DataFrame, bonus_rules: DataFrame
) -> DataFrame:
    """Return both sides of each pending return match in a league's latest season, with the opponent's remaining bonuses.

    A match is pending if only its reverse fixture is stored. Cards are counted once per pairing, using the maximum
    count across stored versions. Individual balances may be negative but are clamped to 0 in the total.
    ``shared_match_id`` flags opponents with a match id that also maps to other pairings, which makes their card
    counts ambiguous.
    """
    max_counts = [F.max(name).alias(name) for name in BUDGETED_COUNT_COLUMNS]
    latest_seasons = games.groupBy("league_id").agg(
        F.max("season_nb").alias("season_nb")
    )
    stored_pairings = materialize(
        games.filter("h_teamid != v_teamid").select("match_id", *PAIRING_KEY).distinct()
    )
    per_match_id = stored_pairings.groupBy("match_id").agg(
        F.expr("count(*) > 1 AS shared_match_id")
    )
    per_match_id = per_match_id.join(
        bonus.groupBy("match_id").agg(*max_counts), "match_id", "left"
    )
    is_shared = F.bool_or("shared_match_id").alias("shared_match_id")
    current_pairings = skew_join(
        skew_join(stored_pairings, latest_seasons, SEASON_KEY, "semi"),
        per_match_id,
        ["match_id"],
    )
    sides = unpivot_sides(
        materialize(
            current_pairings.groupBy(*PAIRING_KEY).agg(*max_counts, is_shared).fillna(0)
        )
    )

    head_to_head = sides.groupBy(*TEAM_KEY, "opponent_id").agg(
        F.count("*").alias("meetings"), F.min("side").alias("played_as")
    )
    pending = with_allowances(
        skew_join(head_to_head.filter("meetings = 1"), sizes, DIVISION_KEY), bonus_rules
    )
    opponent_usage = sides.groupBy(
        *DIVISION_KEY, F.col("team_id").alias("opponent_id")
    ).agg(*sums(BUDGETED_BONUSES), is_shared)
    return skew_join(
        pending, opponent_usage, [*DIVISION_KEY, "opponent_id"]
    ).selectExpr(
        *TEAM_KEY,
        "opponent_id",
        "if(played_as = 'home', 'visitor', 'home') AS side",
        "allowed_miroir - miroir AS mirrors_left",
        " + ".join(
            f"greatest(allowed_{bonus} - {bonus}, 0)" for bonus in BUDGETED_BONUSES
        )
        + " AS bonuses_left",
        "shared_match_id",
    )
