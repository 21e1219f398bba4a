"""Rank top scorers and map scorers to their teams and managers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import SEASON_KEY
from touchline.functions import ids
from touchline.operators import boards
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import skew_join


def rank_top_scorers(
    scoreboards: DataFrame, scorers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` scorers by goals in each league season, including ties."""
    goals_per_board = (
        boards.fill_missing_goals(
            boards.filter_named_scorers(boards.filter_by_side(scorers))
        )
        .selectExpr("board_id", "pos", "name", "real_goals + awarded_goals AS goals")
        .distinct()
        .groupBy("board_id", "name")
        .agg(F.sum("goals").alias("goals"))
    )
    totals = (
        skew_join(
            goals_per_board,
            boards.get_latest_boards(scoreboards, *SEASON_KEY),
            ["board_id"],
        )
        .groupBy(*SEASON_KEY, "name")
        .agg(
            F.sum("goals").alias("goals"),
            F.count("*").alias("matches"),
            F.max("goals").alias("best_match"),
        )
        .filter("goals > 0")
    )
    # Spark also applies the rank limit before the shuffle, so only a large league's top rows are shuffled.
    position = F.rank().over(Window.partitionBy(*SEASON_KEY).orderBy(F.desc("goals")))
    return totals.withColumn("position", position).filter(F.col("position") <= top_n)


def get_team_listings(scoreboards: DataFrame, scorers: DataFrame) -> DataFrame:
    """Return the named scorers on each match's latest scoreboard, with their side's ``team_id`` and ``manager``."""
    latest_boards = boards.get_latest_boards(
        scoreboards, *SEASON_KEY, "h_team", "v_team", "h_player", "v_player"
    )
    listings = skew_join(
        boards.filter_named_scorers(boards.filter_by_side(scorers)),
        boards.with_managers(latest_boards),
        ["board_id"],
    )
    team_id = ids.team_id(F.expr("if(team = 'home', h_team, v_team)")).alias("team_id")
    manager = F.expr("if(team = 'home', h_manager, v_manager) AS manager")
    return listings.select(*SEASON_KEY, team_id, manager, "name").filter(
        F.isnotnull("team_id")
    )


def get_team_managers(scoreboards: DataFrame) -> DataFrame:
    """Return each ``team_id`` and ``manager`` on a match's latest scoreboard, including teams with no scorers."""
    latest_boards = boards.get_latest_boards(
        scoreboards, *SEASON_KEY, "h_team", "v_team", "h_player", "v_player"
    )
    sides = unpivot_sides(boards.with_managers(latest_boards)).select(
        *SEASON_KEY, ids.team_id("team_name").alias("team_id"), "manager"
    )
    return sides.filter(F.isnotnull("team_id"))
