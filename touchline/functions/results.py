"""Column expressions for a team's match result, based on its ``goals_for`` and ``goals_against``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIN_POINTS = 3
DRAW_POINTS = 1


def is_win() -> Column:
    return F.expr("goals_for > goals_against")


def is_draw() -> Column:
    return F.expr("goals_for = goals_against")


def is_loss() -> Column:
    return F.expr("goals_for < goals_against")


def points() -> Column:
    """Return the league points the team earned in the match."""
    return F.when(is_win(), WIN_POINTS).when(is_draw(), DRAW_POINTS).otherwise(0)


def result_aggregates() -> list[Column]:
    """Return aggregate expressions for matches played, wins, draws, losses and goals."""
    return [
        F.count("*").alias("played"),
        F.count_if(is_win()).alias("wins"),
        F.count_if(is_draw()).alias("draws"),
        F.count_if(is_loss()).alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    ]
