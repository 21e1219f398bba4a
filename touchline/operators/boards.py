"""Transformations for scoreboards, scorers and cards previously extracted from pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    KNOWN_BONUSES,
    SIDE_PREFIXES,
    bonus_count_column,
    bonus_count_columns,
)
from touchline.functions import text
from touchline.functions.ids import replace_spaces
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import latest

GOAL_KINDS = ["real_goals", "awarded_goals", "own_goals"]
BOARD_ORDER = ["captured_at", "board_id"]


def get_latest_boards(scoreboards: DataFrame, *columns: str) -> DataFrame:
    """Return the latest scoreboard for each match, with its link, id, capture time and the given columns."""
    return latest(
        scoreboards.select("game_link", *BOARD_ORDER, *columns),
        ["game_link"],
        BOARD_ORDER,
    )


def with_score(scoreboards: DataFrame) -> DataFrame:
    """Parse ``score_text`` into ``h_score`` and ``v_score``, dropping boards whose score cannot be parsed."""
    return scoreboards.withColumns(text.score("score_text")).filter(
        F.isnotnull("h_score")
    )


def with_managers(scoreboards: DataFrame) -> DataFrame:
    """Add ``h_manager`` and ``v_manager``, the normalized names that identify managers across leagues."""
    return scoreboards.withColumns(
        {f"{p}_manager": replace_spaces(f"{p}_player") for p in SIDE_PREFIXES.values()}
    )


def filter_by_side(df: DataFrame, *sides: str) -> DataFrame:
    """Keep the scorers or cards of the given sides (default: both). Any other ``team`` value is dropped."""
    return df.filter(F.col("team").isin(*(sides or SIDE_PREFIXES)))


def filter_named_scorers(scorers: DataFrame) -> DataFrame:
    """Keep scorers whose name is neither null nor empty."""
    return scorers.filter(F.col("name") != "")


def fill_missing_goals(scorers: DataFrame) -> DataFrame:
    """Ensure all three goal count columns exist, filling missing columns and nulls with 0."""
    zero = F.lit(0).cast("bigint")
    return scorers.withColumns(
        {
            kind: F.coalesce(kind, zero) if kind in scorers.columns else zero
            for kind in GOAL_KINDS
        }
    )


def with_canonical_bonus(cards: DataFrame) -> DataFrame:
    """Add each card's canonical label as ``bonus``, and a ``known`` flag for recognized bonuses."""
    labelled = cards.withColumn("bonus", text.normalize_bonus_label("label"))
    return labelled.withColumn("known", text.is_known_bonus(F.col("bonus")))


def _add_board_totals(
    boards: DataFrame, details: DataFrame, totals: dict[str, str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``details`` per board and left join onto deduplicated boards, filling missing ``totals`` with 0."""
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in totals.items()]
    per_board = details.groupBy("board_id").agg(*aggregates, *extra_aggs)
    return boards.join(per_board, "board_id", "left").fillna(0, list(totals))


def with_goal_totals(boards: DataFrame, scorers: DataFrame) -> DataFrame:
    """Add each side's ``scorer_rows`` and three goal totals, prefixed ``h_`` and ``v_``, to deduplicated boards."""
    totals = {}
    for side, prefix in SIDE_PREFIXES.items():
        totals[f"{prefix}_scorer_rows"] = f"count_if(team = '{side}')"
        totals |= {
            f"{prefix}_{kind}": f"sum(if(team = '{side}', {kind}, 0))"
            for kind in GOAL_KINDS
        }
    distinct_scorers = (
        fill_missing_goals(filter_by_side(scorers))
        .select("board_id", "pos", "team", *GOAL_KINDS)
        .distinct()
    )
    return _add_board_totals(boards, distinct_scorers, totals)


def with_card_counts(boards: DataFrame, cards: DataFrame) -> DataFrame:
    """Add a count column per side and known bonus, plus ``unknown_cards`` and the first ``unknown_label``."""
    totals = {
        bonus_count_column(
            prefix, bonus
        ): f"count_if(bonus = '{bonus}' AND team = '{side}')"
        for side, prefix in SIDE_PREFIXES.items()
        for bonus in KNOWN_BONUSES
    }
    totals["unknown_cards"] = "count_if(NOT known)"
    first_unknown = F.expr(
        "min_by(bonus, (team, pos)) FILTER (WHERE NOT known) AS unknown_label"
    )
    return _add_board_totals(
        boards,
        with_canonical_bonus(filter_by_side(cards)).drop("label").distinct(),
        totals,
        first_unknown,
    )


def side_goal_totals(scoreboards: DataFrame, scorers: DataFrame) -> DataFrame:
    """Return goal totals per board and side. ``total_goals`` excludes own goals."""
    totals = unpivot_sides(
        with_goal_totals(scoreboards.select("board_id").distinct(), scorers)
    )
    return totals.selectExpr(
        "board_id",
        "side AS team",
        "scorer_rows",
        *GOAL_KINDS,
        "real_goals + awarded_goals AS total_goals",
    )


def match_bonus_counts(scoreboards: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the counts of all known bonuses and of unknown cards for each board."""
    counts = with_card_counts(scoreboards.select("board_id").distinct(), cards)
    return counts.select(
        "board_id", *bonus_count_columns(KNOWN_BONUSES), "unknown_cards"
    )


def summarize_card_labels(cards: DataFrame) -> DataFrame:
    """Count cards, boards and spellings per canonical label. Null labels are treated as empty strings."""
    distinct_cards = (
        cards.select("board_id", "pos", "label").distinct().fillna("", ["label"])
    )
    spellings = (
        with_canonical_bonus(distinct_cards.groupBy("label").count())
        .groupBy("bonus", "known")
        .agg(
            F.sum("count").alias("cards"),
            F.count("*").alias("spellings"),
            F.min_by("label", F.struct(-F.col("count"), "label")).alias("top_spelling"),
        )
    )
    board_counts = (
        with_canonical_bonus(distinct_cards)
        .groupBy("bonus")
        .agg(F.count_distinct("board_id").alias("boards"))
    )
    return spellings.join(board_counts, "bonus").select(
        "bonus", "known", "cards", "boards", "spellings", "top_spelling"
    )
