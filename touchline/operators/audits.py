"""Data quality checks on the stored history: rule violations, orphan rows and id collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    DIVISION_KEY,
    FIXTURE_KEY,
    MAX_SEASON_WEEKS,
    STORED_COUNT_COLUMNS,
    TEAM_KEY,
    WEEK_COLUMN,
)
from touchline.functions.columns import (
    any_column_matches,
    first_name_where,
    names_where,
    sum_columns,
    sums,
)
from touchline.operators.history import all_rows_equal
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import skew_join, with_group_aggregates


def _build_validation_rules() -> dict[str, dict[str, Column]]:
    """Return the failure condition of each validation rule, keyed by history table and rule name."""
    is_orphan = F.isnull("paired")
    return {
        "games": {
            "total_mismatch": F.expr(
                "h_total_goals != h_real_goals + h_awarded_goals"
                " OR v_total_goals != v_real_goals + v_awarded_goals"
            ),
            "self_match": F.col("h_teamid") == F.col("v_teamid"),
            "week_range": ~F.col(WEEK_COLUMN).between(1, MAX_SEASON_WEEKS),
            "no_bonus": is_orphan,
        },
        "bonus": {
            "negative_counter": any_column_matches(STORED_COUNT_COLUMNS, "< 0"),
            "repeated_card": any_column_matches(STORED_COUNT_COLUMNS, "> 1"),
            "no_game": is_orphan,
        },
    }


def find_rule_failures(games: DataFrame, bonus: DataFrame) -> DataFrame:
    """Return the invalid rows of both tables, once per failed ``rule``, tagged with their ``source`` table."""

    def validate_table(source: str, df: DataFrame, other_df: DataFrame) -> DataFrame:
        other_ids = (
            other_df.select("match_id").distinct().withColumn("paired", F.lit(True))
        )
        failed_rule = F.explode(names_where(_build_validation_rules()[source])).alias(
            "rule"
        )
        flagged = skew_join(df, other_ids, ["match_id"], "left")
        return flagged.select(failed_rule, F.lit(source).alias("source"), *df.columns)

    return validate_table("games", games, bonus).unionByName(
        validate_table("bonus", bonus, games), allowMissingColumns=True
    )


def summarize_rule_failures(
    games: DataFrame, bonus: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return checked and failed row counts and the minimum failing match id per rule, including passing rules."""

    def count_checked_rows(source: str, df: DataFrame) -> DataFrame:
        rule = F.explode(F.lit(list(_build_validation_rules()[source]))).alias("rule")
        return df.agg(F.count("*").alias("checked")).select(
            rule, F.lit(source).alias("source"), "checked"
        )

    failure_counts = failures.groupBy("rule").agg(
        F.count("*").alias("failed"), F.min("match_id").alias("example")
    )
    checked_counts = count_checked_rows("games", games).union(
        count_checked_rows("bonus", bonus)
    )
    return checked_counts.join(failure_counts, "rule", "left").fillna(0, ["failed"])


def find_unreconciled_matches(games: DataFrame, bonus: DataFrame) -> DataFrame:
    """Return match ids that do not have exactly one row in each table, with the reason in ``status``."""

    def count_rows_and_versions(df: DataFrame, prefix: str) -> DataFrame:
        versions = df.groupBy(*df.columns).count().groupBy("match_id")
        return versions.agg(
            F.sum("count").alias(f"{prefix}_rows"),
            F.count("*").alias(f"{prefix}_versions"),
        )

    status = first_name_where(
        {
            "no_bonus": F.col("bonus_rows") == 0,
            "no_game": F.col("games_rows") == 0,
            "conflicting": F.greatest("games_versions", "bonus_versions") > 1,
        },
        otherwise="repeated",
    )
    return (
        count_rows_and_versions(games, "games")
        .join(count_rows_and_versions(bonus, "bonus"), "match_id", "full")
        .fillna(0)
        .filter("games_rows != 1 OR bonus_rows != 1")
        .select(
            "match_id", "games_rows", "bonus_rows", "games_versions", "bonus_versions"
        )
        .withColumns(
            {"joined_rows": F.col("games_rows") * F.col("bonus_rows"), "status": status}
        )
    )


def compute_control_totals(
    games: DataFrame, bonus: DataFrame, added: DataFrame | None = None
) -> DataFrame:
    """Compute control totals per match id: rows in each table, goals, cards and, optionally, newly ``added`` rows."""
    metrics = games.selectExpr(
        "match_id", "1 AS games_rows", "h_total_goals + v_total_goals AS goals"
    )
    cards = bonus.select(
        "match_id",
        F.lit(1).alias("bonus_rows"),
        sum_columns(STORED_COUNT_COLUMNS).alias("cards"),
    )
    metrics = metrics.unionByName(cards, allowMissingColumns=True)
    metric_columns = ["games_rows", "bonus_rows", "goals", "cards"]
    if added is not None:
        metrics = metrics.unionByName(
            added.selectExpr("match_id", "1 AS new_rows"), allowMissingColumns=True
        )
        metric_columns = ["new_rows", *metric_columns]
    return metrics.groupBy("match_id").agg(*sums(metric_columns)).fillna(0)


def match_id_collisions(games: DataFrame) -> DataFrame:
    """Return match ids shared by more than one (home, visitor) team pair."""
    colliding_ids = (
        games.groupBy("match_id")
        .agg(all_rows_equal("h_teamid", "v_teamid").alias("alike"))
        .filter("NOT alike")
    )
    games = skew_join(games, colliding_ids, ["match_id"], "semi")
    pairs = games.groupBy("match_id", "h_teamid", "v_teamid").agg(
        F.count("*").alias("games_rows"),
        F.min(WEEK_COLUMN).alias("first_week"),
        F.max(WEEK_COLUMN).alias("last_week"),
    )
    team_ids = F.sort_array(
        F.array_union(F.collect_set("h_teamid"), F.collect_set("v_teamid"))
    )
    return pairs.groupBy("match_id").agg(
        F.count("*").alias("pairings"),
        F.sum("games_rows").alias("games_rows"),
        team_ids.alias("team_ids"),
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
    )


def team_id_collisions(games: DataFrame) -> DataFrame:
    """Return team ids that occur in more than one division."""
    appearances = unpivot_sides(games.select(*FIXTURE_KEY).distinct()).filter(
        "side = 'home' OR team_id != opponent_id"
    )
    by_team_id = appearances.groupBy(*TEAM_KEY).count().groupBy("team_id")
    return by_team_id.agg(
        F.count("*").alias("divisions"),
        F.min("division").alias("first_division"),
        F.max("division").alias("last_division"),
        F.sum("count").alias("fixtures"),
    ).filter("divisions > 1")


def schedule_conflicts(games: DataFrame, skewed: bool = True) -> DataFrame:
    """Return teams that appear more than once in a division week. Opponents are collected only for those teams."""
    team_week_key = [*DIVISION_KEY, WEEK_COLUMN, "team_id"]
    sides = unpivot_sides(games.select(*FIXTURE_KEY).distinct())
    return (
        with_group_aggregates(sides, team_week_key, {"appearances": "count(*)"}, skewed)
        .filter("appearances > 1")
        .groupBy(*team_week_key, "appearances")
        .agg(F.sort_array(F.collect_set("opponent_id")).alias("opponents"))
    )
