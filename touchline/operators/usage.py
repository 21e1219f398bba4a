"""Bonus usage across all leagues and its effect on match results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import (
    BUDGETED_BONUSES,
    DIVISION_KEY,
    KNOWN_BONUSES,
    STORED_BONUSES,
    TEAM_KEY,
    WEEK_COLUMN,
)
from touchline.functions import results
from touchline.functions.columns import names_where, sums
from touchline.operators import boards
from touchline.operators.ledger import played_any_bonus
from touchline.operators.sides import OWN_COUNTERS, unpivot_sides
from touchline.operators.skew import skew_join


def _played_bonus_names(prefix: str = "") -> Column:
    """Return the sorted names of budgeted bonuses whose counter column, with the given prefix, is above 0."""
    return names_where(
        {bonus: F.col(prefix + bonus) > 0 for bonus in sorted(BUDGETED_BONUSES)}
    )


def compute_bonus_effect(matches: DataFrame) -> DataFrame:
    """Aggregate results by side and stored bonus, including the side's mean points without that bonus."""
    metrics = [
        "played",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        "points",
    ]
    # Pre-aggregate by side and bonus combination, leaving at most 2 x 1024 rows for the later steps.
    combination_totals = (
        unpivot_sides(matches)
        .groupBy("side", *[(F.col(name) > 0).alias(name) for name in OWN_COUNTERS])
        .agg(*results.result_aggregates(), F.sum(results.points()).alias("points"))
    )
    side_window = Window.partitionBy("side")
    used_bonuses = names_where(
        {bonus: F.col(name) for bonus, name in zip(STORED_BONUSES, OWN_COUNTERS)}
    )
    return (
        combination_totals.withColumns(
            {
                f"all_{name}": F.sum(name).over(side_window)
                for name in ("played", "points")
            }
        )
        .withColumn("bonus", F.explode(used_bonuses))
        .groupBy("bonus", "side", "all_played", "all_points")
        .agg(*sums(metrics))
        .selectExpr(
            "bonus",
            "side",
            "played AS uses",
            "wins",
            "draws",
            "losses",
            "goals_for / played AS mean_goals_for",
            "goals_against / played AS mean_goals_against",
            "points / played AS mean_points",
            "try_divide(all_points - points, all_played - played) AS mean_points_without",
        )
    )


def compute_bonus_matchups(matches: DataFrame) -> DataFrame:
    """Aggregate outcomes for each pair of home and visitor bonuses, including ``none``."""
    for prefix in ("h_", "v_"):
        matches = matches.withColumn(
            f"{prefix}bonus", F.explode_outer(_played_bonus_names(prefix))
        )
    return (
        matches.fillna("none", ["h_bonus", "v_bonus"])
        .groupBy("h_bonus", "v_bonus")
        .agg(
            F.count("*").alias("matches"),
            F.expr("count_if(h_total_goals > v_total_goals) AS home_wins"),
            F.expr("count_if(h_total_goals = v_total_goals) AS draws"),
            F.expr("count_if(h_total_goals < v_total_goals) AS visitor_wins"),
            F.sum("h_total_goals").alias("h_goals"),
            F.sum("v_total_goals").alias("v_goals"),
        )
    )


def build_usage_cube(matches: DataFrame, division_sizes: DataFrame) -> DataFrame:
    """Count cards, teams and leagues by league size, week and bonus, with all subtotals. Size 0 means unknown."""
    matches_with_size = skew_join(matches, division_sizes, DIVISION_KEY, "left").fillna(
        0, ["nb_players"]
    )
    dimension_sets = [["nb_players", WEEK_COLUMN], ["nb_players"], [WEEK_COLUMN], []]
    # Aggregate each team and each league to one row per subtotal before unpivoting the bonus columns.
    entity_totals = (
        unpivot_sides(matches_with_size)
        .filter(played_any_bonus())
        .groupingSets(
            [
                [entity_key, *dimensions]
                for entity_key in ("team_id", "league_id")
                for dimensions in dimension_sets
            ],
            "team_id",
            "league_id",
            *dimension_sets[0],
        )
        .agg(
            *[
                F.expr(f"sum(greatest({bonus}, 0)) AS {bonus}")
                for bonus in BUDGETED_BONUSES
            ]
        )
    )
    stack_rows = [
        *[f"'{bonus}', {bonus}" for bonus in BUDGETED_BONUSES],
        f"NULL, {' + '.join(BUDGETED_BONUSES)}",
    ]
    return (
        entity_totals.selectExpr(
            "*", f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (bonus, cards)"
        )
        .filter("cards > 0")
        .groupBy("nb_players", WEEK_COLUMN, "bonus")
        .agg(
            F.expr("sum(if(league_id IS NULL, 0, cards)) AS cards"),
            F.count("team_id").alias("teams"),
            F.count("league_id").alias("leagues"),
        )
    )


def compute_bonus_transitions(matches: DataFrame) -> DataFrame:
    """Count transitions between consecutive bonuses in a team's season, with the mean gap in weeks."""
    plays = (
        unpivot_sides(matches)
        .filter(played_any_bonus())
        .select(*TEAM_KEY, WEEK_COLUMN, F.explode(_played_bonus_names()).alias("bonus"))
        .distinct()
    )
    # A team has at most eight distinct plays in each week of its season.
    team_window = Window.partitionBy(*TEAM_KEY).orderBy(WEEK_COLUMN, "bonus")
    transitions = plays.select(
        "bonus",
        F.lead("bonus").over(team_window).alias("next_bonus"),
        (F.lead(WEEK_COLUMN).over(team_window) - F.col(WEEK_COLUMN)).alias("gap"),
    )
    share = F.col("times") / F.sum("times").over(Window.partitionBy("bonus"))
    return (
        transitions.filter(F.isnotnull("next_bonus"))
        .groupBy("bonus", "next_bonus")
        .agg(F.count("*").alias("times"), F.avg("gap").alias("mean_gap"))
        .select("bonus", "next_bonus", "times", share.alias("share"), "mean_gap")
    )


def card_combinations(
    scoreboards: DataFrame, cards: DataFrame, inverse_min_support: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two or more known cards with support of at least ``1 / inverse_min_support``.

    A hand (the known cards one side played in a match) is encoded as an 11-bit mask. Hands are counted
    by mask first, so only the distinct masks, at most 2,047, are expanded into subsets.
    """
    labels = sorted(KNOWN_BONUSES)
    known_cards = boards.with_canonical_bonus(boards.filter_by_side(cards)).filter(
        "known"
    )
    hand_masks = (
        known_cards.withColumn(
            "place", F.array_position(F.lit(labels), F.col("bonus")).cast("int") - 1
        )
        .groupBy("board_id")
        .agg(
            F.expr("bit_or(if(team = 'home', shiftleft(1, place), 0)) AS h_hand"),
            F.expr("bit_or(if(team = 'visitor', shiftleft(1, place), 0)) AS v_hand"),
        )
        .join(boards.get_latest_boards(scoreboards), "board_id", "semi")
    )
    subset_counts = (
        unpivot_sides(hand_masks)
        .filter("hand != 0")
        .groupBy("hand")
        .count()
        .selectExpr(
            "count",
            "explode(filter(sequence(0, hand), part -> part & hand = part)) AS subset",
        )
        .groupBy("subset")
        .agg(F.sum("count").alias("hands"))
    )
    # Every hand contains the empty subset, so its count is the total number of hands.
    counts_lookup = subset_counts.agg(
        F.map_from_entries(F.collect_list(F.struct("subset", "hands"))).alias("counts")
    )
    frequent_itemsets = (
        counts_lookup.select("counts", F.explode("counts").alias("subset", "hands"))
        .filter(
            (F.bit_count("subset") >= 2)
            & (F.col("hands") * inverse_min_support >= F.col("counts")[0])
        )
        .withColumn(
            "places",
            F.expr(
                f"filter(sequence(0, {len(labels) - 1}), p -> getbit(subset, p) = 1)"
            ),
        )
        .withColumn("support", F.expr("hands / counts[0]"))
    )
    expected_support = F.expr(
        "aggregate(places, 1D, (chance, p) -> chance * counts[shiftleft(1, p)] / counts[0])"
    )
    return frequent_itemsets.select(
        F.array_join(
            F.transform("places", lambda bit_index: F.lit(labels)[bit_index]), "+"
        ).alias("combination"),
        "hands",
        "support",
        (F.col("support") / expected_support).alias("lift"),
    )
