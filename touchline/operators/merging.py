"""Plan inserts, upserts, repairs, compaction and surrogate keys for the history tables.

``captures`` are accepted pages with their history columns, one row per capture. A match id may map to several
fixtures, and ``bonus`` rows have no other key, so ambiguous ids are always flagged rather than resolved heuristically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    DIVISION_KEY,
    FIXTURE_KEY,
    SIDE_PREFIXES,
    STORED_COUNT_COLUMNS,
    WEEK_COLUMN,
)
from touchline.functions import ids
from touchline.functions.columns import first_name_where, sum_columns
from touchline.operators.history import all_rows_equal, aggregate_both_by_match_id
from touchline.operators.pages import CAPTURE_ORDER
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import latest, skew_join, prefilter_by_keys
from touchline.sources.schemas import MATCH_COLUMNS


def assign_insert_actions(
    captures: DataFrame, games: DataFrame, bonus: DataFrame
) -> DataFrame:
    """Add each capture's ``action``: ``stored``, ``superseded``, ``conflict`` or ``inserted``."""
    last_capture = F.max_by("capture_id", F.struct(*CAPTURE_ORDER)).alias(
        "last_capture"
    )
    fixtures = captures.groupBy(*FIXTURE_KEY).agg(last_capture)
    match_ids = captures.groupBy("match_id").agg(
        all_rows_equal(*FIXTURE_KEY).alias("one_fixture")
    )

    # Filter the history to the batch's keys before aggregating it.
    stored_fixtures = skew_join(
        games.select(*FIXTURE_KEY), fixtures, FIXTURE_KEY, "semi"
    ).distinct()
    stored_ids = games.select("match_id").union(bonus.select("match_id"))
    stored_ids = skew_join(stored_ids, match_ids, ["match_id"], "semi").distinct()
    fixtures = fixtures.join(
        stored_fixtures.withColumn("fixture_stored", F.lit(True)), FIXTURE_KEY, "left"
    )
    match_ids = match_ids.join(
        stored_ids.withColumn("id_taken", F.lit(True)), "match_id", "left"
    )

    action = first_name_where(
        {
            "stored": F.col("fixture_stored"),
            "superseded": F.col("capture_id") != F.col("last_capture"),
            "conflict": F.col("id_taken") | ~F.col("one_fixture"),
        },
        otherwise="inserted",
    )
    joined = skew_join(
        skew_join(captures, fixtures, FIXTURE_KEY), match_ids, ["match_id"]
    )
    return joined.select(*captures.columns, action.alias("action"))


def assign_upsert_actions(captures: DataFrame, games: DataFrame) -> DataFrame:
    """Return the latest capture per match id with its ``action``: ``ambiguous``, ``updated`` or ``inserted``."""
    latest_captures = latest(
        captures.select(*MATCH_COLUMNS, *CAPTURE_ORDER), ["match_id"], CAPTURE_ORDER
    )
    incoming = captures.select("match_id", *FIXTURE_KEY, F.lit(False).alias("stored"))
    existing = games.select("match_id", *FIXTURE_KEY, F.lit(True).alias("stored"))
    existing = skew_join(
        existing, incoming.select("match_id").distinct(), ["match_id"], "semi"
    )
    action = first_name_where(
        {"ambiguous": ~all_rows_equal(*FIXTURE_KEY), "updated": F.bool_or("stored")},
        otherwise="inserted",
    )
    actions = (
        incoming.unionByName(existing).groupBy("match_id").agg(action.alias("action"))
    )
    return latest_captures.join(actions, "match_id")


def build_upsert_report(
    games: DataFrame, bonus: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Return each merged ``games`` row with its action and the counts of matching ``bonus`` rows and cards."""
    cards = bonus.groupBy("match_id").agg(
        F.count("*").alias("bonus_rows"),
        F.sum(sum_columns(STORED_COUNT_COLUMNS)).alias("cards"),
    )
    per_match_id = cards.join(upserts.select("match_id", "action"), "match_id", "left")
    report = skew_join(games, per_match_id, ["match_id"], "left").fillna(
        {"action": "kept", "bonus_rows": 0, "cards": 0}
    )
    return report.select(*games.columns, "action", "bonus_rows", "cards")


def find_orphan_matches(games: DataFrame, bonus: DataFrame) -> DataFrame:
    """Find match ids without a ``bonus`` row, with their ``games_rows``, minimum fixture key and ``one_fixture`` flag."""
    unmatched = skew_join(
        games, bonus.select("match_id").distinct(), ["match_id"], "anti"
    )
    summary = unmatched.groupBy("match_id").agg(
        F.count("*").alias("games_rows"),
        F.min(F.struct(*FIXTURE_KEY)).alias("fixture"),
        all_rows_equal(*FIXTURE_KEY).alias("one_fixture"),
    )
    return summary.select("match_id", "games_rows", "fixture.*", "one_fixture")


def filter_orphan_pages(pages: DataFrame, orphans: DataFrame) -> DataFrame:
    """Prefilter pages to the divisions and weeks with an orphan, to avoid parsing the rest. False positives may remain."""
    weeks = orphans.filter("one_fixture").select(*DIVISION_KEY, WEEK_COLUMN)
    return prefilter_by_keys(pages, weeks)


def resolve_orphan_repairs(orphans: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each orphan's ``status`` and, if ``repaired``, its latest capture and bonus counts."""
    keys = ["match_id", *FIXTURE_KEY]
    latest_captures = latest(
        captures.select(*keys, *CAPTURE_ORDER, *STORED_COUNT_COLUMNS),
        keys,
        CAPTURE_ORDER,
    )
    status = first_name_where(
        {"ambiguous": ~F.col("one_fixture"), "no_page": F.isnull("capture_id")},
        otherwise="repaired",
    )
    joined = orphans.join(
        latest_captures.withColumn("one_fixture", F.lit(True)),
        [*keys, "one_fixture"],
        "left",
    )
    return joined.select(
        "match_id",
        "games_rows",
        status.alias("status"),
        "capture_id",
        *STORED_COUNT_COLUMNS,
    )


def classify_for_compaction(
    games: DataFrame, bonus: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Return one row per match id with both tables' columns and a rejection ``reason``, if any."""
    games, bonus = aggregate_both_by_match_id(games, bonus, bucketed)
    games = games.withColumnRenamed("alike", "one_game")
    bonus = bonus.withColumnRenamed("alike", "one_bonus")
    reason = first_name_where(
        {
            "no_bonus": F.isnull("one_bonus"),
            "no_game": F.isnull("one_game"),
            "conflicting_games": ~F.col("one_game"),
            "conflicting_bonus": ~F.col("one_bonus"),
        }
    )
    return games.join(bonus, "match_id", "full").select(
        *MATCH_COLUMNS, reason.alias("reason")
    )


def _with_surrogate_keys(fixtures: DataFrame) -> DataFrame:
    """Add ``match_key`` and both team keys. They are long and incompressible, so generate them after any shuffle."""
    team_keys = {
        f"{p}_team_key": ids.surrogate_key(*DIVISION_KEY, f"{p}_teamid")
        for p in SIDE_PREFIXES.values()
    }
    # Cluster rows by division so that a file stores each team key roughly once.
    return fixtures.sortWithinPartitions(*DIVISION_KEY).withColumns(
        {"match_key": ids.surrogate_key(*FIXTURE_KEY), **team_keys}
    )


def build_key_map(games: DataFrame) -> DataFrame:
    """Map each match id and fixture to its surrogate keys, ``games_rows`` count and maximum goal totals."""
    max_goals = [F.max(name).alias(name) for name in ("h_total_goals", "v_total_goals")]
    return _with_surrogate_keys(
        games.groupBy("match_id", *FIXTURE_KEY).agg(
            F.count("*").alias("games_rows"), *max_goals
        )
    )


def keyed_teams(keys: DataFrame) -> DataFrame:
    """Return one row per team key in the output of :func:`build_key_map`."""
    teams = unpivot_sides(keys).select("team_key", *DIVISION_KEY, "team_id").distinct()
    return teams.withColumn("club", ids.extract_club_id("team_id"))


def aggregate_by_match_key(keys: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`build_key_map` to one row per match key, with its final score."""
    goal_columns = ("h_total_goals", "v_total_goals")
    matches = _with_surrogate_keys(
        keys.groupBy(*FIXTURE_KEY).agg(
            *[F.max(name).alias(name) for name in goal_columns]
        )
    )
    return matches.select(
        "match_key",
        *DIVISION_KEY,
        WEEK_COLUMN,
        "h_team_key",
        "v_team_key",
        *goal_columns,
    )


def find_unknown_teams(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Find each ``team_key`` in ``matches`` (from :func:`aggregate_by_match_key`) that is missing from ``teams``."""
    return (
        unpivot_sides(matches)
        .select("team_key")
        .distinct()
        .join(teams, "team_key", "anti")
    )
