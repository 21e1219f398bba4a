"""Resolve league requests to match pages through the results pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    DIVISION_KEY,
    MAX_SEASON_WEEKS,
    STORED_COUNT_COLUMNS,
    WEEK_COLUMN,
)
from touchline.functions import ids, text
from touchline.functions.calendar import (
    is_valid_league_size,
    matches_per_week,
    season_weeks,
)
from touchline.functions.columns import first_name_where, sum_columns
from touchline.functions.markup import find_elements
from touchline.operators.history import get_division_teams
from touchline.operators.pages import CAPTURE_ORDER
from touchline.operators.skew import replicate_rows, latest, skew_join
from touchline.page_classes import DEFAULT_CLASSES, PageClasses

RESULT_ORDER = ["captured_at", "result_id"]
MATCHWEEK_KEY = [*DIVISION_KEY, "matchweek"]


def get_division_sizes(league_requests: DataFrame) -> DataFrame:
    """Return ``nb_players`` for each division whose latest request has a valid league size."""
    sizes = league_requests.groupBy(*DIVISION_KEY).agg(
        F.max_by("nb_players", "request_id").alias("nb_players")
    )
    return sizes.filter(is_valid_league_size())


def with_matchweek(
    result_pages: DataFrame, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Parse ``heading`` and ``matchweek`` from each results page and drop the HTML."""
    elements = find_elements("html", heading=(classes.heading, ("text",)))
    return (
        result_pages.withColumn("heading", F.get(elements["heading"]["text"], 0))
        .withColumn("matchweek", text.parse_heading_week("heading"))
        .drop("html")
    )


def extract_match_links(results: DataFrame) -> DataFrame:
    """Explode each distinct results page into one row per link, with its position as ``slot``."""
    pages = results.select("result_id", *MATCHWEEK_KEY, "game_links").distinct()
    return pages.select(
        "result_id",
        *MATCHWEEK_KEY,
        F.posexplode("game_links").alias("slot", "game_link"),
    )


def get_latest_week_pages(results: DataFrame) -> DataFrame:
    """Return the latest results page for each division and week."""
    pages_with_week = results.filter(F.isnotnull("matchweek")).select(
        *MATCHWEEK_KEY, *RESULT_ORDER, "game_links"
    )
    return latest(pages_with_week, MATCHWEEK_KEY, RESULT_ORDER).drop("captured_at")


def expand_requested_weeks(league_requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per request and requested week, with the number of match ``slots`` per week.

    A null week list selects every week that has a results page. Duplicate weeks in a list are preserved.
    """
    requests = league_requests.filter(matches_per_week() > 0)
    captured_weeks = results.groupBy(*DIVISION_KEY).agg(
        F.collect_set("matchweek").alias("captured_weeks")
    )
    weeks = F.array_compact(F.coalesce("matchweeks", "captured_weeks"))
    return skew_join(requests, captured_weeks, DIVISION_KEY, "left").select(
        "request_id",
        *DIVISION_KEY,
        matches_per_week().alias("slots"),
        F.explode(weeks).alias("matchweek"),
    )


def expand_match_slots(league_requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per request, requested week and match ``slot``."""
    return replicate_rows(
        expand_requested_weeks(league_requests, results), "slots", "slot"
    )


def explode_slot_ranges(ranges: DataFrame) -> DataFrame:
    """Explode the slot ranges from :func:`resolve_slots` into one row per slot."""
    replicated = replicate_rows(
        ranges.withColumn("slots", F.expr("last_slot - slot + 1")), "slots", "further"
    )
    return replicated.withColumn("slot", F.expr("slot + further")).drop(
        "last_slot", "further"
    )


def resolve_slots(
    league_requests: DataFrame, week_pages: DataFrame, match_pages: DataFrame
) -> DataFrame:
    """Resolve each requested slot to its results page, its link and that link's latest capture.

    ``week_pages`` comes from :func:`get_latest_week_pages`. ``status`` identifies the first failed lookup, if any.
    No HTML is read. Slots beyond a page's last link collapse into one row, from ``slot`` to ``last_slot``, so an
    extreme league size does not inflate the row count.
    """
    link_count_sql = "coalesce(array_size(game_links), 0)"
    slot_links = (
        skew_join(
            expand_requested_weeks(league_requests, week_pages),
            week_pages,
            MATCHWEEK_KEY,
            "left",
        )
        .withColumn(
            "slot",
            F.expr(f"explode(sequence(0, int(least(slots - 1, {link_count_sql}))))"),
        )
        .withColumn(
            "last_slot", F.expr(f"if(slot < {link_count_sql}, slot, slots - 1)")
        )
        .withColumn("game_link", F.get("game_links", "slot"))
        .drop("game_links", "slots")
    )
    captures = latest(
        match_pages.select("game_link", *CAPTURE_ORDER), ["game_link"], CAPTURE_ORDER
    )
    status = first_name_where(
        {
            "no_week": F.isnull("result_id"),
            "no_link": F.isnull("game_link"),
            "no_page": F.isnull("capture_id"),
        },
        otherwise="found",
    )
    return skew_join(
        slot_links, captures.drop("captured_at"), ["game_link"], "left"
    ).withColumn("status", status)


def finished_weeks(
    league_requests: DataFrame, slots: DataFrame, ingested: DataFrame
) -> DataFrame:
    """List the fully ingested weeks and the incomplete weeks for each request."""
    week_key = ["request_id", "matchweek"]
    slot_deltas = slots.select(*week_key, F.lit(1).alias("due")).union(
        ingested.select(*week_key, F.lit(-1))
    )
    per_week = slot_deltas.groupBy(*week_key).agg((F.sum("due") == 0).alias("finished"))
    all_requests = per_week.unionByName(
        league_requests.select("request_id"), allowMissingColumns=True
    )
    return all_requests.groupBy("request_id").agg(
        F.expr(
            "array_sort(collect_list(matchweek) FILTER (WHERE finished)) AS finished_weeks"
        ),
        F.expr(
            "array_sort(collect_list(matchweek) FILTER (WHERE NOT finished)) AS unfinished_weeks"
        ),
    )


def summarize_week_progress(slots: DataFrame, ingested: DataFrame) -> DataFrame:
    """Count ``slots`` by status and sum the goals and cards of ``ingested`` matches, per request and week."""
    slot_count_sql = "last_slot - slot + 1"
    status_counts = [
        f"try_sum(if(status = '{name}', {slot_count_sql}, 0)) AS {name}"
        for name in ("no_week", "no_link", "no_page")
    ]
    requested = slots.groupBy("request_id", "matchweek").agg(
        *map(
            F.expr,
            [
                f"try_sum({slot_count_sql}) AS slots",
                *status_counts,
                "count_if(status = 'found') AS found",
            ],
        )
    )
    metrics = {
        "ingested": F.count("*"),
        "goals": F.sum(F.expr("h_total_goals + v_total_goals")),
        "cards": F.sum(sum_columns(STORED_COUNT_COLUMNS)),
    }
    per_week = ingested.groupBy("request_id", F.col(WEEK_COLUMN).alias("matchweek"))
    ingested_totals = per_week.agg(
        *[value.alias(name) for name, value in metrics.items()]
    )
    weeks = requested.join(ingested_totals, ["request_id", "matchweek"], "left").fillna(
        0, list(metrics)
    )
    return weeks.selectExpr(
        *requested.columns[:-1], "found - ingested AS rejected", *metrics
    )


def find_unconfirmed_captures(match_pages: DataFrame, results: DataFrame) -> DataFrame:
    """Find captures that no results page lists under their recorded division and week."""
    listings = (
        results.filter(F.isnotnull("matchweek"))
        .select(
            *MATCHWEEK_KEY, *RESULT_ORDER, F.explode("game_links").alias("game_link")
        )
        .filter(F.isnotnull("game_link"))
    )
    captures = match_pages.select(
        "capture_id", "game_link", *DIVISION_KEY, F.col(WEEK_COLUMN).alias("matchweek")
    )
    join_keys = ["game_link", *MATCHWEEK_KEY]
    unconfirmed = skew_join(
        captures, listings.select(join_keys).distinct(), join_keys, "anti"
    ).distinct()

    latest_listings = latest(listings, ["game_link"], RESULT_ORDER).select(
        "game_link",
        "result_id",
        F.struct(*DIVISION_KEY).alias("listed_in"),
        F.col("matchweek").alias("listed_week"),
    )
    status = first_name_where(
        {
            "unlisted": F.isnull("result_id"),
            "wrong_division": F.col("listed_in") != F.struct(*DIVISION_KEY),
        },
        otherwise="wrong_week",
    )
    return skew_join(unconfirmed, latest_listings, ["game_link"], "left").select(
        "capture_id", "game_link", status.alias("status"), "result_id", "listed_week"
    )


def find_missing_weeks(league_requests: DataFrame, games: DataFrame) -> DataFrame:
    """List the incomplete weeks and count the missing matches for each division of valid size."""
    stored_counts = (
        games.filter(F.col(WEEK_COLUMN).between(1, MAX_SEASON_WEEKS))
        .groupBy(*DIVISION_KEY, WEEK_COLUMN)
        .agg(F.count_distinct("h_teamid", "v_teamid").alias("pairs"))
        .groupBy(*DIVISION_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(WEEK_COLUMN, "pairs"))).alias(
                "pairs_by_week"
            )
        )
    )
    pair_count = F.coalesce(F.try_element_at("pairs_by_week", "week"), F.lit(0))
    return (
        get_division_sizes(league_requests)
        .join(stored_counts, DIVISION_KEY, "left")
        .withColumn("week", F.explode(F.sequence(F.lit(1), season_weeks())))
        .withColumn("shortfall", matches_per_week() - pair_count)
        .filter("shortfall > 0")
        .groupBy(*DIVISION_KEY, "nb_players")
        .agg(
            F.sort_array(F.collect_list("week")).alias("matchweeks"),
            F.sum("shortfall").alias("missing_matches"),
        )
    )


def find_size_problems(
    league_requests: DataFrame, team_requests: DataFrame, games: DataFrame
) -> DataFrame:
    """Find requests whose ``nb_players`` is missing, invalid, or inconsistent with the team count in the history."""
    teams = get_division_teams(games)
    per_division = teams.groupBy(*DIVISION_KEY).agg(F.count("*").alias("teams_seen"))
    per_team = (
        skew_join(teams, per_division, DIVISION_KEY, "left")
        .groupBy("team_id")
        .agg(F.max("teams_seen").alias("teams_seen"))
    )
    requested_teams = team_requests.withColumn("team_id", ids.team_id("team_name"))
    columns = ["request_id", "nb_players", "teams_seen"]
    by_league = skew_join(
        league_requests, per_division, DIVISION_KEY, "left"
    ).selectExpr("'league' AS source", *columns)
    by_team = skew_join(requested_teams, per_team, ["team_id"], "left").selectExpr(
        "'team' AS source", *columns
    )
    problem = first_name_where(
        {
            "missing": F.isnull("nb_players"),
            "invalid": ~is_valid_league_size(),
            "mismatch": F.col("teams_seen") != F.col("nb_players"),
        }
    )
    return (
        by_league.union(by_team)
        .withColumn("problem", problem)
        .filter(F.isnotnull("problem"))
    )
