"""Input views over a folder's tables, shared by several jobs.

The ``..._by_division`` loaders also return whether any division is skewed. Without skew, rows are partitioned by
division, so downstream per-division and per-team operations need no further shuffle. With skew, rows are
materialized, because the operators that split a skewed group read their input more than once.
"""

from pyspark.sql import DataFrame

from touchline.domain import (
    BUDGETED_COUNT_COLUMNS,
    DIVISION_KEY,
    FIXTURE_KEY,
    LEAGUE_SIZES,
)
from touchline.errors import raise_if_any_rows
from touchline.operators import budget, history, leagues, matches
from touchline.operators.pages import filter_accepted, filter_rejected
from touchline.operators.skew import (
    repartition_unless_skewed,
    is_crowded,
    skew_join,
    estimate_task_count,
)
from touchline.page_classes import PageClasses
from touchline.sources.schemas import QUARANTINE_COLUMNS
from touchline.sources.storage import materialize
from touchline.sources.tables import Tables


def load_results_by_division(tables: Tables) -> tuple[DataFrame, bool]:
    """Return the final result of each fixture and a skew flag."""
    games, is_skewed = repartition_unless_skewed(tables["games"], DIVISION_KEY)
    results = history.get_final_results(games)
    return (materialize(results) if is_skewed else results), is_skewed


def bonuses_played(tables: Tables) -> DataFrame:
    """Count how often each team played each budgeted bonus in the folder's history."""
    return budget.bonuses_played(*tables.history(), bucketed=bool(tables.n_buckets))


def load_clean_matches(tables: Tables) -> DataFrame:
    """Return the matches that have exactly one distinct row in each history table."""
    return history.get_clean_matches(*tables.history(), bucketed=bool(tables.n_buckets))


def load_clean_matches_by_division(tables: Tables) -> tuple[DataFrame, bool]:
    """Return the output of :func:`load_clean_matches`, partitioned by division unless skewed, and a skew flag."""
    clean_matches = load_clean_matches(tables)
    games = tables["games"]
    if is_crowded(games, DIVISION_KEY):
        return materialize(clean_matches), True
    return clean_matches.repartition(estimate_task_count(games), *DIVISION_KEY), False


def load_matches_with_division_size(tables: Tables) -> tuple[DataFrame, bool]:
    """Return the clean matches of divisions with a valid size, added as ``nb_players``, and a skew flag."""
    return join_matches_to_divisions(
        tables,
        load_clean_matches(tables),
        leagues.get_division_sizes(tables["league_requests"]),
    )


def load_matches_and_division_sizes(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the clean matches' fixture keys and budgeted bonus counts, and their divisions' valid ``nb_players``."""
    clean_matches = materialize(
        load_clean_matches(tables).select(
            "match_id", *FIXTURE_KEY, *BUDGETED_COUNT_COLUMNS
        )
    )
    sizes = leagues.get_division_sizes(tables["league_requests"])
    return clean_matches, materialize(
        clean_matches.select(*DIVISION_KEY).distinct().join(sizes, DIVISION_KEY)
    )


def join_matches_to_divisions(
    tables: Tables, clean_matches: DataFrame, divisions: DataFrame
) -> tuple[DataFrame, bool]:
    """Inner join the folder's ``clean_matches`` to ``divisions``. Returns the joined rows and a skew flag."""
    games = tables["games"]
    if is_crowded(games, DIVISION_KEY):
        return skew_join(materialize(clean_matches), divisions, DIVISION_KEY), True
    # Co-partition both sides, or the join would fall back to the session's shuffle partition count.
    n_partitions = estimate_task_count(games)
    return (
        clean_matches.repartition(n_partitions, *DIVISION_KEY).join(
            divisions.repartition(n_partitions, *DIVISION_KEY), DIVISION_KEY
        ),
        False,
    )


def parse_and_validate_captures(
    pages: DataFrame,
    classes: PageClasses,
    strict: bool = False,
    only: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse pages once. Returns the accepted captures with their history columns, and the rejected pages.

    If ``only`` is given, both outputs are restricted to its ``capture_id`` values.
    """
    facts = (
        matches.extract_page_facts(pages, classes)
        if only is None
        else matches.extract_requested_page_facts(pages, only, classes)
    )
    batch = materialize(facts)
    if strict:
        raise_if_any_rows(
            filter_rejected(batch).select(
                "capture_id", "game_link", *matches.VALIDATION_COLUMNS
            ),
            "Rejected page",
        )
    captures = matches.with_history_columns(
        filter_accepted(batch).drop("html", *matches.VALIDATION_COLUMNS)
    )
    return captures, filter_rejected(batch).select(QUARANTINE_COLUMNS)


def validate_team_requests(
    team_requests: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split team requests into valid and invalid rows. With ``strict``, an invalid league size fails the run."""
    invalid_requests = budget.invalid_requests(team_requests)
    if strict:
        invalid_sizes = invalid_requests.filter("problem = 'invalid_size'").select(
            "request_id", "nb_players"
        )
        raise_if_any_rows(invalid_sizes, f"League size is not one of {LEAGUE_SIZES}")
    return budget.filter_valid_requests(team_requests), invalid_requests


def resolve_requested_slots(
    league_requests: DataFrame,
    result_pages: DataFrame,
    captures: DataFrame,
    classes: PageClasses,
) -> DataFrame:
    """Resolve each requested slot against results pages and match ``captures`` where possible, parsing pages once."""
    week_pages = materialize(
        leagues.get_latest_week_pages(leagues.with_matchweek(result_pages, classes))
    )
    return leagues.resolve_slots(league_requests, week_pages, captures)
