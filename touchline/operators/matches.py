"""Build rows for the two history tables from pages or extracted scoreboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    SIDE_PREFIXES,
    STORED_BONUSES,
    STORED_COUNT_COLUMNS,
    bonus_count_column,
)
from touchline.functions import ids, text
from touchline.functions.columns import first_name_where
from touchline.operators import boards
from touchline.operators.pages import parse_pages
from touchline.operators.skew import prefilter_by_keys
from touchline.page_classes import DEFAULT_CLASSES, PageClasses

# Match fields extracted from a page or scoreboard. League, season, division and week are supplied separately.
FACT_COLUMNS = [
    "h_team",
    "v_team",
    "h_real_goals",
    "v_real_goals",
    "h_awarded_goals",
    "v_awarded_goals",
    *STORED_COUNT_COLUMNS,
]
VALIDATION_COLUMNS = ["fault", "unknown_label"]


def extract_page_facts(
    pages: DataFrame, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Extract match facts and validation results for each distinct capture. Every icon counts as a real goal.

    Pages are parsed map-side before deduplication, so HTML is only shuffled for rejected pages,
    which need it for quarantine.
    """
    return extract_parsed_facts(parse_pages(pages, classes), pages.columns)


def extract_requested_page_facts(
    pages: DataFrame, requested: DataFrame, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Apply :func:`extract_page_facts` to the ``requested`` captures. Most others are filtered out before parsing."""
    keys = requested.select("capture_id")
    return extract_page_facts(prefilter_by_keys(pages, keys), classes).join(
        keys, "capture_id", "semi"
    )


def extract_parsed_facts(parsed: DataFrame, context_columns: list[str]) -> DataFrame:
    """Return ``context_columns``, match facts and validation results from parsed pages, deduplicated by capture id."""
    fact_exprs = {"html": "if(fault IS NULL, NULL, html)"}
    for prefix in SIDE_PREFIXES.values():
        fact_exprs[f"{prefix}_real_goals"] = f"bigint(size({prefix}_icons))"
        fact_exprs[f"{prefix}_awarded_goals"] = "0L"
        for bonus in STORED_BONUSES:
            other_bonuses = f"array_remove({prefix}_bonuses, '{bonus}')"
            fact_exprs[bonus_count_column(prefix, bonus)] = (
                f"bigint(size({prefix}_bonuses) - size({other_bonuses}))"
            )
    parsed = parsed.withColumns({name: F.expr(sql) for name, sql in fact_exprs.items()})
    return parsed.select(
        *context_columns, *FACT_COLUMNS, *VALIDATION_COLUMNS
    ).dropDuplicates(["capture_id"])


def extract_board_facts(
    scoreboards: DataFrame, scorers: DataFrame, cards: DataFrame
) -> DataFrame:
    """Extract match facts and validation results for each distinct scoreboard."""
    totals = boards.with_goal_totals(scoreboards.dropDuplicates(["board_id"]), scorers)
    fault = first_name_where(
        {
            "no_team": F.isnull("h_team") | F.isnull("v_team"),
            "bad_score": text.score("score_text")["h_score"].isNull(),
            "bad_card": F.col("unknown_cards") > 0,
        }
    )
    context_columns = [name for name in scoreboards.columns if name not in FACT_COLUMNS]
    return (
        boards.with_card_counts(totals, cards)
        .withColumn("fault", fault)
        .select(*context_columns, *FACT_COLUMNS, *VALIDATION_COLUMNS)
    )


def with_history_columns(facts: DataFrame) -> DataFrame:
    """Add the remaining ``games`` and ``bonus`` columns to match facts.

    Goal totals come from the scorers, not the displayed score. Own goals and red cards are stored as 0.
    """
    zero = F.lit(0).cast("bigint")
    columns = {"match_id": ids.match_id("h_team", "v_team")}
    for prefix in SIDE_PREFIXES.values():
        columns |= {
            f"{prefix}_teamid": ids.team_id(f"{prefix}_team"),
            f"{prefix}_total_goals": F.col(f"{prefix}_real_goals")
            + F.col(f"{prefix}_awarded_goals"),
            f"{prefix}_own_goals": zero,
            f"{prefix}_red_cards": zero,
        }
    return facts.withColumns(columns)


def history_rows_from_pages(
    pages: DataFrame, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Return each distinct capture with its validation result and, if valid, its history table values."""
    return with_history_columns(extract_page_facts(pages, classes))


def history_rows_from_boards(
    scoreboards: DataFrame, scorers: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return each distinct scoreboard with its validation result and, if valid, its history table values."""
    return with_history_columns(extract_board_facts(scoreboards, scorers, cards))
