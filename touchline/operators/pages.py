"""Parse captured match pages into scoreboards, scorers and cards, and validate them for ingestion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, ICON_COLOURS, SIDE_PREFIXES, WEEK_COLUMN
from touchline.functions import text
from touchline.functions.calendar import utc_day
from touchline.functions.columns import first_name_where
from touchline.functions.ids import replace_spaces
from touchline.functions.markup import find_elements
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import latest
from touchline.page_classes import DEFAULT_CLASSES, MATCH_PAGE_KINDS, PageClasses

CAPTURE_ORDER = ["captured_at", "capture_id"]

# Fields to extract for each kind of element.
ELEMENT_FIELDS = {
    **dict.fromkeys(["team", "manager", "score"], ("text",)),
    **dict.fromkeys(["panel", "home_list", "visitor_list"], ("start", "end")),
    "block": ("start", "end", "parent"),
    **dict.fromkeys(
        ["home_scorer", "visitor_scorer"], ("start", "paragraphs", "icons")
    ),
    **dict.fromkeys(["home_card", "visitor_card"], ("paragraphs",)),
}

# Element kind and zero-based index of each team and manager name.
NAME_POSITIONS = {
    "h_team": ("team", 0),
    "v_team": ("team", 1),
    "h_player": ("manager", 0),
    "v_player": ("manager", 3),
}


def _inside(elements: Column | str, containers: Column) -> Column:
    def is_contained(element: Column) -> Column:
        start = element["start"]
        return F.exists(
            containers, lambda outer: (outer["start"] < start) & (start < outer["end"])
        )

    return F.filter(elements, is_contained)


def _scorers(side: str) -> Column:
    """Return the scorers in a side's list, considering only the first block under each parent."""
    blocks = F.filter(
        "found.block",
        lambda block, i: F.array_position("found.block.parent", block["parent"]) > i,
    )
    return _inside(f"found.{side}_scorer", _inside(f"found.{side}_list", blocks))


def _get_paragraph(element: Column, position: int) -> Column:
    return F.get(element["paragraphs"], position)


def _extract_card_bonuses(side: str) -> Column:
    return F.transform(
        f"found.{side}_card",
        lambda card: text.normalize_bonus_label(_get_paragraph(card, 0)),
    )


def parse_pages(
    pages: DataFrame, classes: PageClasses = DEFAULT_CLASSES, **extra_kinds: tuple
) -> DataFrame:
    """Parse each match page's HTML into columns. Needs no shuffle, so it also works on streaming DataFrames.

    Adds the extracted elements as ``found`` and, per side with prefix ``h_`` or ``v_``: ``team``, ``player``,
    ``score``, ``scorers`` (elements), ``icons`` (their fill colours) and ``bonuses`` (canonical labels).
    ``fault`` is null for accepted pages; ``unknown_label`` holds the label that caused a ``bad_card`` fault.
    ``extra_kinds`` are passed to ``find_elements`` and extracted in the same pass.
    """
    kinds = {
        kind: (getattr(classes, kind), fields)
        for kind, fields in ELEMENT_FIELDS.items()
    }
    return with_parsed_fields(
        pages.withColumn("found", find_elements("html", **kinds, **extra_kinds))
    )


def with_parsed_fields(pages: DataFrame) -> DataFrame:
    """Add the :func:`parse_pages` columns to pages that already have a ``found`` column."""
    fields = text.score(F.get("found.score.text", 0))
    for name, (kind, position) in NAME_POSITIONS.items():
        fields[name] = replace_spaces(F.get(f"found.{kind}.text", position))
    for side, prefix in SIDE_PREFIXES.items():
        fields |= {
            f"{prefix}_scorers": _scorers(side),
            f"{prefix}_bonuses": _extract_card_bonuses(side),
        }

    unknown_bonuses = F.filter(
        F.concat("h_bonuses", "v_bonuses"), lambda bonus: ~text.is_known_bonus(bonus)
    )
    rejection_reason = first_name_where(
        {
            "no_panel": F.size("found.panel") == 0,
            "bad_scorer": F.exists(
                F.concat("h_scorers", "v_scorers"),
                lambda s: _get_paragraph(s, 1).isNull(),
            ),
            "few_teams": F.isnull("v_team"),
            "few_managers": F.isnull("v_player"),
            "bad_score": F.isnull("h_score"),
            "bad_card": F.size(unknown_bonuses) > 0,
        }
    )
    icons = {
        f"{prefix}_icons": F.flatten(f"{prefix}_scorers.icons")
        for prefix in SIDE_PREFIXES.values()
    }
    return (
        pages.withColumns(fields)
        .withColumns({"fault": rejection_reason, **icons})
        .withColumn(
            "unknown_label",
            F.when(F.col("fault") == "bad_card", F.get(unknown_bonuses, 0)),
        )
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("fault"))


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("fault"))


def _concat_sides(home: Column | str, visitor: Column | str) -> Column:
    """Concatenate the home and visitor elements, in that order, tagging each with a ``team`` field."""

    def tag_with_side(elements: Column | str, side: str) -> Column:
        return F.transform(
            elements, lambda element: element.withField("team", F.lit(side))
        )

    return F.concat(tag_with_side(home, "home"), tag_with_side(visitor, "visitor"))


def _explode_elements(captures: DataFrame, elements: Column) -> DataFrame:
    """Deduplicate captures and explode ``elements`` into rows of ``capture_id``, ``pos`` and ``element``."""
    deduplicated = captures.select(
        "capture_id", elements.alias("elements")
    ).dropDuplicates(["capture_id"])
    return deduplicated.select(
        "capture_id", F.posexplode("elements").alias("pos", "element")
    )


def scoreboards(parsed: DataFrame) -> DataFrame:
    """Return the names and displayed score of each capture with a complete scoreboard."""
    is_complete = (
        (F.size("found.panel") > 0)
        & F.isnotnull("v_team")
        & F.isnotnull("v_player")
        & F.isnotnull("h_score")
    )
    boards = parsed.filter(is_complete).select(
        "capture_id", "game_link", *NAME_POSITIONS, "h_score", "v_score"
    )
    return boards.distinct()


def scorers(parsed: DataFrame) -> DataFrame:
    """Return one row per scorer, counting each icon beside the name as a goal."""
    return _explode_elements(parsed, _concat_sides("h_scorers", "v_scorers")).select(
        "capture_id",
        "pos",
        "element.team",
        _get_paragraph(F.col("element"), 1).alias("name"),
        F.size("element.icons").cast("bigint").alias("real_goals"),
    )


def extract_cards(parsed: DataFrame) -> DataFrame:
    """Return one row per card, with its raw and canonical labels."""
    return (
        _explode_elements(
            parsed, _concat_sides("found.home_card", "found.visitor_card")
        )
        .select(
            "capture_id",
            "pos",
            "element.team",
            _get_paragraph(F.col("element"), 0).alias("label"),
        )
        .withColumn("bonus", text.normalize_bonus_label("label"))
        .withColumn("known", text.is_known_bonus(F.col("bonus")))
    )


def extract_first_panel_scorers(parsed: DataFrame) -> DataFrame:
    """Extract scorers and goal minutes from the first panel of accepted pages with multiple panels."""
    first_panel = F.slice("found.panel", 1, 1)
    panel_scorers = _concat_sides(
        _inside("h_scorers", first_panel), _inside("v_scorers", first_panel)
    )
    return _explode_elements(
        filter_accepted(parsed).filter(F.size("found.panel") > 1), panel_scorers
    ).select(
        "capture_id",
        "pos",
        "element.team",
        _get_paragraph(F.col("element"), 1).alias("name"),
        F.size("element.icons").cast("bigint").alias("goals"),
        text.parse_goal_minutes(_get_paragraph(F.col("element"), 0)).alias("minutes"),
    )


def _count_icons(icons_col: str, kind: str) -> Column:
    """Count the icons whose fill colour matches the given kind of goal."""
    return F.size(
        F.filter(icons_col, lambda fill: F.lower(fill) == ICON_COLOURS[kind].lower())
    ).cast("bigint")


def count_icons_by_kind(parsed: DataFrame) -> DataFrame:
    """Count each side's icons on accepted pages by kind of goal, as indicated by their colour."""
    return (
        unpivot_sides(
            filter_accepted(parsed).select("capture_id", "h_icons", "v_icons")
        )
        .withColumns({kind: _count_icons("icons", kind) for kind in ICON_COLOURS})
        .withColumn("other_icons", F.size("icons") - sum(map(F.col, ICON_COLOURS)))
        .select("capture_id", F.col("side").alias("team"), *ICON_COLOURS, "other_icons")
        .distinct()
    )


def to_scoreboards(parsed: DataFrame) -> DataFrame:
    """Convert each distinct accepted capture to a ``scoreboards`` row with ``scorers`` and ``cards`` arrays."""
    name_cols = [
        F.get(f"found.{kind}.text", position).alias(name)
        for name, (kind, position) in NAME_POSITIONS.items()
    ]
    boards = filter_accepted(parsed).select(
        F.col("capture_id").alias("board_id"),
        *DIVISION_KEY,
        WEEK_COLUMN,
        "game_link",
        *name_cols,
        F.get("found.score.text", 0).alias("score_text"),
        "captured_at",
        _concat_sides("h_scorers", "v_scorers").alias("scorers"),
        _concat_sides("found.home_card", "found.visitor_card").alias("cards"),
    )
    return boards.dropDuplicates(["board_id"])


def split_board_tables(boards: DataFrame) -> dict[str, DataFrame]:
    """Split the output of :func:`to_scoreboards` into the ``scoreboards``, ``scorers`` and ``bonus_cards`` tables.

    Icons in the game-awarded colour count as awarded goals and all others as real goals, so totals match ingestion.
    """

    def explode_array(array_col: str, *value_cols: Column) -> DataFrame:
        exploded = boards.select(
            "board_id", F.posexplode(array_col).alias("pos", "element")
        )
        return exploded.select("board_id", "pos", "element.team", *value_cols)

    element = F.col("element")
    awarded_goals = _count_icons("element.icons", "awarded_goals")
    return {
        "scoreboards": boards.drop("scorers", "cards"),
        "scorers": explode_array(
            "scorers",
            _get_paragraph(element, 1).alias("name"),
            (F.size("element.icons") - awarded_goals).alias("real_goals"),
            awarded_goals.alias("awarded_goals"),
            F.lit(0).cast("bigint").alias("own_goals"),
        ),
        "bonus_cards": explode_array(
            "cards", _get_paragraph(element, 0).alias("label")
        ),
    }


def recapture_queue(parsed: DataFrame) -> DataFrame:
    """Return links whose latest capture was rejected, with an ``attempts`` count and an ``accepted_before`` flag."""
    captures = parsed.select(
        "game_link", *DIVISION_KEY, WEEK_COLUMN, "capture_id", "captured_at", "fault"
    ).distinct()
    aggregates = [
        F.count("*").alias("attempts"),
        F.bool_or(F.isnull("fault")).alias("accepted_before"),
    ]
    return filter_rejected(latest(captures, ["game_link"], CAPTURE_ORDER, *aggregates))


def find_score_mismatches(parsed: DataFrame) -> DataFrame:
    """Return accepted captures whose displayed score differs from their icon count."""
    return (
        filter_accepted(parsed)
        .withColumns(
            {name: F.size(name).cast("bigint") for name in ("h_icons", "v_icons")}
        )
        .select("capture_id", "game_link", "h_score", "v_score", "h_icons", "v_icons")
        .filter("h_score != h_icons OR v_score != v_icons")
        .distinct()
        .withColumn(
            "outcome_differs",
            F.expr("sign(h_score - v_score) != sign(h_icons - v_icons)"),
        )
    )


def detect_selector_drift(
    parsed: DataFrame, lookback_days: int = 7, min_pages: int = 20
) -> DataFrame:
    """Compare the share of pages containing each kind of element per UTC day with the lookback window.

    ``alert`` is true when the share drops below 80% of the prior share and both periods have at least ``min_pages``.
    """
    presence_flags = [
        (F.size(f"found.{kind}") > 0).alias(kind) for kind in MATCH_PAGE_KINDS
    ]
    daily_counts = (
        parsed.select(
            "capture_id", utc_day("captured_at").alias("day"), *presence_flags
        )
        .distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("pages"),
            *[F.count_if(kind).alias(kind) for kind in MATCH_PAGE_KINDS],
        )
        .unpivot(["day", "pages"], list(MATCH_PAGE_KINDS), "kind", "pages_with")
        .select("day", "kind", "pages", "pages_with")
    )
    lookback_window = (
        Window.partitionBy("kind")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_counts = {
        "prior_pages": F.coalesce(F.sum("pages").over(lookback_window), F.lit(0)),
        "prior_with": F.coalesce(F.sum("pages_with").over(lookback_window), F.lit(0)),
    }
    # Cross-multiply as decimals to stay exact and avoid overflow when the product of two counts exceeds 64 bits.
    share_dropped = F.expr(
        "5 * CAST(pages_with AS DECIMAL(19)) * prior_pages < 4 * CAST(prior_with AS DECIMAL(19)) * pages"
    )
    return daily_counts.withColumns(prior_counts).withColumn(
        "alert", (F.least("pages", "prior_pages") >= min_pages) & share_dropped
    )
