"""Infer which new CSS classes replaced the known ones after a site rebuild.

A rebuild renames classes but barely changes the pages: a score keeps its position and text pattern, and a match
captured before and after shows the same cards. Known elements on valid pages serve as labeled examples that associate
each similarity signal with element kinds. The elements of an unknown class then vote for kinds based on their signals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import first_name_where
from touchline.functions.markup import find_elements
from touchline.operators.pages import ELEMENT_FIELDS, with_parsed_fields, parse_pages
from touchline.operators.skew import skew_join, prefilter_by_keys
from touchline.page_classes import PageClasses

SIMILARITY_SIGNALS = ["place", "pattern", "text", "same_match"]

# Minimum fraction of a class's elements that must occur in a kind's known positions to map the class to that kind.
MIN_COVERAGE = 0.5
# Minimum score margin over the runner-up kind. Below either threshold, the class is left unmapped.
MIN_SCORE_MARGIN = 0.03


def _lookup_known_kind(element: Column, classes: PageClasses) -> Column:
    kind_by_class = F.create_map(
        *[F.lit(part) for pair in classes.kinds().items() for part in pair]
    )
    return F.try_element_at(kind_by_class, element["css_class"])


def extract_page_outlines(pages: DataFrame, classes: PageClasses) -> DataFrame:
    """Return each distinct capture's ``fault`` and its ``elements`` that have a CSS class, with their ``kind`` if known."""

    def extract_signals(element: Column) -> Column:
        pattern = F.regexp_replace(
            F.regexp_replace(element["text"], r"[\p{L}\p{M}]+", "a"), "[0-9]+", "9"
        )
        return F.struct(
            element["css_class"].alias("css_class"),
            _lookup_known_kind(element, classes).alias("kind"),
            element["place"].alias("place"),
            F.xxhash64(pattern).alias("pattern"),
            F.xxhash64(element["text"]).alias("text"),
            F.xxhash64("game_link", element["text"]).alias("same_match"),
        )

    parsed = parse_pages(pages, classes, classed=(None, ("css_class", "place", "text")))
    outlines = parsed.select(
        "capture_id",
        "fault",
        F.transform("found.classed", extract_signals).alias("elements"),
    )
    return outlines.dropDuplicates(["capture_id"])


def _score_unknown_classes(
    labeled_elements: DataFrame, unknown_elements: DataFrame
) -> DataFrame:
    """Compute the mean signal ``score`` and position match count (``in_place``) per unknown class and kind."""

    def count_signal_values(elements: DataFrame, label_col: str) -> DataFrame:
        return (
            elements.unpivot(label_col, SIMILARITY_SIGNALS, "clue", "value")
            .groupBy("clue", "value", label_col)
            .count()
        )

    unknown_counts = count_signal_values(
        unknown_elements, "css_class"
    ).withColumnRenamed("count", "voters")
    # Split each signal's vote by its relative frequency in each of the eleven kinds to avoid favoring common kinds.
    kind_sizes = F.broadcast(
        labeled_elements.groupBy("kind").agg(F.count("*").alias("examples"))
    )
    likelihood = F.col("count") / F.col("examples")
    signal_weights = (
        skew_join(
            count_signal_values(labeled_elements, "kind"),
            unknown_counts.select("clue", "value").distinct(),
            ["clue", "value"],
            "semi",
        )
        .join(kind_sizes, "kind")
        .withColumn(
            "share",
            likelihood / F.sum(likelihood).over(Window.partitionBy("clue", "value")),
        )
    )
    # Add 1 to each signal's denominator so that a single element cannot decide the vote.
    smoothed_total = F.sum("votes").over(Window.partitionBy("css_class", "clue")) + 1
    return (
        unknown_counts.join(signal_weights, ["clue", "value"])
        .groupBy("css_class", "clue", "kind")
        .agg(F.expr("sum(voters * share) AS votes"), F.sum("voters").alias("voters"))
        .withColumn("vote", F.col("votes") / smoothed_total)
        .groupBy("css_class", "kind")
        .agg(
            (F.sum("vote") / len(SIMILARITY_SIGNALS)).alias("score"),
            F.expr("sum(if(clue = 'place', voters, 0)) AS in_place"),
        )
    )


def classify_unknown_classes(outlines: DataFrame) -> DataFrame:
    """Return each unknown class's most likely ``kind`` and a ``verdict``: ``learned``, ``unsure`` or ``unrelated``."""
    elements = outlines.select(
        "fault",
        F.array_distinct("elements.kind").alias("kinds_on_page"),
        F.inline("elements"),
    )
    labeled_elements = elements.filter("fault IS NULL AND kind IS NOT NULL")
    unknown_elements = elements.filter("kind IS NULL")
    class_sizes = unknown_elements.groupBy("css_class").agg(
        F.count("*").alias("elements")
    )

    # A replacement class should not co-occur on a page with the known class it replaced.
    cooccurrences = unknown_elements.select(
        "css_class", F.explode("kinds_on_page").alias("kind")
    )
    cooccurrences = cooccurrences.groupBy("css_class", "kind").agg(
        F.count("*").alias("beside")
    )
    candidates = (
        _score_unknown_classes(labeled_elements, unknown_elements)
        .join(cooccurrences, ["css_class", "kind"], "left")
        .join(class_sizes, "css_class")
        .withColumn("coverage", F.col("in_place") / F.col("elements"))
        .withColumn(
            "eligible",
            F.expr(
                f"coverage >= {MIN_COVERAGE} AND 2 * coalesce(beside, 0) < elements"
            ),
        )
    )

    rank_window = Window.partitionBy("css_class").orderBy(
        F.desc("eligible"), F.desc("score"), "kind"
    )
    runner_up_score = F.coalesce(
        F.lead(F.when(F.col("eligible"), F.col("score"))).over(rank_window), F.lit(0)
    )
    verdict = first_name_where(
        {"unrelated": ~F.col("eligible"), "unsure": F.col("lead") < MIN_SCORE_MARGIN},
        "learned",
    )
    return (
        candidates.withColumns(
            {
                "choice": F.row_number().over(rank_window),
                "lead": F.col("score") - runner_up_score,
            }
        )
        .filter("choice = 1")
        .select(
            "css_class",
            "kind",
            verdict.alias("verdict"),
            "elements",
            "coverage",
            "score",
            "lead",
        )
    )


def find_affected_captures(
    outlines: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Return captures containing a renamed class, with their ``old_fault``, whether any class is ``unsure``, and a
    per-capture ``learned`` map from class to kind.
    """
    learned_map_sql = "map_from_entries(collect_list(struct(css_class, kind)) FILTER (WHERE verdict = 'learned')) AS learned"
    return (
        outlines.selectExpr(
            "capture_id",
            "fault",
            "explode(array_distinct(elements.css_class)) AS css_class",
        )
        .join(classifications.filter("verdict != 'unrelated'"), "css_class")
        .groupBy("capture_id", F.col("fault").alias("old_fault"))
        .agg(
            F.expr(learned_map_sql),
            F.bool_or(F.col("verdict") == "unsure").alias("unsure"),
        )
    )


def reparse_captures(
    pages: DataFrame, affected_captures: DataFrame, classes: PageClasses
) -> DataFrame:
    """Reparse the affected captures using both known and learned classes. ``html`` is null in the output."""
    fields = (
        "css_class",
        *dict.fromkeys(
            field for kind_fields in ELEMENT_FIELDS.values() for field in kind_fields
        ),
    )
    candidate_pages = prefilter_by_keys(pages, affected_captures.select("capture_id"))
    elements = candidate_pages.withColumn(
        "elements", find_elements("html", classed=(None, fields))["classed"]
    )

    def with_kind(element: Column) -> Column:
        learned_kind = F.try_element_at("learned", element["css_class"])
        return element.withField(
            "kind", F.coalesce(_lookup_known_kind(element, classes), learned_kind)
        )

    kind_filters = [
        f"filter(elements, element -> element.kind = '{kind}') AS {kind}"
        for kind in ELEMENT_FIELDS
    ]
    return with_parsed_fields(
        elements.withColumn("html", F.lit(None).cast("string"))
        .join(affected_captures, "capture_id")
        .withColumn("elements", F.transform("elements", with_kind))
        .withColumn("found", F.expr(f"struct({', '.join(kind_filters)})"))
        .withColumn(
            "renamed_kinds", F.array_sort(F.array_distinct(F.map_values("learned")))
        )
    )
