"""Jobs that compute approximate results from sketches and Bloom filters."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import history, leagues, matches, sketches
from touchline.operators.pages import filter_accepted
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.sources.tables import Tables


def approx_active_managers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct managers and leagues per month, per year and overall.

    The scoreboards are scanned once to build ``monthly_activity`` in ``out_dir``; all estimates use those sketches.
    """
    monthly_sketches = sketches.build_monthly_activity_sketches(
        Tables(spark, data_dir)["scoreboards"]
    )
    return sketches.estimate_activity_by_period(
        *Tables.for_output(spark, out_dir).create(monthly_activity=monthly_sketches)
    )


def approx_team_goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of goals per match by league size, to benchmark a team against all others."""
    tables = Tables(spark, data_dir)
    division_sizes = leagues.get_division_sizes(tables["league_requests"])
    return sketches.estimate_goal_rate_quantiles(
        history.get_final_results(tables["games"]), division_sizes
    )


def approx_frequent_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the players listed most often as scorers across all leagues.

    Every name with a frequency of at least 1/200 is reported, and none with a frequency below 1/250.
    """
    return sketches.estimate_frequent_names(Tables(spark, data_dir)["scorers"])


def approx_already_stored(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Write a Bloom filter of stored match ids to ``stored_id_filter`` in ``out_dir`` and check the pages against it."""
    output_tables = Tables.for_output(spark, out_dir)
    output_tables.create(
        stored_id_filter=sketches.build_id_bloom_filter(
            Tables(spark, data_dir)["games"]
        )
    )
    return screen_captures(spark, data_dir, output_tables.folder, classes)


def screen_captures(
    spark: SparkSession,
    data_dir: str,
    filter_dir: str,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Flag accepted pages that may be duplicates using an existing ``stored_id_filter``, without reading the history."""
    captures = filter_accepted(
        matches.history_rows_from_pages(Tables(spark, data_dir).pages(), classes)
    )
    return sketches.probe_id_bloom_filter(
        captures.select("capture_id", "match_id"),
        Tables(spark, filter_dir)["stored_id_filter"],
    )
