"""Time-based analysis of captures: score versions, scraping runs and weekly completeness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, LEAGUE_SIZES, WEEK_COLUMN
from touchline.functions.calendar import MICROS_PER_MINUTE, matches_per_week, time_slot
from touchline.operators import boards
from touchline.operators.sequences import number_runs
from touchline.operators.skew import skew_join

RUN_GAP_MINUTES = 10
VISIT_KEY = ["league_id", "slot", "game_link"]
DIVISION_WEEK_KEY = [*DIVISION_KEY, WEEK_COLUMN]


def score_versions(scoreboards: DataFrame, skewed: bool = True) -> DataFrame:
    """Build each link's SCD Type 2 score history: one version and validity period per run of equal scores."""
    scores = boards.with_score(scoreboards).select(
        "game_link", *boards.BOARD_ORDER, F.struct("h_score", "v_score").alias("score")
    )
    numbered = number_runs(
        scores.distinct(), ["game_link"], boards.BOARD_ORDER, {"run": "score"}, skewed
    )
    runs = numbered.groupBy("game_link", "run", "score").agg(
        F.count("*").alias("captures"), F.min("captured_at").alias("since")
    )
    # Each run emits its own valid_from and the previous version's valid_to, which avoids a second sort per link.
    events = runs.selectExpr(
        "game_link",
        "stack(2, run, score.h_score, score.v_score, captures, since, NULL, run - 1, NULL, NULL, NULL, NULL, since)"
        " AS (version, h_score, v_score, captures, valid_from, valid_to)",
    )
    versions = events.filter("version > 0").groupBy(
        "game_link", F.col("version").cast("int").alias("version")
    )
    return versions.agg(*[F.max(name).alias(name) for name in events.columns[2:]])


def compute_hourly_health(parsed_pages: DataFrame) -> DataFrame:
    """Count distinct captures, blank and rejected pages and HTML bytes per UTC hour."""
    html_size = F.coalesce(F.octet_length("html"), F.lit(0)).alias("size")
    return (
        parsed_pages.select("capture_id", "captured_at", "fault", html_size)
        .dropDuplicates(["capture_id"])
        .groupBy(
            F.timestamp_seconds(time_slot("captured_at", 60) * 3600).alias("hour_start")
        )
        .agg(
            F.count("*").alias("captures"),
            F.count_if(F.col("size") == 0).alias("blank"),
            F.count("fault").alias("rejected"),
            F.count_if(F.col("fault") == "bad_card").alias("bad_cards"),
            F.sum("size").alias("html_bytes"),
        )
    )


def visits(captures: DataFrame) -> DataFrame:
    """Aggregate deduplicated captures by league, link and ``slot``, a tumbling window of ``RUN_GAP_MINUTES``."""
    return (
        captures.withColumn("slot", time_slot("captured_at", RUN_GAP_MINUTES))
        .groupBy(*VISIT_KEY)
        .agg(
            F.count("*").alias("captures"),
            F.min("captured_at").alias("first_at"),
            F.max(F.struct("captured_at", "capture_id")).alias("last"),
        )
    )


def sessionize_scraping_runs(visits_df: DataFrame) -> DataFrame:
    """Sessionize each league's :func:`visits` into runs. A gap of more than ten minutes starts a new run.

    A gap within a slot is too short to end a run, so only slots are sorted. This caps each window partition
    at 52,560 rows per year, regardless of the league's capture volume.
    """
    slots = visits_df.groupBy("league_id", "slot").agg(
        F.unix_micros(F.min("first_at")).alias("opens"),
        F.unix_micros(F.max("last.captured_at")).alias("closes"),
    )
    league_window = Window.partitionBy("league_id").orderBy("slot")
    is_new_run = (
        F.col("opens") - F.lag("closes").over(league_window)
        > RUN_GAP_MINUTES * MICROS_PER_MINUTE
    )
    runs = slots.withColumn("after_gap", is_new_run).select(
        "league_id", "slot", F.count_if("after_gap").over(league_window).alias("run")
    )
    return (
        skew_join(visits_df, runs, ["league_id", "slot"], "left")
        .groupBy("league_id", "run")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last.captured_at").alias("ended_at"),
            F.sum("captures").alias("captures"),
            F.count_distinct("game_link").alias("links"),
            F.max_by("game_link", "last").alias("last_link"),
        )
        .drop("run")
    )


def get_link_first_seen(scoreboards: DataFrame) -> DataFrame:
    """Return the earliest capture time per division, week and link."""
    return scoreboards.groupBy(*DIVISION_WEEK_KEY, "game_link").agg(
        F.min("captured_at").alias("link_at")
    )


def compute_week_completion(links: DataFrame, division_sizes: DataFrame) -> DataFrame:
    """Return weekly ``expected`` and ``seen`` link counts and the completion time for divisions of known size."""
    seen_counts = links.groupBy(*DIVISION_WEEK_KEY).agg(F.count("*").alias("seen"))
    # At most five links are expected per week. Spark also applies this window group limit before the shuffle.
    arrival_rank = F.row_number().over(
        Window.partitionBy(*DIVISION_WEEK_KEY).orderBy("link_at")
    )
    earliest = (
        links.withColumn("arrival", arrival_rank)
        .filter(F.col("arrival") <= max(LEAGUE_SIZES) // 2)
        .groupBy(*DIVISION_WEEK_KEY)
        .agg(F.sort_array(F.collect_list("link_at")).alias("times"))
    )
    return skew_join(
        seen_counts.join(earliest, DIVISION_WEEK_KEY), division_sizes, DIVISION_KEY
    ).select(
        *DIVISION_WEEK_KEY,
        matches_per_week().alias("expected"),
        "seen",
        F.get("times", 0).alias("first_at"),
        F.get("times", (matches_per_week() - 1).cast("int")).alias("completed_at"),
    )
