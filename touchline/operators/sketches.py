"""Sketches and Bloom filters for approximate queries with known error bounds."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, TEAM_KEY
from touchline.functions.calendar import utc_day
from touchline.operators import boards
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import skew_join

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = (10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 10_000

# Three ids per 64-bit word at six bits each give a false positive rate of about 0.2%.
IDS_PER_WORD = 3
BITS_PER_ID = 6

# Tracking this many names keeps the count error below 1 in 4,000 listings.
MAX_TRACKED_NAMES = 10_000
NUM_NAME_SHARDS = 64


def build_monthly_activity_sketches(scoreboards: DataFrame) -> DataFrame:
    """Count scoreboard rows and build HyperLogLog sketches of managers and leagues per UTC month."""

    def build_sketch(column: str) -> Column:
        # Add a prefix because the sketch skips empty strings, which are valid names here.
        return F.hll_sketch_agg(F.concat(F.lit("="), column), HLL_LG_CONFIG_K)

    month = F.regexp_extract(utc_day("captured_at").cast("string"), r"(.*)-\d\d\z", 1)
    return (
        boards.with_managers(scoreboards)
        .groupBy(month.alias("month"))
        .agg(
            F.count("*").alias("board_rows"),
            F.hll_union(build_sketch("h_manager"), build_sketch("v_manager")).alias(
                "managers"
            ),
            build_sketch("league_id").alias("leagues"),
        )
    )


def estimate_activity_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge any number of monthly sketches into estimates per month, per year and overall (``all``)."""
    periods = F.array(
        "month", F.regexp_extract("month", r"(.*)-\d\d\z", 1), F.lit("all")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("managers", "leagues")
    ]
    by_period = monthly_sketches.withColumn("period", F.explode(periods)).groupBy(
        "period"
    )
    return by_period.agg(F.sum("board_rows").alias("board_rows"), *estimates)


def estimate_goal_rate_quantiles(
    matches: DataFrame, league_sizes: DataFrame
) -> DataFrame:
    """Estimate percentiles of the teams' goals per match, by league size."""
    rates = (
        unpivot_sides(matches)
        .groupBy(*TEAM_KEY)
        .agg((F.sum("goals_for") / F.count("*")).alias("rate"))
    )
    quantiles = F.percentile_approx(
        "rate", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        skew_join(rates, league_sizes, DIVISION_KEY)
        .groupBy("nb_players")
        .agg(
            F.count("*").alias("teams"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("rates"),
        )
        .select(
            "nb_players",
            "teams",
            F.explode("rates").alias("percent", "goals_per_match"),
        )
        .select("nb_players", "percent", "teams", "goals_per_match")
    )


def estimate_frequent_names(scorers: DataFrame, one_in_n: int = 222) -> DataFrame:
    """Return the names estimated to appear in at least ``1 / one_in_n`` of all distinct scorer rows.

    Each task reduces its rows to a frequent-items sketch. The sketches are merged in two stages, so no task
    receives more than a small share of them.
    """
    listings = (
        boards.filter_named_scorers(scorers)
        .select("board_id", "pos", "name")
        .distinct()
    )
    shard_sketches = listings.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(NUM_NAME_SHARDS))
    ).agg(
        F.expr(f"approx_top_k_accumulate(name, {MAX_TRACKED_NAMES}) AS sketch"),
        F.count("*").alias("listings"),
    )
    # Group by a constant because Spark fails when merging an empty set of sketches.
    merged = shard_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_NAMES}) AS sketch"),
        F.sum("listings").alias("total_listings"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in_n})) AS (name, listings)",
        "total_listings",
    ).filter(F.col("listings") * one_in_n >= F.col("total_listings"))


def _bloom_filter_position(num_words: Column) -> dict[str, Column]:
    """Return a match id's ``word`` index in the Bloom filter and its bit mask (``bits``) within that word."""
    hash_sql = "xxhash64(1, match_id)"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(BITS_PER_ID)
    )
    return {"word": F.pmod(F.xxhash64("match_id"), num_words), "bits": F.expr(mask_sql)}


def build_id_bloom_filter(games: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the stored match ids, as a table of its non-zero 64-bit words.

    All bits for an id are in one word, so the filter can be built with an aggregation and probed with a join,
    and never has to fit on a single machine.
    """
    num_ids = games.agg(F.approx_count_distinct("match_id")).first()[0]
    num_words = F.lit(max(1, math.ceil(num_ids / IDS_PER_WORD))).cast("bigint")
    positions = games.withColumns(_bloom_filter_position(num_words))
    return (
        positions.groupBy("word")
        .agg(F.bit_or("bits").alias("stored_bits"))
        .withColumn("words", num_words)
    )


def probe_id_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored``, which is false only if the row's match id is definitely not in the filter."""
    num_words = bloom_filter.select("words").limit(1).scalar()
    probed = df.withColumns(_bloom_filter_position(num_words)).join(
        bloom_filter.drop("words"), "word", "left"
    )
    maybe_stored = F.coalesce(F.expr("stored_bits & bits = bits"), F.lit(False))
    return probed.select(*df.columns, maybe_stored.alias("maybe_stored"))
