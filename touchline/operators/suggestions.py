"""Fuzzy matching of mistyped team names against stored team ids.

An open league has too many teams to compare each one with every request. Each stored id is therefore split into
segments and indexed by ``max_edits + 1`` of them: after any allowed edits, at least one remains intact and near its
original position (based on Pass-Join; Li, Deng, Wang and Feng, 2011). Only ids that share such a segment are compared.
Each id is indexed by its rarest segments, so a common prefix or suffix indexes only ids with no rarer alternative.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import SEASON_KEY
from touchline.functions import ids
from touchline.operators.budget import filter_named_requests
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import skew_join
from touchline.sources.storage import materialize

# Target characters per segment. Segments are shorter if an id would otherwise have too few.
SEGMENT_LENGTH = 3

# Approximate limit on the stored ids that a probe is compared with in one shard.
IDS_PER_SHARD = 2_000

# Stored ids with the same length and the same skipped prefix length have the same segment boundaries.
_BLOCKING_KEY = [*SEASON_KEY, "length", "skip"]


def suggest_teams(
    team_requests: DataFrame, games: DataFrame, max_edits: int = 3
) -> DataFrame:
    """For each request whose team is not stored, suggest the nearest id in its league season, ignoring case."""
    stored_teams = materialize(
        unpivot_sides(games).select(*SEASON_KEY, "team_id").distinct()
    )
    unmatched = materialize(
        skew_join(
            filter_named_requests(team_requests),
            stored_teams.select("team_id"),
            ["team_id"],
            "anti",
        )
    )
    candidates = skew_join(
        stored_teams, unmatched.select(*SEASON_KEY).distinct(), SEASON_KEY, "semi"
    )
    nearest = _find_nearest_ids(
        unmatched.select(*SEASON_KEY, "team_id").distinct(), candidates, max_edits
    )
    suggested = skew_join(unmatched, nearest, [*SEASON_KEY, "team_id"], "left")
    return suggested.select("request_id", "team_id", "suggested_id", "distance")


def _segment_sql(column: str, n_segments: str, shift: str = "0") -> str:
    """Build SQL for segment ``part`` of ``column``, using the row's ``length`` and ``skip``, offset by ``shift``."""
    start, end = (
        f"(length - skip) * ({part}) div {n_segments}" for part in ("part", "part + 1")
    )
    return f"substr({column}, int(skip + {start} + {shift} + 1), int({end} - {start}))"


def _char_bitmask_sql(column: str) -> str:
    """Build SQL for a bitmask of the characters after the skipped prefix. An edit sets and clears at most one bit each."""
    chars_sql = f"split(substr({column}, skip + 1), '')"
    return f"aggregate({chars_sql}, 0L, (bits, letter) -> bits | if(letter = '', 0, shiftleft(1L, ascii(letter))))"


def _find_nearest_ids(
    requested_teams: DataFrame, stored_teams: DataFrame, max_edits: int
) -> DataFrame:
    n_segments = f"greatest((length - skip) div {SEGMENT_LENGTH}, {max_edits + 1})"
    explode_segments_sql = f"explode(sequence(0, {n_segments} - 1)) AS part"
    bucket_template = f"xxhash64({', '.join(_BLOCKING_KEY)}, part, {{piece}}) AS bucket"

    # Skip the prefix shared by all ids in a season: it adds no edit distance, and its segments would match every id.
    lowercase_id = F.lower("team_id")
    prefix = F.lower(ids.season_prefix())
    prefix_length = F.when(lowercase_id.startswith(prefix), F.length(prefix)).otherwise(
        0
    )
    segments = materialize(
        stored_teams.withColumns(
            {
                "known": lowercase_id,
                "length": F.length(lowercase_id),
                "skip": prefix_length,
            }
        )
        .selectExpr(
            *_BLOCKING_KEY,
            "team_id AS suggested_id",
            "known",
            f"{_char_bitmask_sql('known')} AS known_letters",
        )
        .selectExpr("*", explode_segments_sql)
        .selectExpr(
            "*", bucket_template.format(piece=_segment_sql("known", n_segments))
        )
    )
    segments_with_counts = skew_join(
        segments, segments.groupBy("bucket").count(), ["bucket"]
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy(*SEASON_KEY, "suggested_id").orderBy("count", "part")
    )
    index = materialize(
        segments_with_counts.withColumn("rarity", rarity_rank).filter(
            F.col("rarity") <= max_edits + 1
        )
    )

    # Edits before an intact segment shift it, and edits after it account for the rest of the length difference.
    shifts_sql = f"filter(sequence(-{max_edits}, {max_edits}), shift -> abs(shift) + abs(surplus - shift) <= {max_edits})"
    candidate_lengths = requested_teams.selectExpr(
        "*",
        "lower(team_id) AS typed",
        f"explode(sequence(-{max_edits}, {max_edits})) AS surplus",
    ).withColumn("length", F.length("typed") - F.col("surplus"))
    probes = (
        skew_join(
            candidate_lengths,
            index.select(*_BLOCKING_KEY).distinct(),
            [*SEASON_KEY, "length"],
        )
        .selectExpr("*", f"{_char_bitmask_sql('typed')} AS typed_letters")
        .selectExpr("*", explode_segments_sql)
        .selectExpr("*", f"explode({shifts_sql}) AS shift")
        .selectExpr(
            *SEASON_KEY,
            "team_id",
            "typed",
            "typed_letters",
            bucket_template.format(piece=_segment_sql("typed", n_segments, "shift")),
        )
    )

    # Salt buckets that are still large, splitting them into shards that are spread across tasks.
    shard_counts = index.groupBy("bucket").agg(
        F.expr(f"count(*) div {IDS_PER_SHARD} + 1 AS shards")
    )
    sharded_index = skew_join(index, shard_counts, ["bucket"]).withColumn(
        "shard", F.pmod(F.xxhash64("suggested_id"), "shards")
    )
    return (
        skew_join(probes, shard_counts, ["bucket"])
        .selectExpr(*probes.columns, "explode(sequence(0, shards - 1)) AS shard")
        .join(sharded_index, ["bucket", "shard", *SEASON_KEY])
        .filter(f"bit_count(typed_letters & ~known_letters) <= {max_edits}")
        .filter(f"bit_count(known_letters & ~typed_letters) <= {max_edits}")
        .withColumn("distance", F.levenshtein("typed", "known", max_edits))
        .filter("distance >= 0")
        .groupBy(*SEASON_KEY, "team_id")
        .agg(F.min(F.struct("distance", "suggested_id")).alias("nearest"))
        .select(*SEASON_KEY, "team_id", "nearest.*")
    )
