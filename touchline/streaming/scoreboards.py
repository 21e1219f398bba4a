"""Structured Streaming jobs over incoming scoreboards.

Stateful aggregation limits each micro-batch to the matches it updated. Only the affected divisions or
weeks are then recomputed, using the same operators as the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, SIDE_PREFIXES
from touchline.functions import ids
from touchline.operators import boards, captures, leagues, standings
from touchline.operators.skew import skew_join
from touchline.sources.partitions import PartitionedTable
from touchline.sources.storage import materialized
from touchline.sources.tables import Tables
from touchline.streaming.runtime import read_inbox_stream, run_upserts

_DIVISION_SCHEMA = "league_id string, season_nb bigint, division bigint"
_RESULTS_SCHEMA = f"{_DIVISION_SCHEMA}, game_link string, h_teamid string, v_teamid string, h_score bigint, v_score bigint"
STANDINGS_SCHEMA = f"{_DIVISION_SCHEMA}, team_id string, played bigint, goals_for bigint, goals_against bigint, points bigint, position int"
_LINK_TIMES_SCHEMA = (
    f"{_DIVISION_SCHEMA}, game_season_nb bigint, game_link string, link_at timestamp"
)
WEEK_STATUS_SCHEMA = f"{_DIVISION_SCHEMA}, game_season_nb bigint, expected bigint, seen bigint, first_at timestamp, completed_at timestamp"


def track_standings(
    spark: SparkSession, inbox_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update ``live_standings``, retracting a match result when a newer capture corrects it."""
    output_tables = Tables(spark, out_dir)
    links_table = PartitionedTable(
        output_tables,
        "link_divisions",
        f"game_link string, {_DIVISION_SCHEMA}",
        ["game_link"],
        ["game_link"],
    )
    results_table = PartitionedTable(
        output_tables,
        "live_results",
        _RESULTS_SCHEMA,
        [*DIVISION_KEY, "game_link"],
        DIVISION_KEY,
    )
    standings_table = PartitionedTable(
        output_tables, "live_standings", STANDINGS_SCHEMA, DIVISION_KEY, DIVISION_KEY
    )

    def upsert_batch(latest_boards_df: DataFrame, staging: Tables) -> None:
        # A correction can move a match to another division, so it must also be removed from the previous one.
        links_df = latest_boards_df.select("game_link", *DIVISION_KEY)
        links_table.upsert(links_df, staging)
        with materialized(
            spark,
            links_df.union(
                links_table.read(near=links_df).join(links_df, "game_link", "semi")
            ),
        ) as affected_keys_df:
            divisions_df = affected_keys_df.select(*DIVISION_KEY).distinct()
            partition_results_df = results_table.upsert(
                latest_boards_df.drop(*boards.BOARD_ORDER),
                staging,
                replacing=affected_keys_df,
            )
            standings_df = standings.build_league_table(
                skew_join(partition_results_df, divisions_df, DIVISION_KEY, "semi")
            )
            standings_table.upsert(
                standings_df.drop("wins", "draws", "losses", "home_points"),
                staging,
                replacing=divisions_df,
            )

    team_id_cols = {
        f"{prefix}_teamid": ids.team_id(f"{prefix}_team")
        for prefix in SIDE_PREFIXES.values()
    }
    valid_df = boards.with_score(
        read_inbox_stream(spark, inbox_dir, "scoreboards")
    ).withColumns(team_id_cols)
    valid_df = valid_df.filter(F.col("h_teamid") != F.col("v_teamid"))
    run_upserts(
        boards.get_latest_boards(
            valid_df, *DIVISION_KEY, *team_id_cols, "h_score", "v_score"
        ),
        upsert_batch,
        output_tables,
        standings_table.name,
        every,
    )
    return standings_table.read()


def track_week_completion(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    tables_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``week_status`` with whether and when all matches in a division's week were captured.

    Division sizes come from the ``league_requests`` table in ``tables_dir``.
    """
    output_tables = Tables(spark, out_dir)
    week_key = captures.DIVISION_WEEK_KEY
    status_table = PartitionedTable(
        output_tables, "week_status", WEEK_STATUS_SCHEMA, week_key, week_key
    )
    link_times_table = PartitionedTable(
        output_tables,
        "link_times",
        _LINK_TIMES_SCHEMA,
        [*week_key, "game_link"],
        week_key,
    )
    division_sizes_df = leagues.get_division_sizes(
        Tables(spark, tables_dir)["league_requests"]
    )

    def upsert_batch(first_seen_df: DataFrame, staging: Tables) -> None:
        weeks_df = first_seen_df.select(week_key).distinct()
        week_links_df = skew_join(
            link_times_table.upsert(first_seen_df, staging), weeks_df, week_key, "semi"
        )
        status_table.upsert(
            captures.compute_week_completion(week_links_df, division_sizes_df),
            staging,
            replacing=weeks_df,
        )

    run_upserts(
        captures.get_link_first_seen(
            read_inbox_stream(spark, inbox_dir, "scoreboards")
        ),
        upsert_batch,
        output_tables,
        status_table.name,
        every,
    )
    return status_table.read()
