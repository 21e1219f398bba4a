"""Streaming jobs that incrementally build or query the match history.

Each job processes the files added to its inbox since the last run and returns its updated result table.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import BUDGETED_BONUSES
from touchline.functions.columns import sums
from touchline.operators import budget, matches
from touchline.operators.pages import filter_accepted, filter_rejected
from touchline.operators.skew import skew_join, prefilter_by_keys
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.session import run_concurrently
from touchline.sources import storage
from touchline.sources.partitions import PartitionedTable
from touchline.sources.schemas import SCHEMAS, create_empty_df
from touchline.sources.tables import HISTORY_TABLES, Tables
from touchline.streaming.runtime import (
    read_inbox_stream,
    run_stream,
    run_batches,
    run_upserts,
)

BONUSES_PLAYED_SCHEMA = ", ".join(
    ["team_id string", *[f"{bonus} bigint" for bonus in BUDGETED_BONUSES]]
)

# Up to this many new rows per match id, a batch's join output is only a small multiple of its input.
MAX_UNSALTED_VERSIONS = 64


def ingest_arriving_pages(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    classes: PageClasses = DEFAULT_CLASSES,
    every: str | None = None,
) -> DataFrame:
    """Ingest match pages as they arrive, appending each capture exactly once to ``games`` and ``bonus``.

    Rejected pages are written to ``rejected_pages``. Returns ``ingested_captures``, the appended rows by capture.
    """
    out = Tables.for_history(spark, out_dir)

    def write_batch(facts_df: DataFrame, batch_id: int) -> None:
        accepted_df = matches.with_history_columns(filter_accepted(facts_df))
        outputs = {
            "rejected_pages": filter_rejected(facts_df),
            **dict.fromkeys([*HISTORY_TABLES, "ingested_captures"], accepted_df),
        }
        appends = [
            partial(
                out.append_once,
                table,
                df.select(SCHEMAS[table].names),
                "arriving_pages",
                batch_id,
            )
            for table, df in outputs.items()
        ]
        run_concurrently(spark, *appends)

    new_captures_df = matches.extract_page_facts(
        read_inbox_stream(spark, inbox_dir, "match_pages"), classes
    )
    run_batches(new_captures_df, write_batch, out, "arriving_pages", every)
    return out.checked_or_empty("ingested_captures")


def pair_arriving_rows(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    every: str | None = None,
    salts: int = 2,
) -> DataFrame:
    """Join the ``games`` and ``bonus`` streams on match id into ``complete_matches``.

    Each matching pair is appended once, however late either row arrives. Rows are deduplicated using streaming state
    and buffered in ``arrived_games`` and ``arrived_bonus``, which each batch scans for matching rows.

    If a batch contains many versions of one match id, the join is salted: each row gets one of ``salts`` values and is
    replicated for every salt of the other side, spreading the skewed key over ``salts ** 2`` partitions.
    """
    out = Tables(spark, out_dir)
    name = "complete_matches"
    schema = (
        create_empty_df(spark, SCHEMAS["games"])
        .join(create_empty_df(spark, SCHEMAS["bonus"]), "match_id")
        .schema
    )

    def read_deduplicated(table: str) -> DataFrame:
        return (
            read_inbox_stream(spark, inbox_dir, table)
            .dropDuplicates()
            .withColumn("source", F.lit(table))
        )

    def read_prior_batches(table: str, batch_id: int, keys_df: DataFrame) -> DataFrame:
        if batch_id == 0:
            return create_empty_df(spark, SCHEMAS[table])
        buffered_df = spark.read.schema(
            f"{SCHEMAS[table].toDDL()}, batch bigint"
        ).parquet(out.path(f"arrived_{table}"))
        return prefilter_by_keys(
            buffered_df.filter(F.col("batch") < batch_id).drop("batch"),
            keys_df.select("match_id"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        games, bonus = (
            batch_df.filter(F.col("source") == table).select(SCHEMAS[table].names)
            for table in HISTORY_TABLES
        )
        is_balanced = (
            batch_df.groupBy("match_id")
            .count()
            .filter(F.col("count") > MAX_UNSALTED_VERSIONS)
            .isEmpty()
        )
        join_rows = partial(_salted_join, salts=1 if is_balanced else salts)
        joined_new_games_df = join_rows(
            games, read_prior_batches("bonus", batch_id, games).union(bonus)
        )
        outputs = {
            name: joined_new_games_df.union(
                join_rows(read_prior_batches("games", batch_id, bonus), bonus)
            ),
            "arrived_games": games.selectExpr("*", f"{batch_id}L AS batch"),
            "arrived_bonus": bonus.selectExpr("*", f"{batch_id}L AS batch"),
        }
        run_concurrently(
            spark,
            *[
                partial(out.append_once, table, df, name, batch_id)
                for table, df in outputs.items()
            ],
        )

    storage.make_folder(spark, out.path(name))
    run_batches(
        read_deduplicated("games").unionByName(
            read_deduplicated("bonus"), allowMissingColumns=True
        ),
        write_batch,
        out,
        name,
        every,
    )
    return spark.read.schema(schema).parquet(out.path(name))


def _salted_join(games: DataFrame, bonus: DataFrame, salts: int) -> DataFrame:
    """Join on match id, salting both sides to spread each key over ``salts ** 2`` salt combinations."""

    def add_salt_columns(df: DataFrame, table: str, other_table: str) -> DataFrame:
        salt_expr = f"pmod(hash(*), {salts})"
        explode_expr = f"explode(sequence(0, {salts - 1}))"
        return df.selectExpr(
            "*", f"{salt_expr} AS {table}_salt", f"{explode_expr} AS {other_table}_salt"
        )

    # Hint a sort-merge join: bonus counts compress so well that Spark would otherwise broadcast a million rows.
    salt_cols = ["games_salt", "bonus_salt"]
    salted_bonus_df = add_salt_columns(bonus, "bonus", "games").hint("merge")
    return skew_join(
        add_salt_columns(games, "games", "bonus"),
        salted_bonus_df,
        ["match_id", *salt_cols],
    ).drop(*salt_cols)


def track_remaining_bonuses(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    tables_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update ``bonuses_played`` as ``bonus`` rows arrive, and return the remaining bonuses of the requested teams.

    ``games``, ``team_requests`` and ``bonus_rules`` are read from ``tables_dir``. The team ids in ``games`` are copied to
    a lookup table partitioned by division and rebuilt when ``games`` changes. Each batch reads only the partitions it needs.
    """
    tables = Tables(spark, tables_dir)
    out = Tables(spark, out_dir)
    totals = PartitionedTable(
        out, "bonuses_played", BONUSES_PLAYED_SCHEMA, ["team_id"], ["team_id"]
    )
    match_teams = _match_teams(tables, out)

    def upsert_totals(bonus: DataFrame, staging: Tables) -> None:
        with storage.materialized(
            spark, budget.bonuses_played(match_teams.read(near=bonus), bonus)
        ) as delta_df:
            existing_df = totals.read(near=delta_df).join(delta_df, "team_id", "semi")
            totals.upsert(
                delta_df.unionByName(existing_df)
                .groupBy("team_id")
                .agg(*sums(BUDGETED_BONUSES)),
                staging,
                replacing=delta_df,
            )

    run_upserts(
        read_inbox_stream(spark, inbox_dir, "bonus"),
        upsert_totals,
        out,
        totals.name,
        every,
    )
    return budget.compute_remaining_bonuses(
        budget.filter_valid_requests(tables["team_requests"]),
        totals.read(),
        tables["bonus_rules"],
    )


def _match_teams(tables: Tables, out: Tables) -> PartitionedTable:
    """Return the match-to-teams lookup table, cached in ``out`` under a fingerprint of the ``games`` input files."""
    spark = out.spark
    games = tables["games"].select("match_id", "h_teamid", "v_teamid")
    # Files in a table folder are immutable, but a single-file table may be replaced under the same name.
    path = tables.path("games")
    fingerprint = (
        storage.get_modification_time(spark, path)
        if storage.is_file(spark, path)
        else None
    ), sorted(games.inputFiles())
    cache = storage.VersionedFolder(
        spark,
        f"{out.folder}/_match_teams/{hashlib.sha256(str(fingerprint).encode()).hexdigest()}",
    )

    def get_lookup_table(folder: str) -> PartitionedTable:
        division_expr = "substring_index(match_id, '_', 3)"
        return PartitionedTable(
            Tables(spark, folder),
            "match_teams",
            games.schema.toDDL(),
            [],
            [division_expr],
        )

    return get_lookup_table(
        cache.write_once(
            0,
            lambda folder: get_lookup_table(folder).write(games, Tables(spark, folder)),
        )
    )
