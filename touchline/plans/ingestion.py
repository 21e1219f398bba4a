"""Jobs that ingest pages or extracted scoreboards into the ``games`` and ``bonus`` tables.

Each job parses its input once, materializes it on shared storage and validates it before writing to either table.
Tables are written to ``out_dir`` (default: a new folder on shared storage) and created if they do not exist.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, WEEK_COLUMN
from touchline.errors import raise_if_any_rows
from touchline.operators import audits, leagues, matches
from touchline.operators.pages import filter_accepted, filter_rejected
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.plans.inputs import resolve_requested_slots, parse_and_validate_captures
from touchline.sources.schemas import MATCH_COLUMNS, QUARANTINE_COLUMNS, SCHEMAS
from touchline.sources.storage import VersionedFolder, materialize
from touchline.sources.tables import HISTORY_TABLES, Tables

log = logging.getLogger(__name__)


def ingest_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
    strict: bool = False,
) -> DataFrame:
    """Parse saved match pages and append the resulting rows to ``games`` and ``bonus``.

    Returns the appended rows, one per accepted capture. Rejected pages are written to ``rejected_pages`` with the
    rejection reason. With ``strict``, any rejected page fails the run and nothing is written.
    """
    out = Tables.for_history(spark, out_dir)
    captures, rejects = parse_and_validate_captures(
        Tables(spark, data_dir).pages(), classes, strict
    )
    out.append_matches(captures, rejected_pages=rejects)
    return captures.select("capture_id", *MATCH_COLUMNS)


def ingest_leagues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
    strict: bool = False,
    requests_dir: str | None = None,
) -> DataFrame:
    """Ingest all matches for the weeks in ``league_requests``, which is read from ``requests_dir`` if given.

    Each slot is resolved to a link on the week's latest results page, then to the latest capture of that link.
    Pages are parsed without being shuffled. League, season, division and week come from the request. Returns
    the appended rows, and writes ``missing_slots``, ``rejected_pages`` and ``finished_weeks``.
    """
    tables = Tables(spark, data_dir)
    out = Tables.for_history(spark, out_dir)
    rows, reports = build_league_batch(
        Tables(spark, requests_dir or data_dir)["league_requests"],
        tables,
        classes,
        strict,
    )
    out.append_matches(rows, **reports)
    return rows


def build_league_batch(
    requests: DataFrame, tables: Tables, classes: PageClasses, strict: bool
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the validated matches and reports for the league requests, without appending them to the history."""
    slots = materialize(
        resolve_requested_slots(
            requests, tables.pages("result_pages"), tables["match_pages"], classes
        )
    )
    return build_batch_from_slots(
        requests,
        slots,
        *parse_and_validate_captures(tables.pages(), classes, strict, only=slots),
    )


def build_batch_from_slots(
    requests: DataFrame, slots: DataFrame, captures: DataFrame, rejects: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Like :func:`build_league_batch`, starting from resolved slots and their accepted and rejected pages."""
    facts = captures.select("capture_id", *matches.FACT_COLUMNS)
    ingested = slots.select(
        "request_id", "slot", "capture_id", *DIVISION_KEY, "matchweek"
    ).join(facts, "capture_id")
    rows = matches.with_history_columns(
        ingested.withColumnRenamed("matchweek", WEEK_COLUMN)
    )
    reports = {
        "rejected_pages": rejects,
        "missing_slots": slots.filter("status != 'found'").drop("capture_id"),
        "finished_weeks": leagues.finished_weeks(requests, slots, ingested),
    }
    return rows.select("request_id", "slot", "capture_id", *MATCH_COLUMNS), reports


def ingest_extracted_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build ``games`` and ``bonus`` rows from extracted scoreboards, scorers and cards, and append them.

    Returns the appended rows, one per accepted scoreboard. A scoreboard with a missing team name, an unparseable
    score or an unknown card is written to ``rejected_boards``, or fails a ``strict`` run.
    """
    tables = Tables(spark, data_dir)
    out = Tables.for_history(spark, out_dir)
    batch = materialize(
        matches.extract_board_facts(
            tables["scoreboards"], tables["scorers"], tables["bonus_cards"]
        )
    )
    if strict:
        raise_if_any_rows(
            filter_rejected(batch).select(
                "board_id", "game_link", *matches.VALIDATION_COLUMNS
            ),
            "Rejected scoreboard",
        )
    rows = matches.with_history_columns(filter_accepted(batch))
    out.append_matches(
        rows,
        rejected_boards=filter_rejected(batch).select(
            *SCHEMAS["scoreboards"].names, *matches.VALIDATION_COLUMNS
        ),
    )
    return rows.select("board_id", *MATCH_COLUMNS)


def run_resumable_ingestion(
    pages: DataFrame,
    out: Tables,
    run_name: str,
    batches: int,
    classes: PageClasses = DEFAULT_CLASSES,
) -> Iterator[tuple[int, str]]:
    """Ingest pages in batches, skipping completed writes and yielding ``(batch, table)`` after each new one.

    Parsed pages and progress are checkpointed in the output folder under ``run_name``. Rerunning with the same
    name resumes from any point of failure without reparsing, and appends only the missing rows.
    """
    batched = matches.extract_page_facts(pages, classes).withColumn(
        "batch", F.pmod(F.hash("capture_id"), F.lit(batches))
    )
    checkpoint = VersionedFolder(out.spark, f"{out.folder}/_batches/{run_name}/parsed")
    parsed_dir = checkpoint.write_once(0, batched.write.partitionBy("batch").parquet)
    parsed = out.spark.read.schema(batched.schema).parquet(parsed_dir)

    out.append_once(
        "rejected_pages",
        filter_rejected(parsed).select(QUARANTINE_COLUMNS),
        run_name,
        0,
    )
    rows = matches.with_history_columns(filter_accepted(parsed))
    # Reuse the first attempt's batches, even if a retry requests a different batch count.
    last_batch = parsed.agg(F.max("batch")).first()[0] or 0
    for batch in range(last_batch + 1):
        for table in HISTORY_TABLES:
            batch_rows = rows.filter(F.col("batch") == batch).select(
                SCHEMAS[table].names
            )
            if out.append_once(table, batch_rows, run_name, batch):
                yield batch, table


def ingest_in_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_name: str,
    classes: PageClasses = DEFAULT_CLASSES,
    batches: int = 2,
) -> DataFrame:
    """Ingest saved match pages in batches, so an interrupted run can resume without data loss or duplicates.

    Pass the same ``run_name`` to resume a run, or a new one for new pages. Returns control totals per match id from
    the written tables.
    """
    out = Tables.for_history(spark, out_dir)
    for batch, table in run_resumable_ingestion(
        Tables(spark, data_dir).pages(), out, run_name, batches, classes
    ):
        log.info("Appended batch %d to %s", batch, table)
    return audits.compute_control_totals(out["games"], out["bonus"])


def restart_stopped_ingest(
    spark: SparkSession,
    data_dir: str,
    classes: PageClasses = DEFAULT_CLASSES,
    batches: int = 2,
) -> DataFrame:
    """Simulate recovery: interrupt an ingestion between its two table writes, then resume from the checkpoint.

    The first attempt stops after writing the last batch to ``games`` but before writing it to ``bonus``. The
    returned control totals equal those of an uninterrupted run.
    """
    out = Tables.for_history(spark, None)
    for completed_write in run_resumable_ingestion(
        Tables(spark, data_dir).pages(), out, "rehearsal", batches, classes
    ):
        if completed_write == (batches - 1, "games"):
            break
    return ingest_in_batches(spark, data_dir, out.folder, "rehearsal", classes, batches)
