"""Jobs that update, repair, compact or migrate an existing history.

If ``history_dir`` is given, a job modifies that history in place. Otherwise it leaves the history in
``data_dir`` unchanged and works on a copy in a new folder on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, FIXTURE_KEY, ACTIVE_RULE_SET
from touchline.errors import (
    SchemaMismatchError,
    IncompleteWriteError,
    raise_if_any_rows,
)
from touchline.operators import audits, budget, matches, merging, schedules
from touchline.operators.pages import filter_accepted
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import repartition_unless_skewed
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.plans.budget import remaining_bonuses
from touchline.plans.ingestion import build_league_batch
from touchline.plans.inputs import (
    bonuses_played,
    parse_and_validate_captures,
    validate_team_requests,
)
from touchline.session import run_concurrently
from touchline.sources.schemas import BONUS_COLUMNS, SCHEMAS
from touchline.sources.storage import require_existing_path, make_folder, materialize
from touchline.sources.tables import HISTORY_TABLES, Tables


def _prepare_history(
    spark: SparkSession, data_dir: str, history_dir: str | None
) -> Tables:
    """Return the validated target history, creating either of its tables if missing."""
    history = Tables.for_history(spark, history_dir)
    source = Tables(spark, history_dir or data_dir)
    if not all(map(history.has, HISTORY_TABLES)):
        tables = zip(HISTORY_TABLES, source.checked_history(or_empty=True))
        history.create(**{name: df for name, df in tables if not history.has(name)})
    return history


def _prepare_history_and_pages(
    spark: SparkSession, data_dir: str, history_dir: str | None, classes: PageClasses
) -> tuple[Tables, DataFrame, DataFrame]:
    """Prepare the history and parse pages concurrently. Returns the history and the accepted and rejected pages."""
    history, (captures, rejects) = run_concurrently(
        spark,
        lambda: _prepare_history(spark, data_dir, history_dir),
        lambda: parse_and_validate_captures(Tables(spark, data_dir).pages(), classes),
    )
    return history, captures, rejects


def _filter_unreported_captures(
    history: Tables, **reports: DataFrame
) -> dict[str, DataFrame]:
    return {
        name: history.unreported(name, captures) for name, captures in reports.items()
    }


def append_history(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Append all accepted pages to the history without deduplicating or replacing existing rows.

    Returns control totals per match id from the written tables.
    """
    history, captures, rejects = _prepare_history_and_pages(
        spark, data_dir, history_dir, classes
    )
    history.append_matches(captures, rejected_pages=rejects)
    return audits.compute_control_totals(
        history["games"], history["bonus"], added=captures
    )


def ingest_new_matches(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Append only matches that are not already stored, so rerunning a batch is idempotent.

    Returns the action taken on each accepted capture. Captures whose match id belongs to another match
    are written to ``conflicting_captures``.
    """
    history, captures, rejects = _prepare_history_and_pages(
        spark, data_dir, history_dir, classes
    )
    actions = materialize(
        merging.assign_insert_actions(captures, history["games"], history["bonus"])
    )
    conflicts = actions.filter("action = 'conflict'").drop("action")
    reports = _filter_unreported_captures(
        history, rejected_pages=rejects, conflicting_captures=conflicts
    )
    history.append_matches(actions.filter("action = 'inserted'"), **reports)
    return actions.select("capture_id", "match_id", "action")


def upsert_recaptured_matches(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Upsert the latest capture of each match, replacing all of its stored versions.

    Only files containing those matches are rewritten, and an interruption loses no data. Captures whose match id
    maps to multiple fixtures are written to ``ambiguous_captures``. Returns the merged ``games`` rows.
    """
    history, replacements = _stage_upsert(spark, data_dir, history_dir, classes)
    history.finish_write()
    return merging.build_upsert_report(history["games"], history["bonus"], replacements)


def _stage_upsert(
    spark: SparkSession, data_dir: str, history_dir: str | None, classes: PageClasses
) -> tuple[Tables, DataFrame]:
    """Stage an upsert without committing it. Returns the history and the matches to upsert."""
    history, captures, rejects = _prepare_history_and_pages(
        spark, data_dir, history_dir, classes
    )
    actions = materialize(merging.assign_upsert_actions(captures, history["games"]))
    ambiguous = captures.join(
        actions.filter("action = 'ambiguous'"), "match_id", "semi"
    )
    replacements = actions.filter("action != 'ambiguous'")
    reports = _filter_unreported_captures(
        history, rejected_pages=rejects, ambiguous_captures=ambiguous
    )
    history.stage_replacement(replacements, **reports)
    return history, replacements


def finish_history_write(spark: SparkSession, history_dir: str) -> DataFrame:
    """Complete an interrupted append or upsert from its staged data and return the names of the changed tables."""
    changed_tables = Tables(
        spark, require_existing_path(spark, history_dir)
    ).finish_write()
    return spark.createDataFrame([(name,) for name in changed_tables], "table string")


def answer_during_upsert(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Simulate querying the remaining bonuses before, during and after an upsert to a copy of the history.

    The upsert is interrupted after its first change to ``games`` or ``bonus``, then completed from its staged data.
    ``remaining_stopped`` is null if ``remaining_bonuses`` rejected the partially written history.
    """
    history, _ = _stage_upsert(spark, data_dir, None, classes)

    def query_remaining(column_name: str, history_dir: str) -> DataFrame:
        remaining = remaining_bonuses(spark, data_dir, history_dir=history_dir)
        return remaining.select(
            "request_id", "team_id", "bonus", F.col("remaining").alias(column_name)
        )

    before = query_remaining("remaining_before", data_dir)
    next(
        (table for table in history.finishing_steps() if table in HISTORY_TABLES), None
    )
    try:
        comparison = before.join(
            materialize(query_remaining("remaining_stopped", history.folder)),
            before.columns[:3],
        )
    except IncompleteWriteError:
        comparison = before.withColumn("remaining_stopped", F.lit(None).cast("bigint"))
    finish_history_write(spark, history.folder)
    return comparison.join(
        query_remaining("remaining_after", history.folder), before.columns[:3]
    )


def repair_orphan_games(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Backfill the ``bonus`` rows that interrupted runs never wrote, using pages saved since.

    Returns every match id that had no ``bonus`` row, with its status. Those that could not be repaired are
    also written to ``remaining_orphans``.
    """
    history = _prepare_history(spark, data_dir, history_dir)
    orphans = materialize(
        merging.find_orphan_matches(history["games"], history["bonus"])
    )
    pages = merging.filter_orphan_pages(Tables(spark, data_dir).pages(), orphans)
    repairs = materialize(
        merging.resolve_orphan_repairs(
            orphans, filter_accepted(matches.history_rows_from_pages(pages, classes))
        )
    )
    remaining_orphans = repairs.filter("status != 'repaired'").select(
        "match_id", "games_rows", "status"
    )
    history.append(
        bonus=repairs.filter("status = 'repaired'").select(BONUS_COLUMNS),
        remaining_orphans=remaining_orphans.withColumn(
            "checked_at", F.current_timestamp()
        ),
    )
    return repairs


def refresh_remaining_bonuses(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
    rule_set: str = ACTIVE_RULE_SET,
    strict: bool = False,
) -> DataFrame:
    """Run the weekly refresh: ingest the requested weeks into the history, then recompute remaining bonuses.

    Returns the remaining bonuses before and after ingestion for each valid team request. Excluded records are
    reported alongside the history, as in ``ingest_leagues`` and ``remaining_bonuses``.
    """
    tables = Tables(spark, data_dir)
    requests, invalid_requests = validate_team_requests(tables["team_requests"], strict)

    def prepare_history_and_counts() -> tuple[Tables, DataFrame]:
        history = _prepare_history(spark, data_dir, history_dir)
        # Materialize before the append: within one plan, Spark would treat both reads of this folder as identical.
        return history, materialize(bonuses_played(history))

    (history, played_before), (rows, reports) = run_concurrently(
        spark,
        prepare_history_and_counts,
        lambda: build_league_batch(tables["league_requests"], tables, classes, strict),
    )
    history.append_matches(rows, invalid_requests=invalid_requests, **reports)
    played_after = bonuses_played(history)
    return budget.compare_remaining_bonuses(
        requests, played_before, played_after, tables["bonus_rules"], rule_set
    )


def repair_match_weeks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of ``games`` with each match in the published ``fixture_list`` assigned to its scheduled week.

    No rows are added or dropped. Returns each fixture in the copy, with its reassigned rows and their original weeks.
    """
    source = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    games = source.checked("games")
    schedule = materialize(schedules.get_scheduled_pairings(source["fixture_list"]))
    (corrected,) = out.create(games=schedules.with_scheduled_weeks(games, schedule))
    return schedules.summarize_week_changes(games, corrected, schedule)


def compact_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history into a new folder with exactly one row per match id in each table.

    Rows whose id is missing from the other table or has conflicting versions are written to ``quarantined_games``
    and ``quarantined_bonus`` with the reason. Returns the retained matches, read back from the new tables.
    """
    source = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    games, bonus = source.checked_history()
    classified = materialize(
        merging.classify_for_compaction(games, bonus, bucketed=bool(source.n_buckets))
    )
    valid_matches = classified.filter("reason IS NULL")
    reasons = classified.filter("reason IS NOT NULL").select("match_id", "reason")
    out.create(
        games=valid_matches.select(*games.columns),
        bonus=valid_matches.select(*bonus.columns),
        quarantined_games=games.join(reasons, "match_id"),
        quarantined_bonus=bonus.join(reasons, "match_id"),
    )
    return out["games"].join(out["bonus"], "match_id")


def bucket_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Copy the history to a folder with both tables bucketed by match id. Later writes preserve the bucketing.

    Jobs can then join the tables without shuffling either. Each bucket is read by one task, so choose a bucket count
    that allows for growth (default: the shuffle partition count), and compact the history first if it is heavily
    skewed towards one id. Returns control totals per match id from the new tables.
    """
    source = Tables(spark, data_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = dict(zip(HISTORY_TABLES, source.checked_history(or_empty=True)))
    out = Tables.for_bucketed_history(spark, out_dir, buckets)
    out.append_together(**tables)
    for name in HISTORY_TABLES:
        make_folder(spark, out.path(name))
    return audits.compute_control_totals(*out.history())


def answer_from_bucketed_history(
    spark: SparkSession, data_dir: str, buckets: int = 0
) -> DataFrame:
    """Bucket a copy of the history, append the saved pages, and return each requested team's remaining bonuses."""
    folder = Tables.for_output(spark, None).folder
    bucket_history(spark, data_dir, folder, buckets)
    append_history(spark, data_dir, folder)
    return remaining_bonuses(spark, data_dir, history_dir=folder)


def rekey_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the history to ``teams`` and ``matches`` tables keyed on their full natural keys.

    A team key includes the division, and a match key includes the week and both full team names. Returns the
    ``key_map`` table, which maps the old ids to the new keys.
    """
    out = Tables.for_output(spark, out_dir)
    games, _ = repartition_unless_skewed(Tables(spark, data_dir)["games"], DIVISION_KEY)
    (key_map,) = out.create(key_map=merging.build_key_map(games))
    by_division, _ = repartition_unless_skewed(key_map, DIVISION_KEY)
    teams, written_matches = out.create(
        teams=merging.keyed_teams(key_map),
        matches=merging.aggregate_by_match_key(by_division),
    )
    unknown_teams = merging.find_unknown_teams(written_matches, teams)
    if not unknown_teams.isEmpty():
        dangling_refs = unpivot_sides(written_matches).join(
            unknown_teams, "team_key", "semi"
        )
        raise_if_any_rows(
            dangling_refs.select("match_key", "team_key"),
            "A match refers to a team that was not written",
        )
    return key_map.select(
        "match_id", *FIXTURE_KEY, "games_rows", "match_key", "h_team_key", "v_team_key"
    )


def import_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import ``games`` and ``bonus`` files written by another tool as tables that support appends.

    Columns are matched by position and type, so their names may differ. Single files are rewritten as
    folders. Returns control totals per match id from the new tables.
    """
    source = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    source_tables = {
        name: spark.read.parquet(source.path(name)) for name in HISTORY_TABLES
    }
    for name, df in source_tables.items():
        if [field.dataType for field in df.schema] != [
            field.dataType for field in SCHEMAS[name]
        ]:
            raise SchemaMismatchError(
                f"{source.path(name)} is not laid out as {SCHEMAS[name].simpleString()}"
            )
    renamed = {
        name: df.toDF(*SCHEMAS[name].names) for name, df in source_tables.items()
    }
    return audits.compute_control_totals(*out.create(**renamed))
