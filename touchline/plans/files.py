"""Jobs that bootstrap from a rules file, settings files or arguments, and saved HTML files.

See ``sources/settings.py`` for the settings file format and ``sources/page_folder.py`` for the page folder layout.
"""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession

from touchline.domain import DIVISION_KEY, ACTIVE_RULE_SET
from touchline.errors import raise_if_any_rows
from touchline.operators import allowances, budget, leagues
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.plans.ingestion import build_league_batch, build_batch_from_slots
from touchline.plans.inputs import (
    bonuses_played,
    resolve_requested_slots,
    parse_and_validate_captures,
    validate_team_requests,
)
from touchline.session import run_concurrently
from touchline.sources import addresses, page_folder, settings, storage
from touchline.sources.page_folder import MATCH_PAGES, RESULT_PAGES
from touchline.sources.schemas import MATCH_COLUMNS, create_df_from_rows
from touchline.sources.tables import Tables

log = logging.getLogger(__name__)


def load_rules_file(
    spark: SparkSession, rules_file: str, out_dir: str, rule_set: str = ACTIVE_RULE_SET
) -> DataFrame:
    """Append a JSON rules file to ``bonus_rules`` as a new rule set and return its allowances."""
    out = Tables(spark, out_dir)
    rules = _load_validated_rules(spark, rules_file, rule_set)
    existing = out.checked_or_empty("bonus_rules").select("rule_set")
    raise_if_any_rows(
        existing.filter(existing.rule_set == rule_set),
        "A rule set of that name is loaded already",
    )
    out.append(bonus_rules=rules)
    return allowances.parse_allowances(rules)


def ingest_page_file(
    spark: SparkSession,
    page_file: str,
    league_id: str,
    season_nb: int,
    division: int,
    week: int,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Append the match in a saved HTML file to ``games`` and ``bonus``. An invalid file fails the run."""
    addresses.resolve_executor_location(spark, page_file)
    folder, file_name = posixpath.split(
        storage.qualify_path(spark, storage.require_existing_path(spark, page_file))
    )
    metadata = {
        "league_id": league_id,
        "season_nb": season_nb,
        "division": division,
        "game_season_nb": week,
    }
    manifest = page_folder.fill_manifest_defaults(
        create_df_from_rows(spark, "manifest", metadata | {"file_name": file_name})
    )
    out = Tables.for_history(spark, out_dir)
    captures, _ = parse_and_validate_captures(
        page_folder.read_pages(manifest, folder), classes, strict=True
    )
    raise_if_any_rows(
        manifest.join(captures, "capture_id", "anti").select("file_name"), "Empty page"
    )
    out.append_matches(captures)
    return captures.select(MATCH_COLUMNS)


def ingest_one_league(
    spark: SparkSession,
    data_dir: str,
    league_id: str,
    season_nb: int,
    division: int,
    nb_players: int,
    matchweeks: list[int] | None = None,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Ingest the given weeks of one division (default: all captured weeks), as ``ingest_leagues`` does."""
    request = _build_league_request(
        spark, league_id, season_nb, division, nb_players, matchweeks
    )
    return _ingest_requested_matches(request, data_dir, out_dir, classes)


def ingest_league_settings(
    spark: SparkSession,
    data_dir: str,
    settings_path: str,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Ingest the leagues requested in a settings file, as ``ingest_leagues`` does."""
    return _ingest_requested_matches(
        _read_league_requests(spark, settings_path), data_dir, out_dir, classes
    )


def ingest_saved_league(
    spark: SparkSession,
    pages_dir: str,
    league_id: str,
    season_nb: int,
    division: int,
    nb_players: int,
    matchweeks: list[int] | None = None,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
    strict: bool = False,
) -> DataFrame:
    """Like ``ingest_saved_leagues``, for a single division specified by arguments. Defaults to all saved weeks."""
    request = _build_league_request(
        spark, league_id, season_nb, division, nb_players, matchweeks
    )
    return _ingest_saved_pages(request, pages_dir, out_dir, classes, strict).drop(
        "request_id"
    )


def ingest_saved_leagues(
    spark: SparkSession,
    pages_dir: str,
    settings_path: str,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
    strict: bool = False,
) -> DataFrame:
    """Ingest the leagues requested in settings files from saved results and match pages, without input tables.

    Slots are resolved as in ``ingest_leagues``, and only the files they reference are read. A manifest entry whose file
    is missing has no HTML and is listed in ``absent_files`` alongside the other reports. Returns, per request and week,
    the number of slots missing a results page, link or capture, the rejected and ingested counts, and the goal and card
    totals of the ingested matches. An unreadable folder fails the run before anything is written.
    """
    return _ingest_saved_pages(
        _read_league_requests(spark, settings_path), pages_dir, out_dir, classes, strict
    )


def import_result_pages(
    spark: SparkSession, pages_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder's saved results pages, with their ordered links, into a ``result_pages`` table in ``out_dir``."""
    manifest = page_folder.read_manifest(Tables(spark, pages_dir), RESULT_PAGES)
    pages = page_folder.load_page_table(manifest, pages_dir, RESULT_PAGES)
    return Tables.for_output(spark, out_dir).create(result_pages=pages)[0]


def ingest_leagues_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export results pages, match pages and league requests to plain files, then ingest from those files only."""
    tables = Tables(spark, data_dir)
    exported = Tables(spark, storage.generate_temp_path(spark, "files"))
    empty_team_requests = create_df_from_rows(spark, "team_requests")
    # The writers share a session, so the first to finish must not reset the Arrow batch size while the other runs.
    with page_folder.limit_arrow_batch_size(spark):
        run_concurrently(
            spark,
            lambda: page_folder.write_pages(tables.pages(), exported),
            lambda: page_folder.write_pages(
                tables.pages("result_pages"), exported, RESULT_PAGES
            ),
            lambda: settings.write_settings(
                tables["league_requests"],
                empty_team_requests,
                f"{exported.folder}/settings",
            ),
        )
    return ingest_saved_leagues(
        spark, exported.folder, f"{exported.folder}/settings", out_dir
    )


def answer_from_files(
    spark: SparkSession,
    pages_dir: str,
    rules_file: str,
    settings_path: str,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Ingest a folder of saved pages and return the remaining bonuses for each team in the settings files.

    Appends the matches to the history in ``out_dir`` and writes ``missing_pages``, ``rejected_pages``,
    ``invalid_settings`` and ``invalid_requests`` alongside it.
    """
    parsed_settings = settings.read_settings(spark, settings_path)
    requests, invalid_requests = validate_team_requests(
        parsed_settings["team_requests"]
    )
    reports = {
        "invalid_requests": invalid_requests,
        "invalid_settings": parsed_settings["invalid_settings"],
    }
    return _compute_remaining_bonuses(
        requests, pages_dir, rules_file, out_dir, classes, reports
    )


def answer_team_from_files(
    spark: SparkSession,
    pages_dir: str,
    rules_file: str,
    league_id: str,
    season_nb: int,
    team_name: str,
    nb_players: int,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Like ``answer_from_files``, for a single team specified by arguments."""
    request_row = {
        "league_id": league_id,
        "season_nb": season_nb,
        "team_name": team_name,
        "nb_players": nb_players,
    }
    request, _ = validate_team_requests(
        create_df_from_rows(spark, "team_requests", request_row), strict=True
    )
    return _compute_remaining_bonuses(
        request, pages_dir, rules_file, out_dir, classes, {}
    ).drop("request_id")


def first_run_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a first run: export pages, rules and team requests to files and compute remaining bonuses from them."""
    tables = Tables(spark, data_dir)
    folder = storage.generate_temp_path(spark, "files")
    rules = tables["bonus_rules"]
    active_rules = rules.filter(rules.rule_set == ACTIVE_RULE_SET).first()
    storage.write_text(
        spark, f"{folder}/rules.json", active_rules.rules_json if active_rules else "{}"
    )
    empty_league_requests = create_df_from_rows(spark, "league_requests")
    run_concurrently(
        spark,
        lambda: page_folder.write_pages(tables.pages(), Tables(spark, folder)),
        lambda: settings.write_settings(
            empty_league_requests, tables["team_requests"], f"{folder}/settings"
        ),
    )
    return answer_from_files(
        spark, folder, f"{folder}/rules.json", f"{folder}/settings", out_dir
    )


def import_settings_files(
    spark: SparkSession, settings_path: str, rules_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create ``league_requests``, ``team_requests`` and ``bonus_rules`` from settings files and a folder of rules.

    Returns all rows written to the three tables. Files that are not valid JSON, or contain a document that is not a
    request, are listed in ``invalid_settings``. Invalid rules files are still loaded.
    """
    parsed_settings = settings.read_settings(spark, settings_path)
    rules = settings.read_rules_folder(spark, rules_dir)
    unreadable = _find_unreadable_rule_sets(rules).selectExpr(
        "concat(rule_set, '.json') AS file", "'not_json' AS problem"
    )
    parsed_settings["invalid_settings"] = parsed_settings["invalid_settings"].union(
        unreadable
    )
    league_requests, team_requests, _, rules = Tables.for_output(spark, out_dir).create(
        **parsed_settings, bonus_rules=rules
    )
    combined = league_requests.selectExpr(
        "'league' AS source", "string(request_id) AS entry", "* EXCEPT (request_id)"
    )
    for df in (
        team_requests.selectExpr(
            "'team' AS source", "string(request_id) AS entry", "* EXCEPT (request_id)"
        ),
        rules.selectExpr("'rules' AS source", "rule_set AS entry", "rules_json"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def load_settings_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip all requests and rules through JSON files to show that the file format is lossless."""
    tables = Tables(spark, data_dir)
    folder = storage.generate_temp_path(spark, "files")
    settings.write_settings(
        tables["league_requests"], tables["team_requests"], f"{folder}/settings"
    )
    settings.write_rules(tables["bonus_rules"], f"{folder}/rules")
    return import_settings_files(
        spark, f"{folder}/settings", f"{folder}/rules", out_dir
    )


def _find_unreadable_rule_sets(rules: DataFrame) -> DataFrame:
    return (
        allowances.parse_rule_entries(rules)
        .filter("problem = 'unreadable_file'")
        .select("rule_set")
    )


def _load_validated_rules(
    spark: SparkSession, rules_file: str, rule_set: str
) -> DataFrame:
    rules = settings.read_rules(spark, {rule_set: rules_file})
    raise_if_any_rows(
        _find_unreadable_rule_sets(rules), f"{rules_file} is not a JSON object"
    )
    return rules


def _build_league_request(
    spark: SparkSession,
    league_id: str,
    season_nb: int,
    division: int,
    nb_players: int,
    matchweeks: list[int] | None,
) -> DataFrame:
    request_row = {
        "request_id": 0,
        "league_id": league_id,
        "season_nb": season_nb,
        "division": division,
    }
    return create_df_from_rows(
        spark,
        "league_requests",
        request_row | {"nb_players": nb_players, "matchweeks": matchweeks},
    )


def _read_league_requests(spark: SparkSession, settings_path: str) -> DataFrame:
    parsed_settings = settings.read_settings(spark, settings_path)
    raise_if_any_rows(parsed_settings["invalid_settings"], "Invalid settings")
    return parsed_settings["league_requests"]


def _ingest_saved_pages(
    requests: DataFrame,
    pages_dir: str,
    out_dir: str | None,
    classes: PageClasses,
    strict: bool,
) -> DataFrame:
    source = Tables(requests.sparkSession, pages_dir)
    result_manifest, match_manifest = (
        page_folder.read_manifest(source, kind) for kind in (RESULT_PAGES, MATCH_PAGES)
    )
    out = Tables.for_history(source.spark, out_dir)

    with page_folder.limit_arrow_batch_size(source.spark):
        result_pages = page_folder.load_page_table(
            result_manifest.join(requests, DIVISION_KEY, "semi"),
            pages_dir,
            RESULT_PAGES,
        )
        slots = storage.materialize(
            resolve_requested_slots(requests, result_pages, match_manifest, classes)
        )
        match_pages = page_folder.load_page_table(
            match_manifest.join(slots, "capture_id", "semi"), pages_dir
        )
        rows, reports = build_batch_from_slots(
            requests, slots, *parse_and_validate_captures(match_pages, classes, strict)
        )

    missing_files = page_folder.absent_files(result_manifest, pages_dir, RESULT_PAGES)
    missing_files = missing_files.union(
        page_folder.absent_files(match_manifest, pages_dir, MATCH_PAGES)
    )
    out.append_matches(rows, absent_files=missing_files, **reports)
    return leagues.summarize_week_progress(slots, rows)


def _ingest_requested_matches(
    requests: DataFrame, data_dir: str, out_dir: str | None, classes: PageClasses
) -> DataFrame:
    out = Tables.for_history(requests.sparkSession, out_dir)
    rows, reports = build_league_batch(
        requests, Tables(requests.sparkSession, data_dir), classes, strict=False
    )
    out.append_matches(rows, **reports)
    return rows


def _compute_remaining_bonuses(
    requests: DataFrame,
    pages_dir: str,
    rules_file: str,
    out_dir: str | None,
    classes: PageClasses,
    reports: dict[str, DataFrame],
) -> DataFrame:
    spark = requests.sparkSession
    rules = settings.read_rules(spark, {ACTIVE_RULE_SET: rules_file})
    out = Tables.for_history(spark, out_dir)
    if not _find_unreadable_rule_sets(rules).isEmpty():
        log.warning("%s is not a JSON object, so every allowance is 0", rules_file)
    manifest = page_folder.read_manifest(Tables(spark, pages_dir))
    with page_folder.limit_arrow_batch_size(spark):
        captures, rejects = parse_and_validate_captures(
            page_folder.read_pages(manifest, pages_dir), classes
        )
    missing_pages = manifest.join(
        captures.select("capture_id").union(rejects.select("capture_id")),
        "capture_id",
        "anti",
    )
    out.append_matches(
        captures, rejected_pages=rejects, missing_pages=missing_pages, **reports
    )
    return budget.compute_remaining_bonuses(requests, bonuses_played(out), rules)
