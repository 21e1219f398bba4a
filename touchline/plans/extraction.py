"""Jobs that read saved pages and report on them without accessing the history tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import leagues, pages
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.plans.inputs import resolve_requested_slots
from touchline.sources import page_folder, storage
from touchline.sources.schemas import QUARANTINE_COLUMNS
from touchline.sources.tables import Tables


def _load_parsed_pages(
    spark: SparkSession, data_dir: str, classes: PageClasses
) -> DataFrame:
    return pages.parse_pages(Tables(spark, data_dir).pages(), classes)


def page_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Quarantine invalid match pages in ``rejected_pages`` in ``out_dir`` and return each rejection reason."""
    rejects = pages.filter_rejected(
        _load_parsed_pages(spark, data_dir, classes)
    ).select(QUARANTINE_COLUMNS)
    (quarantine,) = Tables.for_output(spark, out_dir).create(
        rejected_pages=rejects.dropDuplicates(["capture_id"])
    )
    return quarantine.select("capture_id", "game_link", "fault", "unknown_label")


def recapture_queue(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """List the matches to recapture because their latest page is invalid and blocks ingestion."""
    return pages.recapture_queue(_load_parsed_pages(spark, data_dir, classes))


def extract_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Parse pages once and append the accepted ones to ``scoreboards``, ``scorers`` and ``bonus_cards`` in ``out_dir``.

    These tables retain the manager and player data omitted from the history and feed all jobs that need it. Returns
    the new scoreboards; each ``board_id`` equals the source ``capture_id``.
    """
    tables = pages.split_board_tables(
        storage.materialize(
            pages.to_scoreboards(_load_parsed_pages(spark, data_dir, classes))
        )
    )
    Tables.for_output(spark, out_dir).append_together(**tables)
    return tables["scoreboards"]


def scoreboard_extract(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Extract teams, managers and the displayed score from every match page that shows them all."""
    return pages.scoreboards(_load_parsed_pages(spark, data_dir, classes))


def scorer_extract(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Extract every scorer and their goal count from the match pages, including rejected pages."""
    return pages.scorers(_load_parsed_pages(spark, data_dir, classes))


def bonus_card_extract(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Extract every bonus card from the match pages, with its displayed and canonical labels."""
    return pages.extract_cards(_load_parsed_pages(spark, data_dir, classes))


def goal_icon_kinds(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Count real, game-awarded and saved goals, classified by icon colour."""
    return pages.count_icons_by_kind(_load_parsed_pages(spark, data_dir, classes))


def first_panel_scorers(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Extract scorers and goal minutes from real-championship pages, excluding earlier matches lower on the page."""
    return pages.extract_first_panel_scorers(
        _load_parsed_pages(spark, data_dir, classes)
    )


def score_audit(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """List the pages whose displayed score differs from the goals that ingestion would store."""
    return pages.find_score_mismatches(_load_parsed_pages(spark, data_dir, classes))


def selector_drift(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Detect days on which the site's CSS class names changed, causing parse failures or silent data loss."""
    return pages.detect_selector_drift(_load_parsed_pages(spark, data_dir, classes))


def match_link_list(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """List the matches on every results page with their week and position."""
    return leagues.extract_match_links(
        leagues.with_matchweek(Tables(spark, data_dir).pages("result_pages"), classes)
    )


def matchweek_select(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Resolve each requested week and match slot to its link, and show what still has to be captured."""
    tables = Tables(spark, data_dir)
    slot_ranges = resolve_requested_slots(
        tables["league_requests"],
        tables.pages("result_pages"),
        tables["match_pages"],
        classes,
    )
    slots = leagues.explode_slot_ranges(slot_ranges)
    return slots.select(
        "request_id", "matchweek", "slot", "result_id", "game_link", "status"
    )


def capture_context_audit(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Find match pages saved under a league, division or week that no results page confirms."""
    tables = Tables(spark, data_dir)
    result_pages = storage.materialize(
        leagues.with_matchweek(tables.pages("result_pages"), classes)
    )
    return leagues.find_unconfirmed_captures(tables["match_pages"], result_pages)


def export_page_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each match page as an HTML file that a browser can open, and return the folder's manifest."""
    output_tables = Tables.for_output(spark, out_dir)
    page_folder.write_pages(Tables(spark, data_dir).pages(), output_tables)
    return page_folder.read_manifest(output_tables)


def import_page_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of individual HTML files and its manifest into a ``match_pages`` table in ``out_dir``.

    Returns every manifest entry with the size and checksum of the loaded page. Entries whose file is
    missing or empty are also written to ``missing_pages``.
    """
    manifest = page_folder.read_manifest(Tables(spark, data_dir))
    output_tables = Tables.for_output(spark, out_dir)
    (loaded_pages,) = output_tables.create(
        match_pages=page_folder.read_pages(manifest, data_dir)
    )
    report = page_folder.build_load_report(manifest, loaded_pages)
    output_tables.create(
        missing_pages=report.filter("NOT loaded").drop("loaded", "n_bytes", "sha256")
    )
    return report.drop("file_name", "captured_at")


def load_page_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the match pages as individual files and re-import them to verify that the archive is complete."""
    archive_dir = storage.generate_temp_path(spark, "pages")
    export_page_folder(spark, data_dir, archive_dir)
    return import_page_folder(spark, archive_dir, out_dir)
