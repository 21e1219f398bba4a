"""Jobs that recover page parsing after the site changes its CSS class names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import first_name_where
from touchline.models import class_names
from touchline.operators import matches
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.sources.schemas import MATCH_COLUMNS
from touchline.sources.storage import materialize, write_text
from touchline.sources.tables import Tables


def learned_page_classes(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Infer the element kind of each unknown CSS class and report the supporting evidence."""
    return class_names.classify_unknown_classes(
        materialize(
            class_names.extract_page_outlines(Tables(spark, data_dir).pages(), classes)
        )
    )


def selector_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Learn new CSS class names from accepted pages and reparse the pages that use them.

    Returns the affected captures, both those previously rejected and those whose cards were silently dropped.
    ``status`` is ``recovered``, ``still_rejected``, or ``unsure`` if a class was ambiguous. History columns are null
    unless the capture was recovered. The evidence is written to ``out_dir`` as ``class_verdicts``.
    """
    pages = Tables(spark, data_dir).pages()
    out = Tables.for_output(spark, out_dir)
    outlines = materialize(class_names.extract_page_outlines(pages, classes))
    (verdicts,) = out.create(
        class_verdicts=class_names.classify_unknown_classes(outlines)
    )
    parsed = class_names.reparse_captures(
        pages,
        materialize(class_names.find_affected_captures(outlines, verdicts)),
        classes,
    )
    context_columns = [*pages.columns, "old_fault", "renamed_kinds", "unsure"]
    reparsed_matches = matches.with_history_columns(
        matches.extract_parsed_facts(parsed, context_columns)
    )
    status = first_name_where(
        {"unsure": F.col("unsure"), "still_rejected": F.isnotnull("fault")}, "recovered"
    )
    return reparsed_matches.withColumn("status", status).selectExpr(
        "capture_id",
        "game_link",
        "old_fault",
        "renamed_kinds",
        "status",
        "fault",
        *[
            f"if(status = 'recovered', {name}, NULL) AS {name}"
            for name in MATCH_COLUMNS
        ],
    )


def export_page_classes(
    spark: SparkSession,
    data_dir: str,
    classes_file: str,
    classes: PageClasses = DEFAULT_CLASSES,
) -> DataFrame:
    """Export the known classes and those learned in ``class_verdicts`` to a file that jobs accept as ``classes``."""
    verdicts = spark.read.parquet(Tables(spark, data_dir).path("class_verdicts"))
    learned_classes = verdicts.filter("verdict = 'learned'").select("css_class", "kind")
    write_text(
        spark,
        classes_file,
        classes.extended(dict(learned_classes.toLocalIterator())).to_json(),
    )
    return learned_classes
