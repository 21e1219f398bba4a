"""Read and write folders of raw HTML files indexed by manifests. A manifest is a JSON Lines file or a folder of them.

``manifest.json`` lists match pages. Each line requires a ``file_name``, relative to the folder, plus ``league_id``,
``season_nb``, ``division`` and ``game_season_nb``. ``capture_id``, ``game_link`` and ``captured_at`` are optional.

``results.json`` lists results pages in the same format, without a week. ``game_links`` identifies a page's matches in
order by ``game_link``, falling back to the file name. ``result_id`` and ``captured_at`` are optional.

Executors open the files named in the manifests directly, which avoids listing directories and shuffling the HTML.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, WEEK_COLUMN
from touchline.errors import raise_if_any_rows
from touchline.session import changed_settings, register_pickle_by_value
from touchline.sources import addresses, storage
from touchline.sources.schemas import SCHEMAS
from touchline.sources.tables import Tables

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class PageKind:
    """Storage layout and required manifest fields for one kind of page."""

    table: str
    list_schema: str
    list_file: str
    subfolder: str
    id_column: str
    required: tuple[str, ...]


MATCH_PAGES = PageKind(
    "match_pages",
    "manifest",
    "manifest.json",
    "pages",
    "capture_id",
    (*DIVISION_KEY, WEEK_COLUMN),
)
RESULT_PAGES = PageKind(
    "result_pages",
    "results_manifest",
    "results.json",
    "results",
    "result_id",
    (*DIVISION_KEY,),
)

# Target number of files per subfolder and per read task.
FILES_PER_PARTITION = 5_000

# Target size in bytes of each Arrow batch sent to a Python worker.
BATCH_BYTES = 2**20

_FILES_PER_BATCH = 250
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about ``BATCH_BYTES``.

    Each task processing raw HTML files uses two Python workers, and parsing needs many times the batch size in memory.
    """
    return changed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def write_pages(pages: DataFrame, folder: Tables, kind: PageKind = MATCH_PAGES) -> None:
    """Write one UTF-8 file per capture with HTML from the executors, then write a manifest of all captures."""
    spark = folder.spark
    location = addresses.resolve_executor_location(folder.spark, folder.folder)
    if any(
        storage.exists(spark, f"{folder.folder}/{name}")
        for name in (kind.list_file, kind.subfolder)
    ):
        raise FileExistsError(f"{folder.folder} already holds saved pages")
    manifest_columns = SCHEMAS[kind.list_schema].names
    partition_expr = (
        f"pmod(xxhash64({kind.id_column}), {pages.count() // FILES_PER_PARTITION + 1})"
    )
    file_name = F.expr(
        f"concat('{kind.subfolder}/', {partition_expr}, '/', {kind.id_column}, '.html')"
    )
    entries = pages.withColumns(
        {"file_name": file_name, "html": F.col("html").cast("binary")}
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = location.open()
        for batch in batches:
            _write_page_batch(fs, base_path, batch)
            yield batch.select(manifest_columns)

    manifest = entries.mapInArrow(write_batches, SCHEMAS[kind.list_schema]).distinct()
    with limit_arrow_batch_size(spark):
        manifest.write.option("timeZone", "UTC").json(
            f"{folder.folder}/{kind.list_file}", timestampFormat=_TIMESTAMP_FORMAT
        )


def _write_page_batch(fs: FileSystem, base_path: str, batch: pa.RecordBatch) -> None:
    """Write each page to a temporary file and then rename it, so task failures and duplicate pages are safe."""
    temp_name = f".draft-{uuid.uuid4().hex}"
    created_dirs = set()
    for page in batch.select(["file_name", "html"]).drop_null().to_pylist():
        parent_dir = f"{base_path}/{page['file_name']}".rpartition("/")[0]
        if parent_dir not in created_dirs:
            fs.create_dir(parent_dir)
            created_dirs.add(parent_dir)
        with fs.open_output_stream(f"{parent_dir}/{temp_name}") as stream:
            stream.write(page["html"])
        fs.move(f"{parent_dir}/{temp_name}", f"{base_path}/{page['file_name']}")


def read_manifest(folder: Tables, kind: PageKind = MATCH_PAGES) -> DataFrame:
    """Read a folder's manifest, deduplicated by page id.

    Fails if tasks cannot open the folder, the manifest is missing, or a line is malformed or lacks a required field.
    """
    spark = folder.spark
    addresses.resolve_executor_location(spark, folder.folder)
    path = storage.require_existing_path(spark, f"{folder.folder}/{kind.list_file}")
    reader = spark.read.schema(
        f"{SCHEMAS[kind.list_schema].toDDL()}, unreadable string"
    )
    entries = storage.materialize(
        reader.json(path, columnNameOfCorruptRecord="unreadable")
    )
    is_incomplete = " OR ".join(
        f"{name} IS NULL" for name in ("file_name", *kind.required)
    )
    invalid_entries = entries.filter(f"unreadable IS NOT NULL OR {is_incomplete}")
    raise_if_any_rows(
        invalid_entries,
        f"A line of {path} is unreadable or lacks its file, division or week",
    )
    return fill_manifest_defaults(entries.drop("unreadable"), kind).dropDuplicates(
        [kind.id_column]
    )


def fill_manifest_defaults(
    entries: DataFrame, kind: PageKind = MATCH_PAGES
) -> DataFrame:
    """Fill null optional fields: the id and link from the file name, and ``captured_at`` with the current time."""
    defaults = {
        kind.id_column: F.xxhash64("file_name"),
        "game_link": "file_name",
        "captured_at": F.current_timestamp(),
    }
    return entries.withColumns(
        {
            name: F.coalesce(name, defaults[name])
            for name in defaults.keys() & entries.columns
        }
    )


def load_page_table(
    entries: DataFrame, folder: str, kind: PageKind = MATCH_PAGES
) -> DataFrame:
    """Load the manifest entries and their HTML as rows of ``kind.table``. ``html`` is null for missing files."""

    def read_files(fs: FileSystem, paths: list[str]) -> pa.Array:
        return pa.array([_read_file_bytes(fs, path) for path in paths], pa.binary())

    loaded_pages = _with_file_column(
        entries, folder, kind, "html", "binary", read_files
    )
    return loaded_pages.withColumn("html", F.col("html").cast("string")).select(
        SCHEMAS[kind.table].names
    )


def read_pages(entries: DataFrame, folder: str) -> DataFrame:
    """Read the match pages, skipping missing and empty files."""
    return load_page_table(entries, folder).filter("html != ''")


def absent_files(entries: DataFrame, folder: str, kind: PageKind) -> DataFrame:
    """Return the ``source`` table, ``page_id`` and ``file_name`` of entries with no file. Only metadata is read."""

    def check_files_exist(fs: FileSystem, paths: list[str]) -> pa.Array:
        return pa.array([info.is_file for info in fs.get_file_info(paths)])

    missing_files = _with_file_column(
        entries, folder, kind, "present", "boolean", check_files_exist
    ).filter("NOT present")
    return missing_files.selectExpr(
        f"'{kind.table}' AS source", f"{kind.id_column} AS page_id", "file_name"
    )


def _with_file_column(
    entries: DataFrame,
    folder: str,
    kind: PageKind,
    column_name: str,
    data_type: str,
    compute_column: Callable[[FileSystem, list[str]], pa.Array],
) -> DataFrame:
    """Add a column by applying ``compute_column`` to the entries' file paths on the executors."""
    spark = entries.sparkSession
    location = addresses.resolve_executor_location(spark, folder)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = location.open()
        for batch in batches:
            for chunk in (
                batch.slice(offset, _FILES_PER_BATCH)
                for offset in range(0, batch.num_rows, _FILES_PER_BATCH)
            ):
                yield chunk.append_column(
                    column_name,
                    compute_column(
                        fs,
                        [
                            f"{base_path}/{file}"
                            for file in chunk["file_name"].to_pylist()
                        ],
                    ),
                )

    # A manifest is tiny compared with its pages, so derive the partition count from the file count, not its byte size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, entries.count() // FILES_PER_PARTITION
    )
    schema = entries.withColumn(column_name, F.lit(None).cast(data_type)).schema
    return entries.repartition(num_partitions, kind.id_column).mapInArrow(
        process_batches, schema
    )


def _read_file_bytes(fs: FileSystem, path: str) -> bytes | None:
    try:
        with fs.open_input_stream(path) as stream:
            return stream.read()
    except (FileNotFoundError, NotADirectoryError):
        return None


def build_load_report(entries: DataFrame, loaded_pages: DataFrame) -> DataFrame:
    """Return each manifest entry with a ``loaded`` flag and, if loaded, its ``n_bytes`` and ``sha256``."""
    digests = loaded_pages.select(
        "capture_id",
        F.lit(True).alias("loaded"),
        F.octet_length("html").cast("bigint").alias("n_bytes"),
        F.sha2("html", 256).alias("sha256"),
    )
    return entries.join(digests, "capture_id", "left").fillna({"loaded": False})
