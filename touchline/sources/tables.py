"""Read and write a folder of Parquet tables, each stored as ``<name>.parquet`` (a file or a folder of files).

The history tables in a folder support a single writer and any number of concurrent readers. Readers either get a
consistent snapshot of both tables as of a completed write, or fail with :class:`IncompleteWriteError`.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import InputError, SchemaMismatchError, IncompleteWriteError
from touchline.session import run_concurrently
from touchline.sources import buckets, storage
from touchline.sources.schemas import SCHEMAS, create_empty_df

HISTORY_TABLES = ("games", "bonus")

# Metadata file that stores the bucket count when the history is bucketed by match id.
BUCKETS_FILE = "_history_buckets"

# Half of Spark's minimum input split size. With less data per core, most cores sit idle.
SMALL_SPLIT_BYTES = 2 * 2**20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tables:
    """The Parquet tables in one folder. ``tables["games"]`` reads a table with its declared schema."""

    spark: SparkSession
    folder: str
    # The writer skips consistency checks so that it can read the history between its own steps.
    is_writer: bool = False

    @classmethod
    def for_output(cls, spark: SparkSession, folder: str | None) -> "Tables":
        """Open a job's output folder, defaulting to a new one on shared storage."""
        folder = folder or storage.generate_temp_path(spark, "output")
        log.info("Writing to %s", folder)
        return cls(spark, folder)

    @classmethod
    def for_history(cls, spark: SparkSession, folder: str | None) -> "Tables":
        """Like :meth:`for_output`, for a job that modifies the history.

        Completes any interrupted write first, then fails fast if an existing table has an invalid layout or schema.
        """
        out = replace(cls.for_output(spark, folder), is_writer=True)
        out.finish_write()
        for name in filter(out.has, HISTORY_TABLES):
            if storage.is_file(spark, out.path(name)):
                raise InputError(
                    f"{out.path(name)} is a single file; import_history makes a table that can grow"
                )
            out.checked(name)
        return out

    @classmethod
    def for_bucketed_history(
        cls, spark: SparkSession, folder: str | None, n_buckets: int
    ) -> "Tables":
        """Like :meth:`for_history`, but initialize a new history in which all writes are bucketed by match id."""
        out = cls.for_history(spark, folder)
        if n_buckets < 1:
            raise InputError("A history needs one bucket at least")
        if any(map(out.has, HISTORY_TABLES)) or out.n_buckets not in (None, n_buckets):
            raise InputError(f"{out.folder} holds a history already")
        if out.n_buckets is None:
            storage.write_text(spark, f"{out.folder}/{BUCKETS_FILE}", str(n_buckets))
        return cls(spark, out.folder, is_writer=True)

    @cached_property
    def n_buckets(self) -> int | None:
        """The number of match id buckets, or None if the history is not bucketed."""
        path = f"{self.folder}/{BUCKETS_FILE}"
        return (
            int(storage.read_text(self.spark, path))
            if storage.exists(self.spark, path)
            else None
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.history(name)[0] if name in HISTORY_TABLES else self._read(name)

    def history(self, *names: str) -> list[DataFrame]:
        """Read a consistent snapshot of the history tables (both by default) without modifying storage.

        Files are listed while no write is in progress. If a later write replaces a file before it is scanned, the
        reading job fails instead of mixing two snapshots.
        """
        return self._between_writes(self._read, names or HISTORY_TABLES)

    def checked_history(self, or_empty: bool = False) -> list[DataFrame]:
        """Read both :meth:`history` tables, validating each with :meth:`checked` or :meth:`checked_or_empty`."""
        return self._between_writes(
            self.checked_or_empty if or_empty else self.checked, HISTORY_TABLES
        )

    def pages(self, name: str = "match_pages") -> DataFrame:
        """Read a table of pages, partitioned for parallel parsing.

        HTML compresses so well that a table too small to split can still be slow to parse on one core. Small
        tables are repartitioned across all cores; larger ones are parsed without a shuffle.
        """
        pages_df = self[name]
        n_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            storage.size(self.spark, self.path(name)) < n_cores * SMALL_SPLIT_BYTES
        )
        return (
            pages_df.repartition(n_cores, pages_df.columns[0]) if is_small else pages_df
        )

    def checked(self, name: str) -> DataFrame:
        """Read a table, validating its stored schema against the declared schema."""
        df = self[name]
        # An empty bucketed table has no files to infer a schema from.
        if self.n_buckets and not df.inputFiles():
            return df
        stored_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        mismatches = [
            f"{column} should be {expected_type} but is {stored_types.get(column, 'missing')}"
            for column, expected_type in df.dtypes
            if stored_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.path(name)}: {'; '.join(mismatches)}")
        return df

    def checked_or_empty(self, name: str) -> DataFrame:
        """Like :meth:`checked`, but treat a missing table as empty. Unreadable or partially written tables still fail."""
        if name in HISTORY_TABLES:
            self._finished_writes()
        return (
            self.checked(name)
            if self.has(name)
            else create_empty_df(self.spark, SCHEMAS[name])
        )

    def create(self, **tables: DataFrame) -> list[DataFrame]:
        """Write new tables, failing if any already exists, and read them back."""
        self._write_all(tables, self.folder)
        return self._read_back(tables)

    def append(self, **tables: DataFrame) -> list[DataFrame]:
        """Append rows to tables, creating any that are missing, and read the full tables back."""
        if tables.keys() & HISTORY_TABLES:
            self.append_together(**tables)
        else:
            writes = [
                partial(df.write.parquet, self.path(name), mode="append")
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, *writes)
        return self._read_back(tables)

    def append_together(self, **tables: DataFrame) -> None:
        """Append rows to tables that must stay consistent with each other.

        All data is staged before any is published. An interruption therefore either changes nothing or leaves staged
        files for the next job to publish, so any inconsistency is temporary.
        """
        self.finish_write()
        self._versions("_appends").write_next(partial(self._write_all, tables))
        self.finish_write()

    def append_matches(self, matches: DataFrame, **reports: DataFrame) -> None:
        """Append ``matches`` to both history tables, along with any ``reports``. Requires the columns of both tables."""
        self.append_together(
            **{name: matches.select(SCHEMAS[name].names) for name in HISTORY_TABLES},
            **reports,
        )

    def append_once(
        self, name: str, rows: DataFrame, writer_id: str, batch_id: int
    ) -> bool:
        """Idempotently append a batch to a table, keyed by ``writer_id`` and ``batch_id``.

        The batch is fully staged and then published. Returns whether this call published any files. A batch
        written to one history table is considered incomplete until it is also written to the other.
        """
        staging_dir = self._versions(f"_batches/{writer_id}/{name}").write_once(
            batch_id, partial(self._write, name, rows)
        )
        return storage.publish_files(self.spark, staging_dir, self.path(name)) > 0

    def stage_replacement(self, matches: DataFrame, **reports: DataFrame) -> None:
        """Stage an upsert of ``matches`` into both history tables by match id, along with an append of ``reports``.

        Only files containing one of those match ids are rewritten. No table changes until the write is published.
        """

        def supersede_files_and_read_retained_rows(
            name: str, staging_dir: str
        ) -> DataFrame:
            if not self.has(name):
                return create_empty_df(self.spark, SCHEMAS[name])
            reader = self.spark.read.schema(SCHEMAS[name])
            match_files_df = reader.parquet(self.path(name)).select(
                "match_id", "_metadata.file_name"
            )
            affected_files_df = (
                match_files_df.join(matches, "match_id", "semi")
                .select("file_name")
                .distinct()
            )
            files = [unquote(file) for (file,) in affected_files_df.collect()]
            storage.write_text(
                self.spark, f"{staging_dir}/{name}.superseded", "\n".join(files)
            )
            return reader.parquet(
                *[f"{self.path(name)}/{file}" for file in files]
            ).join(matches, "match_id", "anti")

        def stage_tables(staging_dir: str) -> None:
            merged_tables = {
                name: supersede_files_and_read_retained_rows(name, staging_dir).union(
                    matches.select(SCHEMAS[name].names)
                )
                for name in HISTORY_TABLES
            }
            self._write_all(merged_tables | reports, staging_dir)

        self.finish_write()
        self._versions("_appends").write_next(stage_tables)

    def replace_matches(self, matches: DataFrame, **reports: DataFrame) -> None:
        """Upsert ``matches`` by calling :meth:`stage_replacement` and publishing the result."""
        self.stage_replacement(matches, **reports)
        self.finish_write()

    def finishing_steps(self) -> Iterator[str]:
        """Run the remaining steps of the latest staged write, yielding the table name after each change.

        New files are published first. Only then are superseded files archived under the staging folder.
        """
        staging_dir = self._versions("_appends").latest()
        if staging_dir is None:
            return
        for table_dir in storage.list_names(self.spark, staging_dir, "*.parquet"):
            if storage.publish_files(
                self.spark, f"{staging_dir}/{table_dir}", f"{self.folder}/{table_dir}"
            ):
                yield table_dir.removesuffix(".parquet")
        for name in HISTORY_TABLES:
            if files := self._superseded(staging_dir, name):
                storage.retire_files(
                    self.spark,
                    self.path(name),
                    files,
                    f"{staging_dir}/superseded/{name}",
                )
                yield name

    def finish_write(self) -> list[str]:
        """Run all :meth:`finishing_steps` and return the names of the modified tables."""
        return list(dict.fromkeys(self.finishing_steps()))

    def unreported(self, name: str, captures_df: DataFrame) -> DataFrame:
        """Return the captures that are not yet in the report table ``name``."""
        if not self.has(name):
            return captures_df
        return captures_df.join(
            self.spark.read.schema("capture_id bigint").parquet(self.path(name)),
            "capture_id",
            "anti",
        )

    def _versions(self, subfolder: str) -> storage.VersionedFolder:
        return storage.VersionedFolder(self.spark, f"{self.folder}/{subfolder}")

    def _superseded(self, staging_dir: str, name: str) -> list[str]:
        """Return the files superseded by a staged write, or an empty list once all have been archived."""
        manifest = f"{staging_dir}/{name}.superseded"
        files = (
            storage.read_text(self.spark, manifest).splitlines()
            if storage.exists(self.spark, manifest)
            else []
        )
        # Files are archived in order, so checking the last one shows whether any remain.
        return (
            files
            if files and storage.exists(self.spark, f"{self.path(name)}/{files[-1]}")
            else []
        )

    def _between_writes(
        self, read_table: Callable[[str], DataFrame], names: tuple[str, ...]
    ) -> list[DataFrame]:
        while True:
            writes_before = self._finished_writes()
            dfs = [read_table(name) for name in names]
            if self._finished_writes() == writes_before:
                return dfs

    def _finished_writes(self) -> list[str | None]:
        """Return the staging path of each writer's latest write, raising if any history write is incomplete."""
        if self.is_writer:
            return []

        def has_staged_files(folder: str) -> bool:
            return any(storage.list_names(self.spark, folder, "part-*"))

        staging_dir = self._versions("_appends").latest()
        if staging_dir and any(
            has_staged_files(f"{staging_dir}/{name}.parquet")
            or self._superseded(staging_dir, name)
            for name in HISTORY_TABLES
        ):
            raise IncompleteWriteError(
                f"A write to {self.folder} is unfinished; if it has stopped, run finish_history_write"
            )
        write_paths = [staging_dir]
        for writer_id in storage.list_names(self.spark, f"{self.folder}/_batches", "*"):
            latest = [
                next(
                    self._versions(f"_batches/{writer_id}/{name}").newest_first(),
                    (-1, None),
                )
                for name in HISTORY_TABLES
            ]
            if latest[0][0] != latest[1][0] or any(
                path and has_staged_files(path) for _, path in latest
            ):
                raise IncompleteWriteError(
                    f"A write to {self.folder} is unfinished; if it has stopped, resume {writer_id}"
                )
            write_paths.append(latest[0][1])
        return write_paths

    def _read(self, name: str) -> DataFrame:
        if name in HISTORY_TABLES and self.n_buckets:
            path = storage.require_existing_path(self.spark, self.path(name))
            return buckets.read_bucketed(
                self.spark, path, SCHEMAS[name].toDDL(), ["match_id"], self.n_buckets
            )
        return (
            self.spark.read.schema(SCHEMAS[name])
            .option("ignoreMissingFiles", False)
            .parquet(self.path(name))
        )

    def _read_back(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        return [
            self.spark.read.schema(df.schema).parquet(self.path(name))
            for name, df in tables.items()
        ]

    def _write(self, name: str, rows: DataFrame, path: str) -> None:
        """Write rows to a new path, using the same bucketing (if any) as the table ``name``."""
        if name in HISTORY_TABLES and self.n_buckets:
            bucket_spec = ["match_id"], self.n_buckets
            buckets.write_bucketed(
                buckets.repartition_for_buckets(rows, *bucket_spec), path, *bucket_spec
            )
        else:
            rows.write.parquet(path)

    def _write_all(self, tables: dict[str, DataFrame], folder: str) -> None:
        writes = [
            partial(self._write, name, df, f"{folder}/{name}.parquet")
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)
