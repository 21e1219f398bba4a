"""Plain partitioned Parquet tables in which each micro-batch overwrites only the affected partitions.

Any Parquet reader sees the current rows. Spark's dynamic partition overwrite would lose a partition if interrupted
between deleting the old files and moving in the new ones, and would double-count a replayed batch in running totals.
Instead, each batch stages the new partitions of all its tables once, then swaps them in.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.errors import IncompleteWriteError
from touchline.sources import storage
from touchline.sources.tables import Tables


@dataclass(frozen=True)
class PartitionedTable:
    """A table upserted on ``keys`` and hash-partitioned on ``by``, a list of SQL expressions over those keys.

    As with streaming state, the partition count is fixed to the number of shuffle partitions at first use.
    """

    tables: Tables
    name: str
    schema: str
    keys: list[str]
    by: list[str]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``near`` is given, prune to the partitions that its rows hash to."""
        return self._read(self.tables, None if near is None else self._parts_of(near))

    def write(self, df: DataFrame, target: Tables) -> None:
        """Append rows to their partitions in the table of the same name in ``target``."""
        partitioned_df = df.withColumn("part", self._part).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(
            target.path(self.name), mode="append"
        )

    def upsert(
        self, updates: DataFrame, staging: Tables, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Stage the partitions affected by upserting ``updates``, and return all rows of those partitions.

        Existing rows with matching keys are replaced. If given, ``replacing`` must list those keys and any others to delete.
        """
        replaced_keys = (updates if replacing is None else replacing).select(self.keys)
        partition_ids = self._parts_of(replaced_keys)
        self.write(
            self._read(self.tables, partition_ids)
            .join(replaced_keys, self.keys, "anti")
            .unionByName(updates),
            staging,
        )
        for partition_id in partition_ids:
            # A partition that ends up empty must still be overwritten.
            storage.make_folder(
                staging.spark, f"{staging.path(self.name)}/part={partition_id}"
            )
        return self._read(staging, None)

    @cached_property
    def _part(self) -> Column:
        spark = self.tables.spark
        path = self.tables.path(self.name)
        marker = next(storage.list_names(spark, path, "_partitions-*"), None)
        if marker is None:
            marker = f"_partitions-{spark.conf.get('spark.sql.shuffle.partitions')}"
            storage.write_text(spark, f"{path}/{marker}")
        return F.expr(
            f"int(pmod(xxhash64({', '.join(self.by)}), {marker.removeprefix('_partitions-')}))"
        )

    def _parts_of(self, df: DataFrame) -> list[int]:
        return df.agg(F.collect_set(self._part)).first()[0]

    def _read(self, source: Tables, partition_ids: list[int] | None) -> DataFrame:
        df = _read_partitions(source, self.name, self.schema)
        return (
            df if partition_ids is None else df.filter(df.part.isin(partition_ids))
        ).drop("part")


def get_staging_versions(out: Tables, stream_name: str) -> storage.VersionedFolder:
    """Return the versioned staging folder for a stream's micro-batches. A stream is named after its main table."""
    return storage.VersionedFolder(out.spark, f"{out.folder}/_upserts/{stream_name}")


def read_consistent_snapshot(out: Tables, stream_name: str, schema: str) -> DataFrame:
    """Read a stream's main table as of a single batch, even while the stream is running. Nothing on disk is modified.

    Raises ``IncompleteWriteError`` if a batch is only partially committed. If a later batch overwrites a partition
    before it is scanned, the reading job fails instead of mixing two versions.
    """

    def get_committed_version() -> str | None:
        staging_dir = get_staging_versions(out, stream_name).latest()
        if staging_dir and any(
            storage.list_names(
                out.spark, Tables(out.spark, staging_dir).path(stream_name), "part=*"
            )
        ):
            raise IncompleteWriteError(
                f"A write to {out.path(stream_name)} is unfinished; if it has stopped, run finish_live_tables"
            )
        return staging_dir

    while True:
        initial_version = get_committed_version()
        df = _read_partitions(out, stream_name, schema).drop("part")
        if get_committed_version() == initial_version:
            return df


def overwrite_partitions(
    staging: Tables, out: Tables, written_partitions: set[str]
) -> None:
    """Move each remaining staged partition into ``out``, replacing the existing one. Call again to resume if interrupted.

    ``written_partitions`` tracks the partitions written by this run. Only those are deleted; others move to ``replaced``.
    """
    spark = out.spark
    for table in storage.list_names(spark, staging.folder, "*.parquet"):
        staged_path = f"{staging.folder}/{table}"
        target_path = f"{out.folder}/{table}"
        for partition in storage.list_names(spark, staged_path, "part=*"):
            if f"{target_path}/{partition}" in written_partitions:
                storage.delete_folder(spark, f"{target_path}/{partition}")
            else:
                storage.retire_files(
                    spark,
                    target_path,
                    [partition],
                    f"{staging.folder}/replaced/{table}",
                )
            storage.move(
                spark, f"{staged_path}/{partition}", f"{target_path}/{partition}"
            )
            written_partitions.add(f"{target_path}/{partition}")


def _read_partitions(source: Tables, name: str, schema: str) -> DataFrame:
    paths = [source.path(name)] if source.has(name) else []
    return (
        source.spark.read.schema(f"{schema}, part int")
        .option("ignoreMissingFiles", False)
        .parquet(*paths)
    )
