"""Utilities for the cluster's shared storage, accessed through the Hadoop FileSystem API.

Data is never overwritten. New data is written to a uniquely named folder and becomes visible only once
its completion marker exists, so a job can be interrupted at any point and safely rerun.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from touchline.errors import InputError
from touchline.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPLETE_MARKER = "_COMPLETE"
MAX_PARALLEL_MOVES = 16

# Storage path of each DataFrame materialized in this run.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_intermediates: ContextVar[list[DataFrame]] = ContextVar("made_on_the_way")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def hadoop_setting(spark: SparkSession, *names: str) -> str:
    """Return the first non-empty value among the given Hadoop config keys, or an empty string."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    return next(filter(None, map(hadoop_conf.get, names)), "")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising :class:`InputError` if it does not exist."""
    if not exists(spark, path):
        raise InputError(f"{path} does not exist")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, in the format that Spark's readers and catalog expect."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """List the names in a folder that match a glob pattern, in reverse order. A missing folder yields nothing."""
    fs, glob_path = _get_fs_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(glob_path) or [])
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def retire_files(
    spark: SparkSession, table: str, names: list[str], keeping: str
) -> None:
    """Move the named files, in order, from ``table`` to the archive folder ``keeping``, skipping missing files."""
    for name in names:
        if exists(spark, f"{table}/{name}"):
            move(spark, f"{table}/{name}", f"{keeping}/{name}")


def publish_files(spark: SparkSession, staging: str, table: str) -> int:
    """Move the remaining data files from ``staging`` to the folder ``table`` and return the number moved.

    Each file is either staged or published, so calling this again resumes an interrupted publish.
    """
    fs, target_path = _get_fs_and_path(spark, table)
    file_names = list(list_names(spark, staging, "part-*"))
    if file_names:
        fs.mkdirs(target_path)
    source_path = _get_fs_and_path(spark, staging)[1]
    unique_prefix = uuid.uuid4().hex[:8]

    def publish_file(name: str) -> None:
        if not fs.rename(
            source_path.suffix(f"/{name}"),
            target_path.suffix(f"/{unique_prefix}-{name}"),
        ):
            raise OSError(f"Could not move {staging}/{name} to {table}")

    with ThreadPoolExecutor(MAX_PARALLEL_MOVES) as pool:
        list(pool.map(publish_file, file_names))
    return len(file_names)


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured root for intermediate data. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics. The files are deleted by :func:`release`, or otherwise when the application exits.
    """

    def write_and_read_back(path: str) -> DataFrame:
        rows.write.options(**options or {}).parquet(path, partitionBy=partition_by)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return intermediate(rows.sparkSession, write_and_read_back)


def intermediate(spark: SparkSession, write: Callable[[str], DataFrame]) -> DataFrame:
    """Like :func:`materialize`, but with a custom ``write`` callback that writes to a new path and reads it back."""
    path = generate_temp_path(spark, "intermediate")
    df = write(path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _materialized_paths[df] = path
    _scoped_intermediates.get([]).append(df)
    return df


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            delete_folder(df.sparkSession, path)


def compute_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Run ``compute`` and return its materialized result, releasing all other intermediates it created."""
    intermediates = []
    token = _scoped_intermediates.set(intermediates)
    try:
        result_df = compute()
    finally:
        _scoped_intermediates.reset(token)
    release(*(df for df in intermediates if df is not result_df))
    _scoped_intermediates.get([]).extend(df for df in intermediates if df is result_df)
    return result_df


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the data back through ``spark`` and delete it when the block exits."""
    path = generate_temp_path(spark, "intermediate")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        delete_folder(spark, path)


@dataclass(frozen=True)
class VersionedFolder:
    """A single-writer folder of numbered, write-once versions that become visible only when complete."""

    spark: SparkSession
    folder: str

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield the number and path of each complete version, latest first."""
        for name in list_names(self.spark, self.folder, "[0-9]*-*"):
            if exists(self.spark, f"{self.folder}/{name}/{COMPLETE_MARKER}"):
                yield int(name.partition("-")[0]), f"{self.folder}/{name}"

    def latest(self) -> str | None:
        """Return the path of the latest complete version, if any."""
        return next((path for _, path in self.newest_first()), None)

    def last_number(self) -> int:
        """Return the number of the latest complete version, or 0 if there is none."""
        return next((version for version, _ in self.newest_first()), 0)

    def find(self, version: int) -> str | None:
        """Return the path of the given version, or None if it is missing or incomplete."""
        attempt_paths = (
            f"{self.folder}/{name}"
            for name in list_names(self.spark, self.folder, f"{version:012d}-*")
        )
        return next(
            (
                path
                for path in attempt_paths
                if exists(self.spark, f"{path}/{COMPLETE_MARKER}")
            ),
            None,
        )

    def write_next(self, write: Callable[[str], object]) -> str:
        """Create the next version using ``write`` and return its path."""
        return self.write_once(self.last_number() + 1, write)

    def write_once(self, version: int, write: Callable[[str], object]) -> str:
        """Create a version using ``write``, unless an earlier attempt completed it, and return its path."""
        path = self.find(version)
        if path is None:
            path = f"{self.folder}/{version:012d}-{uuid.uuid4().hex}"
            write(path)
            write_text(self.spark, f"{path}/{COMPLETE_MARKER}")
        return path
