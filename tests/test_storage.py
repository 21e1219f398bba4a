"""Tests for shared storage, versioned directories and partitioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import read_arrow_table
from tests.compare import sorted_rows
from touchline.session import changed_settings
from touchline.sources import storage
from touchline.sources.partitions import PartitionedTable, overwrite_partitions
from touchline.sources.tables import Tables


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_session_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(cluster)


def test_version_is_visible_only_after_write_completes(spark, tmp_path):
    def fail_mid_write(path: str) -> None:
        Path(path).mkdir(parents=True)
        raise InterruptedError

    versions = storage.VersionedFolder(spark, str(tmp_path / "odd [name] {1,2}"))
    with pytest.raises(InterruptedError):
        versions.write_once(1, fail_mid_write)
    assert list(versions.newest_first()) == []

    v1_path, v10_path = (
        versions.write_once(version, lambda path: Path(path).mkdir())
        for version in (1, 10)
    )
    assert versions.write_once(1, fail_mid_write) == v1_path
    assert list(versions.newest_first()) == [(10, v10_path), (1, v1_path)]


def upsert(
    spark,
    out_dir: Path,
    batch_id: int,
    keys: range,
    replacing: range | None = None,
    own: set | None = None,
):
    """Upsert the given keys into the totals table, using the batch ID as each key's total."""

    def build_totals(key_range: range):
        return spark.range(key_range.start, key_range.stop, numPartitions=1).selectExpr(
            "id AS key", f"{batch_id}L AS total"
        )

    out = Tables(spark, str(out_dir))
    staging = Tables(spark, f"{out_dir}/_batch{batch_id}")
    table = PartitionedTable(
        out, "totals", "key bigint, total bigint", ["key"], ["key"]
    )
    table.upsert(build_totals(keys), staging, replacing and build_totals(replacing))
    overwrite_partitions(staging, out, set() if own is None else own)
    return table


def test_upsert_overwrites_only_affected_partitions_and_readers_see_current_rows(
    spark, tmp_path
):
    upsert(spark, tmp_path, 0, range(100))
    files_before = set(tmp_path.glob("totals.parquet/*/*.parquet"))
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        upsert(spark, tmp_path, 1, range(7, 8))
    assert (
        len(files_before),
        len(files_before - set(tmp_path.glob("totals.parquet/*/*.parquet"))),
    ) == (8, 1)
    assert sorted_rows(read_arrow_table(tmp_path, "totals"), "key", "total") == [
        (key, int(key == 7)) for key in range(100)
    ]
    assert sorted_rows(
        upsert(spark, tmp_path, 2, range(1), replacing=range(99)).read()
    ) == [(0, 2), (99, 0)]


def test_run_deletes_only_partitions_it_wrote(spark, tmp_path):
    upsert(spark, tmp_path, 0, range(1))
    second_run_partitions = set()
    for batch_id in (1, 2):
        upsert(spark, tmp_path, batch_id, range(1), own=second_run_partitions)
    assert [path.parent.name for path in tmp_path.glob("*/replaced")] == ["_batch1"]
    assert sorted_rows(
        read_arrow_table(tmp_path / "_batch1/replaced", "totals"), "total"
    ) == [(0,)]


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/kept")
    permanent_df = spark.read.parquet(f"{tmp_path}/kept")
    intermediate_df = storage.materialize(spark.range(3))
    files = intermediate_df.inputFiles()
    storage.release(permanent_df, intermediate_df, intermediate_df)
    assert permanent_df.count() == 3 and not any(
        storage.exists(spark, file) for file in files
    )


def test_compute_with_cleanup_releases_intermediate_tables(spark):
    input_df = storage.materialize(spark.range(3))
    files = []

    def materialize_twice():
        intermediate_df = storage.materialize(input_df)
        files.extend(intermediate_df.inputFiles())
        return storage.materialize(intermediate_df)

    assert (
        storage.compute_with_cleanup(materialize_twice).count() == input_df.count() == 3
    )
    assert files and not any(storage.exists(spark, file) for file in files)
