"""Tests for resolving Hadoop URIs for executors. All hosts, buckets and credentials are fake; no host is contacted."""

import pytest

from touchline.errors import InputError
from touchline.sources import addresses, storage
from touchline.sources.addresses import StorageLocation


@pytest.mark.parametrize(
    "hadoop, arrow",
    [
        ("file:/saved/week%201", "file:///saved/week%201"),
        ("s3a://bucket/a%20b", "s3://bucket/a%20b"),
        ("s3n://bucket/pages", "s3://bucket/pages"),
        ("gs://bucket/pages", "gs://bucket/pages"),
        ("hdfs://names.test:8020/pages", "hdfs://names.test:8020/pages"),
        (
            "abfss://box@account.dfs.core.windows.net/p",
            "abfss://box@account.dfs.core.windows.net/p",
        ),
        (
            "wasbs://box@account.blob.core.windows.net/p",
            "abfss://box@account.dfs.core.windows.net/p",
        ),
    ],
)
def test_translates_hadoop_schemes_to_arrow(hadoop, arrow):
    assert StorageLocation(hadoop).arrow_uri() == arrow


def test_s3_location_uses_hadoop_endpoint_and_excludes_credentials(spark, monkeypatch):
    hadoop_conf = {
        "fs.s3a.endpoint": "http://store.test:9000/",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.bucket.pages.endpoint.region": "eu-west-3",
        "fs.s3a.secret.key": "not-a-real-one",
    }
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    monkeypatch.setattr(
        storage,
        "hadoop_setting",
        lambda _, *keys: next(filter(None, map(hadoop_conf.get, keys)), ""),
    )
    monkeypatch.setattr(storage, "qualified", lambda _, path: path)
    location = addresses.resolve_executor_location(spark, "s3a://pages/week%201/")
    filesystem, path = location.open()
    assert (filesystem.type_name, filesystem.region, path) == (
        "s3",
        "eu-west-3",
        "pages/week 1",
    )
    assert location.options == {
        "region": "eu-west-3",
        "scheme": "http",
        "endpoint_override": "store.test:9000",
    }


def test_opens_local_path_with_special_characters(spark, tmp_path):
    assert (
        addresses.resolve_executor_location(spark, f"{tmp_path}/é 100% #1?").open()[1]
        == f"{tmp_path}/é 100% #1?"
    )


def test_unsupported_scheme_or_missing_connector_fails_fast(spark, monkeypatch):
    with pytest.raises(InputError, match="Unsupported address"):
        addresses.resolve_executor_location(spark, "webhdfs://names.test/pages")
    with pytest.raises(InputError, match="connector"):
        addresses.resolve_executor_location(spark, "s3n://bucket/pages")
    monkeypatch.setattr(storage, "qualified", lambda _, path: f"ofs://default{path}")
    with pytest.raises(InputError, match="Unsupported address ofs:"):
        addresses.resolve_executor_location(spark, "/pages")
