"""Translate Hadoop URIs to PyArrow URIs so that tasks can open files directly.

Spark accesses storage through Hadoop, while Python tasks use PyArrow. The two use different URI schemes for the same
stores, and Hadoop supports some that PyArrow does not. URIs are therefore translated or rejected before any task starts.
"""

from dataclasses import dataclass, field
from urllib.parse import urlencode, urlsplit

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from touchline.errors import InputError
from touchline.session import register_pickle_by_value
from touchline.sources import storage

register_pickle_by_value(__name__)

# Maps each Hadoop URI scheme to its PyArrow equivalent.
ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
    "wasb": "abfs",
    "wasbs": "abfss",
}


@dataclass(frozen=True)
class StorageLocation:
    """A fully qualified Hadoop ``uri`` that tasks can open, with the ``options`` that point PyArrow at the same endpoint."""

    uri: str
    options: dict[str, str] = field(default_factory=dict)

    def arrow_uri(self) -> str:
        scheme, authority, path, *_ = urlsplit(self.uri)
        if scheme.startswith("wasb"):
            authority = authority.replace(".blob.", ".dfs.", 1)
        return f"{ARROW_SCHEMES[scheme]}://{authority}{path}" + (
            f"?{urlencode(self.options)}" if self.options else ""
        )

    def open(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and the path within it. Credentials come from the executor's environment."""
        return FileSystem.from_uri(self.arrow_uri())


def resolve_executor_location(spark: SparkSession, path: str) -> StorageLocation:
    """Resolve a path for use in tasks. Raise ``InputError`` if its scheme is unsupported or has no Spark connector."""
    _validate_scheme(path)
    try:
        uri = storage.qualified(spark, path).rstrip("/")
    except (Py4JJavaError, PySparkException) as error:
        raise InputError(
            f"Spark cannot reach {path}; is the connector for its file system set up?"
        ) from error
    # A path without a scheme resolves to the cluster's default file system, which may be unsupported.
    _validate_scheme(uri)
    return StorageLocation(uri, get_s3_options(spark, uri))


def get_s3_options(spark: SparkSession, uri: str) -> dict[str, str]:
    """Return Hadoop's configured S3 endpoint and region for a URI as PyArrow options. Credentials are not included."""
    scheme, bucket, *_ = urlsplit(uri)
    if ARROW_SCHEMES[scheme] != "s3":
        return {}

    def get_s3a_setting(name: str) -> str:
        return storage.hadoop_setting(
            spark, f"fs.s3a.bucket.{bucket}.{name}", f"fs.s3a.{name}"
        )

    protocol, _, endpoint = get_s3a_setting("endpoint").rpartition("://")
    options = {
        "region": get_s3a_setting("endpoint.region"),
        "scheme": protocol,
        "endpoint_override": endpoint.rstrip("/"),
    }
    return {name: value for name, value in options.items() if value}


def _validate_scheme(path: str) -> None:
    if (scheme := urlsplit(path).scheme) and scheme not in ARROW_SCHEMES:
        raise InputError(
            f"Unsupported address {path}: tasks can open files only at {', '.join(ARROW_SCHEMES)}"
        )
