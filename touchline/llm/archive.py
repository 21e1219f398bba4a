"""Content-addressed WARC archive: payloads are deduplicated by SHA-256 and stored separately from headers.

An archive is a folder with two Parquet tables. ``payloads`` is bucketed by digest; ``headers`` holds each record's
exact header bytes and payload digest. Joining them restores the original records while shuffling only the headers.
Digests are checked for collisions against a second hash on write, and verified on every read.
"""

import json
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import InputError
from touchline.llm.staging import (
    PARQUET_OPTIONS,
    shuffle_partitions,
    stage,
    write_wide_bucketed,
)
from touchline.llm.warc import RECORD_COLUMNS, sha1_hex_to_base32, get_header_field
from touchline.operators.skew import skew_join
from touchline.sources import storage
from touchline.sources.buckets import read_bucketed

_HEADERS_SCHEMA = (
    "warc_header binary, http_header binary, address string, is_first_use boolean"
)
_PAYLOADS_SCHEMA = "address string, uses long, payload binary"
_MANIFEST_FILE = "manifest.json"

# WARC 1.1 profile URI for revisit records whose payload is unchanged.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Convert rows of ``page_id``, ``url`` and ``html`` to WARC records and write them to a new archive.

    The payload is the UTF-8 encoded HTML. When pages share a payload of at least ``min_revisit_bytes``, the page with
    the lowest ID becomes a ``response`` and the rest become ``revisit`` records that refer to it and have no payload.
    Records store the ID in the ``Page-ID`` field and use ``captured_at`` (default: now) as their date.

    Null HTML is treated as empty. A null or empty URL becomes ``about:blank``, and control characters and spaces in
    URLs are percent-encoded. Pages with a null ID omit ``Page-ID`` and sort last; ties on ID are broken by ascending
    URL. Rows are deduplicated on all three columns. Empty input produces an empty archive.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    content_df = pages.select("page_id", _target_uri("url").alias("uri"), payload)
    digests_df = stage(
        content_df.select("page_id", "uri", *_payload_digest_columns())
        .distinct()
        .withColumn("record_id", _record_id())
    )

    sort_key = F.struct(F.isnull("page_id"), "page_id", "uri", "record_id")
    originals_df = _aggregate_with_collision_check(
        digests_df, F.min(sort_key).alias("original")
    )
    is_original = F.col("record_id") == F.col("original.record_id")
    is_revisit = ~is_original & (F.col("length") >= min_revisit_bytes)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("length"),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(warc_date),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), sha1_hex_to_base32(F.col("sha1"))
            ),
            "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
            "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
            "Page-ID": F.col("page_id"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("length")),
        },
    )
    headers_df = skew_join(digests_df, originals_df, ["address"]).select(
        warc_header.alias("warc_header"),
        http_header.alias("http_header"),
        F.when(~is_revisit & (F.col("length") > 0), F.col("address")).alias("address"),
        is_original.alias("is_first_use"),
    )
    _write_archive(headers_df, content_df, folder)
    storage.release(digests_df)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write WARC records of any type, as returned by ``read_warc``, to a new archive.

    Null headers and payloads are treated as empty. Duplicate records are preserved on restore.
    """
    content_df = records.select(
        *[F.coalesce(column, F.lit(b"")).alias(column) for column in RECORD_COLUMNS]
    )
    row_id = F.monotonically_increasing_id().alias("number")
    digests_df = stage(
        content_df.select(
            "warc_header", "http_header", *_payload_digest_columns(), row_id
        )
    )
    headers_df = skew_join(
        digests_df,
        _aggregate_with_collision_check(digests_df, F.min("number").alias("earliest")),
        ["address"],
    ).selectExpr(
        "warc_header",
        "http_header",
        "if(length > 0, address, NULL) AS address",
        "number = earliest AS is_first_use",
    )
    _write_archive(headers_df, content_df, folder)
    storage.release(digests_df)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Restore an archive's records byte for byte. A missing or corrupt payload fails the job.

    The first record for each payload is restored with a bucketed join. Any number of other records may share that
    payload, so they use a separate join whose skewed partitions Spark can split.
    """
    if not storage.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        raise InputError(f"{folder} is not a finished archive")
    n_buckets = (
        spark.read.schema("buckets int")
        .json(f"{folder}/{_MANIFEST_FILE}")
        .first()
        .buckets
    )
    headers_df = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{folder}/headers")
    payloads_df = read_bucketed(
        spark, f"{folder}/payloads", _PAYLOADS_SCHEMA, ["address"], n_buckets
    )
    shared_payloads_df = (
        spark.read.schema(_PAYLOADS_SCHEMA)
        .parquet(f"{folder}/payloads")
        .filter("uses > 1")
    )

    with_payload_df = headers_df.filter("address IS NOT NULL")
    joined_df = with_payload_df.filter("is_first_use").join(
        payloads_df, "address", "left"
    )
    joined_df = joined_df.unionByName(
        with_payload_df.filter("NOT is_first_use").join(
            shared_payloads_df, "address", "left"
        )
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("Missing or damaged payload "), "address")
    )
    verified_payload = F.when(
        F.sha2("payload", 256) == F.col("address"), F.col("payload")
    ).otherwise(integrity_error)
    header_only_df = headers_df.filter("address IS NULL").withColumn(
        "payload", F.lit(b"")
    )
    return (
        joined_df.withColumn("payload", verified_payload)
        .select(*RECORD_COLUMNS)
        .union(header_only_df.select(*RECORD_COLUMNS))
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index of response and revisit records with their ``page_id``, ``url`` and ``record_type``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the full payload, not read from headers.
    A revisit takes both, along with ``refers_to``, from the response it references. They are null if that response
    is not in ``records``.
    """
    parsed_df = records.select(
        get_header_field("Page-ID").try_cast("long").alias("page_id"),
        get_header_field("WARC-Target-URI").alias("url"),
        get_header_field("WARC-Type").alias("record_type"),
        get_header_field("WARC-Record-ID").alias("record_id"),
        get_header_field("WARC-Refers-To").alias("original"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    parsed_df = stage(parsed_df)
    responses_df = parsed_df.filter("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "record_id AS original", "page_id AS refers_to", "payload_bytes", "sha1"
    )
    revisits_df = parsed_df.filter("record_type = 'revisit'").drop(
        "payload_bytes", "sha1"
    )
    resolved_df = skew_join(revisits_df, originals_df.distinct(), ["original"], "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        sha1_hex_to_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _payload_digest_columns() -> list[Column]:
    return [
        F.sha2("payload", 256).alias("address"),
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("length"),
    ]


def _aggregate_with_collision_check(
    digests_df: DataFrame, agg_expr: Column
) -> DataFrame:
    """Aggregate by ``address``, failing if a secondary hash reveals a SHA-256 collision."""
    secondary_hash = F.xxhash64("sha1", "length")
    aggregated_df = digests_df.groupBy("address").agg(
        agg_expr, (F.min(secondary_hash) == F.max(secondary_hash)).alias("agree")
    )
    return aggregated_df.filter(
        F.assert_true("agree", "Different payloads have one SHA-256").isNull()
    ).drop("agree")


def _target_uri(url_col: str) -> Column:
    def percent_encode(character: Column) -> Column:
        needs_encoding = (F.ascii(character) <= 0x20) | (F.ascii(character) == 0x7F)
        return F.when(needs_encoding, F.concat(F.lit("%"), F.hex(character))).otherwise(
            character
        )

    encoded_url = F.array_join(F.transform(F.split(url_col, ""), percent_encode), "")
    safe_url = F.when(F.col(url_col).rlike(r"[\x00-\x20\x7F]"), encoded_url).otherwise(
        F.col(url_col)
    )
    return F.when(F.col(url_col) != "", safe_url).otherwise("about:blank")


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries produce the same ID."""
    name = F.concat_ws(" ", "address", "uri", F.col("page_id").cast("string"))
    return F.regexp_replace(
        F.sha2(name, 256),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block from the start line and non-null fields, terminated by a blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _write_archive(headers_df: DataFrame, content_df: DataFrame, folder: str) -> None:
    """Write the deduplicated payloads and the headers, then the manifest that marks the archive as complete."""
    spark = headers_df.sparkSession
    if storage.exists(spark, folder):
        raise InputError(f"{folder} exists already")
    # Match the bucket count to the aggregation's partition count so that payloads are only shuffled once.
    n_buckets = shuffle_partitions(spark)
    payloads_df = (
        content_df.filter("octet_length(payload) > 0")
        .groupBy(F.sha2("payload", 256).alias("address"))
        .agg(F.count("*").alias("uses"), F.first("payload").alias("payload"))
    )
    write_wide_bucketed(payloads_df, f"{folder}/payloads", ["address"], n_buckets)
    headers_df.write.options(**PARQUET_OPTIONS).parquet(f"{folder}/headers")
    storage.write_text(
        spark, f"{folder}/{_MANIFEST_FILE}", json.dumps({"buckets": n_buckets})
    )
