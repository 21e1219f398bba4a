"""Streaming reads and writes of WARC 1.1 files on shared storage from Spark tasks.

Each record is a row of three binary columns that preserve its exact bytes: ``warc_header`` (including the trailing blank
line), ``http_header`` (likewise; empty unless the block is an HTTP message) and ``payload`` (the rest of the block).
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import InputError
from touchline.llm.staging import stage
from touchline.sources import storage
from touchline.sources.addresses import StorageLocation, resolve_executor_location

RECORD_COLUMNS = ["warc_header", "http_header", "payload"]
HEADER_TERMINATOR = b"\r\n\r\n"

# Spark's base-32 alphabet and the standard RFC 4648 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BATCH_BYTES = 4 * 2**20
_GZIP_MAGIC, _GZIP_FRAMING = b"\x1f\x8b", 31
_CONTENT_LENGTH_RE = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_RE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def get_header_field(name: str) -> Column:
    """Extract a field value from the ``warc_header`` column, or null if it is missing or empty."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.col("warc_header").cast("string"), pattern, 1), F.lit("")
    )


def sha1_hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to the Base32 used in WARC headers. Every ten hex digits map to eight characters."""
    chunks = [
        F.lpad(F.conv(F.substring(sha1_hex, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    ]
    return F.translate(F.concat(*chunks), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def write_warc(
    records: DataFrame, output_dir: str, compression_level: int = 1
) -> DataFrame:
    """Write one file per non-empty partition to a new directory and return each file's ``path`` and ``n_records``.

    Each record is a separate gzip member, so readers can seek to it. Files are written to a temporary path and renamed
    when complete, and task retries use the same final name. Empty input produces an empty directory.
    """
    spark = records.sparkSession
    address = resolve_executor_location(spark, output_dir)
    if storage.exists(spark, output_dir):
        raise InputError(f"{output_dir} exists already")
    storage.make_folder(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, dir_path = address.open()
        filename = f"part-{first_batch['task'][0].as_py():05d}.warc.gz"
        temp_path = f"{dir_path}/.{uuid.uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as out:
            for batch in chain([first_batch], batches):
                for parts in zip(
                    *(batch[column].to_pylist() for column in RECORD_COLUMNS)
                ):
                    out.write(
                        zlib.compress(
                            b"".join([*parts, HEADER_TERMINATOR]),
                            compression_level,
                            _GZIP_FRAMING,
                        )
                    )
                record_count += batch.num_rows
        fs.move(temp_path, f"{dir_path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{address.uri}/{filename}"], "n_records": [record_count]}
        )

    record_cols = [
        F.coalesce(column, F.lit(b"")).alias(column) for column in RECORD_COLUMNS
    ]
    output_df = records.select(*record_cols, F.spark_partition_id().alias("task"))
    return stage(output_df.mapInArrow(write_partition, "path string, n_records long"))


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory. A corrupt or truncated file fails the job."""
    options = resolve_executor_location(spark, input_dir).options

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with _open_warc(StorageLocation(path, options)) as stream:
                for record in _iter_records(stream, path):
                    buffer.append(record)
                    buffered_bytes += sum(map(len, record))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*buffer)), RECORD_COLUMNS)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), RECORD_COLUMNS)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, ", ".join(f"{column} binary" for column in RECORD_COLUMNS)
    )


@contextmanager
def _open_warc(address: StorageLocation) -> Iterator[BinaryIO]:
    fs, path = address.open()
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BATCH_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def _iter_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes, bytes]]:
    while line := stream.readline():
        lines = [line]
        while line.strip():
            lines.append(line := stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_RE.search(header)
        if not (header.startswith(b"WARC/") and length_match):
            raise ValueError(f"{path}: not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(HEADER_TERMINATOR)) != HEADER_TERMINATOR:
            raise ValueError(f"{path}: a record does not end where its header says")
        payload_offset = (
            block.find(HEADER_TERMINATOR)
            if _HTTP_CONTENT_TYPE_RE.search(header)
            else -1
        )
        payload_offset = (
            0 if payload_offset < 0 else payload_offset + len(HEADER_TERMINATOR)
        )
        yield header, block[:payload_offset], block[payload_offset:]
