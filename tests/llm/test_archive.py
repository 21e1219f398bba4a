"""Tests for WARC archiving. All pages and records are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_rows_equal,
    run_duckdb_query,
    get_executed_plan,
    sorted_rows,
)
from tests.llm.corpora import create_df, with_conflicting_columns
from touchline.errors import InputError
from touchline.llm import archive, warc
from touchline.llm.definitions import ARCHIVED_PAGES_SQL
from touchline.llm.queries import archived_pages
from touchline.session import changed_settings

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(
    record_type: bytes, block: bytes, content_type: bytes = b"application/http"
) -> bytes:
    headers = b"warc-type:  %s\r\nContent-Type: %s\r\ncontent-length: %d" % (
        record_type,
        content_type,
        len(block),
    )
    return b"WARC/1.0\r\n" + headers + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_gzip_members(warc_dir) -> list[bytes]:
    """Return the decompressed content of every gzip member of the WARC files in ``warc_dir``, sorted."""
    members = []
    for data in (path.read_bytes() for path in warc_dir.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(data))
            data = decompressor.unused_data
    return sorted(members)


def test_sample_matches_sql_definition_and_restore_uses_bucketed_scan(
    spark, samples, tmp_path
):
    assert_rows_equal(
        archived_pages(spark, str(samples / "sf0.01"), tmp_path),
        run_duckdb_query(samples / "sf0.01", ARCHIVED_PAGES_SQL),
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Bucketed: true" in get_executed_plan(
            archive.restore_records(spark, f"{tmp_path}/archive")
        )
    assert not spark.catalog.listTables(pattern="bucketed_*")


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_archives_edge_case_pages_and_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n"
    long_html = "x" * 5_000_000
    pages = [
        (7, "http://a.test/", adversarial_html),
        (3, "http://a.test/x y\r\nPage-ID: 9", adversarial_html),
        (None, "", adversarial_html),
    ]
    pages += [
        (1, None, None),
        (2, None, ""),
        (4, "u", long_html),
        (4, "u", long_html),
        (5, "u", "ab"),
        (6, "u", "ab"),
    ]
    archive_dir = f"{tmp_path}/it's an archive"
    warc_dir = tmp_path / "some files"
    warc_date = datetime(2025, 1, 2, tzinfo=UTC)
    archive.archive_pages(
        with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)),
        archive_dir,
        warc_date,
        min_revisit_bytes,
    )
    warc.write_warc(archive.restore_records(spark, archive_dir), str(warc_dir))

    def build_expected_row(
        page_id: int | None, html: str, original_id: int | None = None
    ) -> tuple:
        payload = html.encode()
        original_id = original_id if len(payload) >= min_revisit_bytes else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    actual = sorted_rows(archive.build_page_index(warc.read_warc(spark, str(warc_dir))))
    assert [row[:5] for row in actual] == [
        build_expected_row(*page)
        for page in [
            (1, ""),
            (2, "", 1),
            (3, adversarial_html),
            (4, long_html),
            (5, "ab"),
            (6, "ab", 5),
            (7, adversarial_html, 3),
        ]
        + [(None, adversarial_html, 3)]
    ]
    assert [row[5] for row in actual[1:3]] == [
        "about:blank",
        "http://a.test/x%20y%0D%0APage-ID:%209",
    ]
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 3
    assert all(
        b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n" in member
        for member in read_gzip_members(warc_dir)
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    response = make_warc_record(
        b"response", b"HTTP/1.0 404 \r\nx:y\r\n\r\n\x00\xff\r\n\r\n"
    )
    records = [
        make_warc_record(b"warcinfo", b"a: b\r\n\r\nc", b"text/plain"),
        make_warc_record(b"request", b""),
        *[response] * 3,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "in/b.warc.gz").write_bytes(gzip.compress(b"".join(records[3:])))
    archive.archive_records(
        warc.read_warc(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    warc.write_warc(
        archive.restore_records(spark, f"{tmp_path}/archive"), f"{tmp_path}/out"
    )
    assert read_gzip_members(tmp_path / "out") == sorted(records)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 2


def test_detects_corrupt_payload_and_truncated_record(spark, tmp_path):
    archive.archive_pages(
        create_df(spark, [(1, "u", "sound")], PAGES_SCHEMA), f"{tmp_path}/archive"
    )
    [path] = (tmp_path / "archive/payloads").glob("*.parquet")
    pq.write_table(
        pq.read_table(path).set_column(2, "payload", pa.array([b"changed"])), path
    )
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="damaged payload"):
        archive.restore_records(spark, f"{tmp_path}/archive").collect()

    (tmp_path / "cut").mkdir()
    (tmp_path / "cut/a.warc").write_bytes(
        make_warc_record(b"response", b"0123456789")[:-6]
    )
    with pytest.raises(Exception, match="does not end where"):
        warc.read_warc(spark, f"{tmp_path}/cut").collect()


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted_rows(archived_pages(spark, str(tmp_path), f"{tmp_path}/out")) == []
    with pytest.raises(InputError, match="exists already"):
        archived_pages(spark, str(tmp_path), f"{tmp_path}/out")


def test_rejects_unsupported_uri_before_running_tasks(spark):
    with pytest.raises(InputError, match="Unsupported address"):
        warc.write_warc(spark.range(1), "ftp://made-up.test/warc")
    with pytest.raises(InputError, match="Unsupported address"):
        warc.read_warc(spark, "ftp://made-up.test/warc")
