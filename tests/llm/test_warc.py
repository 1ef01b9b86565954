"""Test WARC reading, writing and recovery with synthetic pages and simulated corruption."""

import gzip
import hashlib
import io
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagfall.llm import queries
from flagfall.llm.warc import build_page_index, read_warc, recover_archives, write_warc
from flagfall.llm.warc_records import (
    Gap,
    Record,
    format_record,
    format_sha1_digest,
    recover_records,
)
from tests.llm.corpus import as_multiset, generate_text, query_duckdb, table

PAGE_SCHEMA = "page_id long, url string, html string"
FETCH_TIME = datetime(2024, 1, 15, tzinfo=timezone.utc)


def make_record(record_id, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-15",
    }
    return format_record(
        headers, generate_text(record_id, 40).encode() if block is None else block
    )


def scan_archive(archive, max_record_bytes=1 << 24):
    entries = list(recover_records(io.BytesIO(archive), max_record_bytes))
    offsets = [0, *(offset for entry in entries for offset in entry[:2]), len(archive)]
    assert offsets[::2] == offsets[1::2], "records and gaps cover the file exactly"
    return [
        e.reason if isinstance(e, Gap) else e.headers["warc-record-id"] for e in entries
    ]


def expected_index_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise WARC/1.1\r\nmore \x1f\x8b\x08 noise\r\n\r\n", "no_version_line"),
        (
            make_record(2).replace(b"Content-Length: ", b"Content-Length: x"),
            "bad_header",
        ),
        (make_record(2)[:40], "bad_header"),
        (make_record(2)[:-30], "bad_length"),
        (
            make_record(2).replace(b"Content-Length: ", b"Content-Length: 9"),
            "truncated",
        ),
        (
            make_record(2).replace(b"Content-Length: ", b"Content-Length: 999999"),
            "too_large",
        ),
        (make_record(2)[:-9] + b"?" + make_record(2)[-8:], "bad_digest"),
        (gzip.compress(make_record(2))[:-6] + bytes(6), "bad_gzip"),
        (gzip.compress(bytes(1 << 25)), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reading_resumes_after_each_corruption_type(damaged, reason):
    assert scan_archive(make_record(1) + damaged + make_record(3) + make_record(4)) == [
        "1",
        reason,
        "3",
        "4",
    ]


@settings(deadline=None)
@given(st.booleans(), st.integers(0, 1500), st.integers(0, 400), st.binary(max_size=40))
def test_recovers_all_intact_records(compressed, start, size, noise):
    members = [
        gzip.compress(make_record(n)) if compressed else make_record(n)
        for n in range(8)
    ]
    archive = b"".join(members)
    corrupted = archive[:start] + noise + archive[start + size :]
    assert {str(n) for n, member in enumerate(members) if member in corrupted} <= {
        *scan_archive(corrupted)
    }


def make_record_without_block_digest(payload, http_header="Server: test", **overrides):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": 1,
        "WARC-Date": "2024-01-15",
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(b"page").digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    block = f"HTTP/1.1 200 OK\r\n{http_header}\r\n\r\n".encode() + payload
    return format_record(headers | overrides, block).replace(
        b"WARC-Block-Digest", b"Remark"
    )


def test_falls_back_to_payload_digest_when_block_digest_is_missing():
    assert scan_archive(make_record_without_block_digest(b"page") + make_record(2)) == [
        "1",
        "2",
    ]
    assert scan_archive(make_record_without_block_digest(b"pagE") + make_record(2)) == [
        "bad_digest",
        "2",
    ]


def test_http_headers_may_end_without_carriage_returns():
    archive = make_record_without_block_digest(
        b"ge", "Server: test\n\npa", **{"WARC-Payload-Digest": None}
    )
    (record,) = recover_records(io.BytesIO(archive), 1 << 20)
    assert record.payload == b"pa\r\n\r\nge"


def test_skips_digest_check_for_encoded_or_incomplete_payloads():
    records = [
        make_record_without_block_digest(
            b"4\r\npage\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
        ),
        make_record_without_block_digest(b"", **{"WARC-Type": "revisit"}),
        make_record_without_block_digest(b"pa", **{"WARC-Truncated": "length"}),
        make_record_without_block_digest(b"pa", **{"WARC-Segment-Number": 1}),
    ]
    assert scan_archive(b"".join(records)) == ["1"] * 4


def test_does_not_parse_records_nested_in_payload():
    assert scan_archive(
        make_record(1, make_record(2) + gzip.compress(make_record(3))) + make_record(4)
    ) == ["1", "4"]


def test_handles_large_gaps_large_records_and_truncation():
    archive = (
        bytes(3 << 20)
        + make_record(1, bytes(3 << 20))
        + gzip.compress(make_record(2))[:-20]
    )
    assert scan_archive(archive) == ["no_version_line", "1", "truncated"]


def test_reads_multiple_records_from_one_gzip_member():
    entries = list(
        recover_records(
            io.BytesIO(gzip.compress(make_record(1) + make_record(2))), 1 << 20
        )
    )
    assert [type(entry) for entry in entries] == [Record, Record]


def test_edge_case_pages_round_trip_with_revisits(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = generate_text(1, 300_000)
    pages = [
        (1, large_html, 9),
        (9, large_html, None),
        (9, large_html, None),
        (None, large_html, 9),
        (2, small_html, None),
    ]
    pages += [
        (3, small_html, None),
        (4, None, None),
        (5, "", None),
        (6, huge_html, 7),
        (7, huge_html, None),
    ]
    pages += [(-8, "\r\n\r\nWARC/1.1\r\n", None)]
    urls = [
        None,
        "http://example.com/a b\r\nWARC-Type: fake",
        *["http://example.com/"] * 9,
    ]
    rows = [(page_id, url, html) for (page_id, html, _), url in zip(pages, urls)]
    write_warc(
        table(spark, rows, PAGE_SCHEMA).withColumn("payload", F.lit(1)),
        f"{tmp_path}/w",
        FETCH_TIME,
    )
    entries = read_warc(spark, f"{tmp_path}/w")
    index = build_page_index(entries).collect()
    assert as_multiset(row[:5] for row in index) == as_multiset(
        expected_index_row(*page) for page in pages
    )
    target_urls = {row.url for row in index}
    assert {
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20fake",
    } < target_urls
    assert as_multiset(
        entries.select("page_id", "payload_digest").collect()
    ) == as_multiset((row.page_id, row.payload_digest) for row in index)


def test_recovers_corrupted_archive_and_logs_gap(spark, tmp_path):
    rows = [
        (page_id, "http://example.com/", generate_text(page_id % 3, 400))
        for page_id in range(4)
    ]
    write_warc(table(spark, rows, PAGE_SCHEMA, 1), f"{tmp_path}/w", FETCH_TIME)
    target_record = read_warc(spark, f"{tmp_path}/w").filter("page_id = 3").first()
    (archive_path,) = (tmp_path / "w").glob("*.warc.gz")
    content = archive_path.read_bytes()
    archive_path.write_bytes(
        content[: target_record.start + 50]
        + bytes(9)
        + content[target_record.start + 59 :]
    )

    recover_archives(spark, f"{tmp_path}/w", f"{tmp_path}/out")
    gaps = spark.read.parquet(f"{tmp_path}/out/entry=gap").select("start", "end")
    assert as_multiset(gaps.collect()) == [(target_record.start, target_record.end)]
    index = (
        build_page_index(spark.read.parquet(f"{tmp_path}/out")).drop("url").collect()
    )
    assert as_multiset(index) == as_multiset(
        [
            (0, None, None, "revisit", None),
            expected_index_row(1, rows[1][2]),
            expected_index_row(2, rows[2][2]),
        ]
    )


def test_handles_empty_input(spark, tmp_path):
    write_warc(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/w", FETCH_TIME)
    assert build_page_index(read_warc(spark, f"{tmp_path}/w")).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    expected = query_duckdb(queries.ARCHIVED_PAGES_SQL, small_dir, "pages")
    assert as_multiset(queries.archived_pages(spark, small_dir).collect()) == expected
