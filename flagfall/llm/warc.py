"""Write WARC archives with payload deduplication, and read them with corruption recovery."""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.frames import broadcast_if_within_limits, coalesce_to_empty, staged
from flagfall.llm.task_files import create_file, list_files, open_file
from flagfall.llm.tasks import BLOCK_BYTES, iter_blocks, map_batches
from flagfall.llm.warc_records import (
    Gap,
    Record,
    parse_digest,
    format_record,
    format_sha1_digest,
    recover_records,
)
from flagfall.storage.files import HadoopFileSystem, check_locations, replacing
from flagfall.storage.scratch import drop_materialized

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ENTRY_SCHEMA = (
    "file string, start long, end long, gap_reason string, record_type string, record_id string, "
    "refers_to string, page_id long, url string, date string, payload binary, payload_digest string"
)


def write_warc(
    pages: DataFrame, folder: str, fetched_at: datetime, min_revisit_bytes: int = 1000
) -> None:
    """Overwrite `folder` with archives of one gzipped record per (`page_id`, `url`, `html`) row.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as the response, and the others as revisits that refer to it. Rows that tie for
    the largest id are all responses, and null ids sort lowest. A null `html` becomes an empty
    payload, a null `url` becomes `about:blank`, and control characters in a URL are
    percent-encoded. Other columns are ignored, and empty input produces an empty directory.
    """
    spark = pages.sparkSession
    payload = coalesce_to_empty("html").cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("id"), F.col("url").alias("url")
    )
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed = pages.select(
        page.alias("page"), payload.alias("payload"), content_hash.alias("content")
    )
    duplicates = staged(
        hashed.groupBy("content")
        .agg(F.max("page").alias("response"), F.count("content").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies"),
        "repeated-payloads",
    )
    records = hashed.join(
        broadcast_if_within_limits(duplicates), "content", "left"
    ).drop("content")
    date = fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    with replacing(spark, folder) as target:
        fs = HadoopFileSystem(spark, target)
        fs.make_folder(target)
        write_partition = partial(_write_archive, fs.absolute(target), date)
        map_batches(records, write_partition, "path string").count()
    drop_materialized(duplicates)


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read all valid records and corrupt gaps from the `.warc` and `.warc.gz` files under `path`.

    All rows have `file`, `start` and `end`, and their byte ranges cover each file. A gap has a
    `gap_reason`: `bad_gzip`, `truncated`, `no_version_line`, `bad_header`, `bad_length`,
    `bad_digest`, or `too_large` for a record or gzip member above `max_record_bytes`. A record has
    `record_type`, `record_id`, `refers_to`, `page_id`, `url`, `date`, `payload`, and its declared
    `payload_digest` in hex. Each task streams whole files, one record at a time.
    """
    files = list_files(spark, path, "*.{warc,warc.gz}")
    return map_batches(files, partial(_read_archives, max_record_bytes), _ENTRY_SCHEMA)


def recover_archives(spark: SparkSession, path: str, output: str) -> None:
    """Split archives into `entry=record` and `entry=gap` (quarantine) partitions in one pass."""
    check_locations(spark, [path], output)
    entry_type = F.when(F.col("gap_reason").isNull(), "record").otherwise("gap")
    with replacing(spark, output) as target:
        read_warc(spark, path).withColumn("entry", entry_type).write.partitionBy(
            "entry"
        ).parquet(target)


def build_page_index(entries: DataFrame) -> DataFrame:
    """Return one row per response and revisit from `read_warc`, with revisits resolved.

    `payload_bytes` and `payload_digest` (SHA-1) are computed from the stored payload. A revisit
    takes both from its response, whose page id is in `refers_to`. All three are null for a revisit
    whose response is missing.
    """
    records = staged(
        entries.filter(F.col("record_type").isin("response", "revisit")).select(
            *("page_id", "url", "record_type", "record_id", "refers_to"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        ),
        "archive-index",
    )
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit").select(
        "page_id", "url", "record_type", F.col("refers_to").alias("record_id")
    )
    referenced_responses = staged(
        responses.join(
            revisits.select("record_id").distinct(), "record_id", "left_semi"
        )
        .select(
            "record_id",
            "payload_bytes",
            "payload_digest",
            F.col("page_id").alias("refers_to"),
        )
        .dropDuplicates(["record_id"]),
        "revisited-responses",
    )
    resolved = revisits.join(
        broadcast_if_within_limits(referenced_responses), "record_id", "left"
    )
    return (
        responses.withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(resolved)
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
        )
    )


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    rows = (
        row
        for block in iter_blocks(batches, "payload", BLOCK_BYTES)
        for row in block.to_pylist()
    )
    if first_row := next(rows, None):
        path = f"{folder}/pages-{TaskContext.get().partitionId():07}.warc.gz"
        with create_file(path) as file:
            for row in chain([first_row], rows):
                file.write(
                    gzip.compress(
                        _format_page_record(date, **row), compresslevel=4, mtime=0
                    )
                )
        yield ([path],)


def _format_page_record(
    date: str, page: dict, payload: bytes, response: dict | None
) -> bytes:
    digest = format_sha1_digest(hashlib.sha1(payload).digest())
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if response is None or response["id"] == page["id"]:
        return format_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(response, date, digest),
        "WARC-Refers-To-Target-URI": _target_uri(response),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_header)


def _record_id(page: dict, date: str, digest: str) -> str:
    """Build a deterministic id, so any task can refer to a response without waiting for it."""
    name = f"{_target_uri(page)} {page['id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank"
    )


def _read_archives(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    column_names = [column.split()[0] for column in _ENTRY_SCHEMA.split(",")]
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            for entry in recover_records(file, limit):
                rows.append(
                    dict(
                        _extract_entry_fields(entry),
                        file=path,
                        start=entry.start,
                        end=entry.end,
                    )
                )
                buffered_bytes += len(rows[-1].get("payload", b"")) + len(path)
                if buffered_bytes >= BLOCK_BYTES:
                    yield [[row.get(name) for row in rows] for name in column_names]
                    rows, buffered_bytes = [], 0
    yield [[row.get(name) for row in rows] for name in column_names]


def _extract_entry_fields(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return {"gap_reason": entry.reason}
    get_header = entry.headers.get
    page_id = get_header("warc-page-id", "")
    digest = parse_digest(get_header("warc-payload-digest", ""))
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(1 << 63) <= int(page_id) < 1 << 63
    )
    return {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "page_id": int(page_id) if is_int64 else None,
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload": entry.payload,
        "payload_digest": digest and digest[1].hex(),
    }
