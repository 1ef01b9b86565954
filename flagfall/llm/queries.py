"""Queries that run the corpus operators with default settings, given `(spark, data_dir)`.

`data_dir` holds `documents`, `benchmark`, `pages` and `conversations`, each as `<name>.parquet`.
Where an operator returns whole texts or files, its query returns their sizes and digests.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.decontamination import mark_contamination
from flagfall.llm.pieces import encode_pieces
from flagfall.llm.pii import replace_personal_data
from flagfall.llm.quality import evaluate_quality
from flagfall.llm.simhash import simhash_groups
from flagfall.llm.substring_dedup import remove_repeated_passages
from flagfall.llm.suffix_dedup import remove_repeated_bytes
from flagfall.llm.token_files import read_token_files, write_token_files
from flagfall.llm.tokenizing import get_tokenizer_path
from flagfall.llm.warc import build_page_index, read_warc, write_warc
from flagfall.queries.folder import table_path
from flagfall.storage.scratch import create_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SURROGATE_KEY_SETTING = "spark.flagfall.surrogate.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate key, or a non-secret default suitable only for testing."""
    if secret := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return secret.encode()
    logging.getLogger(__name__).warning(
        "%s is not set: using a public key", SURROGATE_KEY_SETTING
    )
    return b"flagfall public trial key"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _removed_size() -> Column:
    return F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, along with the surrogate spans."""
    pseudonymized = replace_personal_data(
        _read_texts(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymized.withColumn("n_entities", F.size("entities"))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four SentencePiece segmentations and its round-trip flag."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.drop("text").withColumn("n_pieces", F.size("ids"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, length and token id checksum."""
    output_dir = create_scratch_path(spark, "token-files")
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        get_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


ARCHIVED_PAGES_SQL = """
    SELECT
        page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', last_id, NULL) AS refers_to
    FROM (
        SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with payload deduplication and read back their index."""
    output_dir = create_scratch_path(spark, "archives")
    write_warc(
        read_table(spark, data_dir, "pages"),
        output_dir,
        fetched_at=datetime.now(timezone.utc),
    )
    return build_page_index(read_warc(spark, output_dir)).drop("url")


REPEATED_PASSAGES_SQL = r"""
    WITH words AS (
        SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
    ), runs AS (
        SELECT *, string_agg(word, ' ') OVER fifty AS run, count(*) OVER fifty AS size
        FROM words
        WINDOW fifty AS (PARTITION BY doc_id ORDER BY place DESC ROWS 49 PRECEDING)
    ), judged AS (
        SELECT *, size = 50 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_later FROM runs
    ), covered AS (
        SELECT *, bool_or(is_later) OVER fifty AS is_removed
        FROM judged
        WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
    )
    SELECT
        doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
            AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in earlier documents and count each document's removed words."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _removed_size().alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte sequences seen in earlier documents and count each document's removed bytes."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _removed_size().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    return simhash_groups(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, language profile distances and `kept` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")
