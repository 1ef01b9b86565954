"""Builders for small test corpora. All texts are synthetic."""

import random
import re

import duckdb

DOCUMENT_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ba be do du fa fi go ka ki lo lu ma me no pa pi ra ro sa su ta te vi zo é ñu".split()
_COMMON_WORDS = "the of and to a in is that it for was on".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate synthetic text in which about a quarter of the words are English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + "." * (rng.random() < 0.08) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return edge-case document rows.

    Covers nulls, blanks, unusual whitespace, non-Latin scripts, duplicate rows and IDs, and a
    long text.
    """
    shared_text = generate_text("shared", 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, shared_text),
        (4, shared_text),
        (4, generate_text("same id", 60)),
        (None, shared_text),
        (None, None),
        (-5, f"  {generate_text('negative', 80)}\n"),
        (6, shared_text.replace(" ", "\t \n")),
        (7, "naïve 東京 🚕 x y \x00 Ünï code"),
        (2**62, f"{generate_text('long', 40_000)} {shared_text}"),
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=2):
    return spark.createDataFrame(rows, schema).coalesce(partitions)


def as_multiset(rows):
    return sorted(map(tuple, rows), key=repr)


def query_duckdb(sql, data_dir, table_name):
    """Run `sql` in DuckDB against one table in `data_dir` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").to_view(table_name)
        return as_multiset(connection.sql(sql).fetchall())
