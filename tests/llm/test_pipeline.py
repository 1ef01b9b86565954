"""Tests for the corpus pipeline. All documents, including the email address, are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string"
QUESTION = generate_text("question", 30)


def write_corpus_folder(spark, data_dir, rows):
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "entities": F.lit(1),
        "kept": F.lit(2),
    }
    table(spark, rows, SCHEMA).withColumns(extra_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 400) for doc_id in range(10)} | {
        None: generate_text("long", 30_000)
    }
    dirty_texts = {
        20: None,
        21: "",
        22: " ".join(f"{word.upper()}!!" for word in generate_text(22, 200).split()),
        23: clean_texts[3].replace(" ", "  "),
        24: f"{generate_text(24, 200)} {QUESTION}",
        25: f"{generate_text(25, 200)} jo@example.com",
    }
    rows = [
        (*row, "en", None)
        for row in [*clean_texts.items(), *dirty_texts.items(), (0, clean_texts[0])]
    ]
    actual = corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, rows)
    ).collect()

    texts = {row.doc_id: row.text for row in actual}
    pseudonymized = texts.pop(25)
    assert texts == clean_texts and len(actual) == len(clean_texts) + 1
    assert (
        pseudonymized.startswith(generate_text(25, 200))
        and "@" in pseudonymized
        and "jo@example" not in pseudonymized
    )
    assert all(
        row.round_trip and row.ids and row.n_chars == len(row.text) for row in actual
    )
    assert {(row.entities, row.kept) for row in actual} == {(1, 2)}


def test_stages_handle_empty_input_and_all_but_last_preserve_schema(spark, tmp_path):
    data_dir = write_corpus_folder(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 5
    assert [result.dtypes for result in results[:-1]] == [docs_df.dtypes] * 4
