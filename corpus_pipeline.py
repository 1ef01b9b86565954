"""Convert raw documents to token ids: filter, deduplicate, decontaminate, anonymise and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.frames import staged
from flagfall.llm.pieces import encode_pieces
from flagfall.llm.pii import replace_personal_data
from flagfall.llm.quality import drop_low_quality
from flagfall.llm.queries import PIECE_MODEL, get_surrogate_key, read_table
from flagfall.llm.simhash import drop_near_duplicates
from flagfall.llm.tokenizing import get_tokenizer_path
from flagfall.session import build_session
from flagfall.sources.parquet import save_table
from flagfall.storage.files import check_locations
from flagfall.storage.scratch import drop_materialized


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or atypical for their language."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in `sf_dir`. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates, keeping every row and updating `n_chars` for changed text."""
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    anonymised_df = replace_personal_data(
        wrapped_df.withColumn("original", F.col("original").dropFields("text")),
        get_surrogate_key(spark),
    )
    columns = {name: F.col("original").getField(name) for name in docs.columns}
    columns["text"] = F.col("text")
    if "n_chars" in columns:
        is_changed = F.size("entities") > 0
        columns["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return anonymised_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's best segmentations and verify that they decode. Null text yields no ids."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_df = docs
        docs = staged(stage(spark, docs, sf_dir), name)
        drop_materialized(previous_df)
    return docs


def main() -> None:
    """Run the pipeline from the command line and save its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to write to")
    arguments = parser.parse_args()
    spark = build_session()
    check_locations(spark, [arguments.data_dir], arguments.output)
    encoded_df = run(spark, arguments.data_dir)
    save_table(encoded_df, arguments.output)
    drop_materialized(encoded_df)


if __name__ == "__main__":
    main()
