"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage
before kept, and returns a frame; all but the last return the columns of
``docs``. ``run`` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm import line_dedup, packing, pseudonyms, quality, text_duplicates
from quotelens.llm.queries import pseudonym_key, tokenizer_file
from quotelens.llm.tables import read_table, store


def with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text, and the character count if there is one."""
    columns = docs.columns
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in columns else docs


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a number of each row in the order of doc_id, and return its column's name.

    It is the doc_id itself unless some are null or repeated. The name is longer than any other, so
    it can't clash.
    """
    name, key = "row".ljust(1 + max(map(len, docs.columns)), "_"), F.col("doc_id").cast("long")
    if docs.groupBy(key.alias("id")).count().filter("id is null or count > 1").isEmpty():
        return docs.withColumn(name, key), name
    ordered = docs.orderBy(key.asc_nulls_last(), F.xxhash64("text"))
    return store(ordered.withColumn(name, F.monotonically_increasing_id()), "row-keys"), name


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose labelled neighbours speak for good quality; all of them if no label belongs to a document."""
    model = quality.fit_on_sample(docs, read_table(spark, tables_dir, "labels"))
    if not len(model.labels):
        return docs
    return docs.filter(quality.quality_score(F.col("text"), model) >= 0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that repeat earlier ones."""
    keyed, key = with_row_key(docs)
    cleaned = line_dedup.without_repeated_lines(keyed.select(F.col(key).alias("doc_id"), "text"))
    cleaned = cleaned.select(F.col("doc_id").alias(key), F.col("text").alias(key + "text"))
    return with_text(keyed.join(cleaned, key), F.col(key + "text")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates by runs of five words."""
    keyed, key = with_row_key(docs)
    groups = text_duplicates.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    kept = groups.filter("kept").select(F.col("doc_id").alias(key))
    return keyed.join(store(kept, "kept"), key, "left_semi").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and secrets."""
    return with_text(docs, pseudonyms.pseudonymised(F.col("text"), pseudonym_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, Path(tokenizer_file("word_bpe_49k.json")).read_text())


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
