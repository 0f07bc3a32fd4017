"""Ready-to-run corpus jobs: each reads its table from ``tables_dir`` and returns its result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm import bpe, collocations, line_dedup, packing, pseudonyms, quality
from quotelens.llm import text_duplicates, token_counts, vector_duplicates, vector_search, window_packing
from quotelens.llm.tables import read_table

PSEUDONYM_KEY_SETTING = "spark.quotelens.pseudonymKey"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key from the session's settings; without one, a key for trials only."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, "trial key")


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by pseudonyms: doc_id, text."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", pseudonyms.pseudonymised(F.col("text"), pseudonym_key(spark)).alias("text"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, placed in training sequences of 2048 tokens."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, learned from the labelled documents outside the held-out quarter."""
    docs, held_out = read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_on_sample(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def encode_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; digests of both."""
    vocabulary = Path(tokenizer_file("byte_bpe_50k.json")).read_text()
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode_text(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and group of each."""
    return vector_duplicates.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents by pairs of words: the group of each."""
    return text_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary: doc_id, n_tokens."""
    pieces = token_counts.ranked_pieces(tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_counts.token_count(F.col("text"), pieces).alias("n_tokens"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that repeat earlier ones."""
    return line_dedup.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def fill_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in windows of 1024 tokens, with next to no padding."""
    tokenizer = Path(tokenizer_file("byte_bpe_50k.json")).read_text()
    return window_packing.pack_windows(read_table(spark, tables_dir, "documents"), tokenizer)


def find_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of two and three words in each language."""
    return collocations.best_phrases(read_table(spark, tables_dir, "documents"), 2000)
