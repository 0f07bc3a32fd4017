"""Counterparty and instrument master data: raw pairs for trade synthesis, and a clean
trader/entity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens import schemas
from quotelens.functions.text import trim_ws

PLAIN_PRICE = r"^[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def read_counterparties(counterparties: DataFrame, n: int | None = None) -> DataFrame:
    """(trader_id, legal_entity_id) per master row, repeats kept; the first ``n`` by key if given."""
    pairs = counterparties.select("trader_id", "legal_entity_id")
    if n is None:
        return pairs
    return pairs.orderBy("trader_id", "legal_entity_id").limit(int(n))


def read_instruments(instruments: DataFrame, n: int | None = None) -> DataFrame:
    """(isin, price) for rows whose reference price is a plain non-negative number.

    Padded, negative, empty, textual, thousands-separated or suffixed prices drop
    out; the ISIN is kept exactly as stored.
    """
    text = F.col("ref_price")
    priced = instruments.filter(text.rlike(PLAIN_PRICE)).select(
        "isin", text.try_cast("double").alias("price")
    ).filter(F.col("price").isNotNull())
    if n is None:
        return priced
    return priced.orderBy("isin", "price").limit(int(n))


def load_master_csv(spark: SparkSession, counterparties_csv: str, instruments_csv: str) -> DataFrame:
    """The pairs of both master files, read from CSV with a header line, by field position.

    Quotes inside a field are doubled; fields may hold commas, backslashes and line breaks, and
    keep their outer white space. ``source`` names the file; the other file's columns are null.
    """
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}
    firms = read_counterparties(spark.read.schema(schemas.COUNTERPARTIES).csv(counterparties_csv, **options))
    bonds = read_instruments(spark.read.schema(schemas.INSTRUMENTS).csv(instruments_csv, **options))
    both = firms.withColumn("source", F.lit("counterparties")).unionByName(bonds.withColumn("source", F.lit("instruments")), allowMissingColumns=True)
    return both.select("source", "trader_id", "legal_entity_id", "isin", "price")


def _most_frequent(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key, the most frequent non-null value; ties go to the smallest in code-point order."""
    counted = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counted.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v"))).alias("_b"))
    return best.select(key, F.col("_b._v").alias(out))


def clean_counterparties(counterparties: DataFrame) -> DataFrame:
    """One row per distinct (trader_id, legal_entity_id) with trimmed, most frequent names
    and the number of entities the trader is listed under."""
    trimmed = counterparties.select(
        "trader_id",
        "legal_entity_id",
        trim_ws("trader_name").alias("trader_name"),
        trim_ws("legal_entity_name").alias("legal_entity_name"),
    )
    pairs = trimmed.select("trader_id", "legal_entity_id").distinct()
    trader_names = _most_frequent(trimmed, "trader_id", "trader_name", "trader_name")
    entity_names = _most_frequent(trimmed, "legal_entity_id", "legal_entity_name", "legal_entity_name")
    entity_counts = pairs.groupBy("trader_id").agg(F.count(F.lit(1)).cast("long").alias("entity_count"))
    return (
        pairs.join(trader_names, "trader_id", "left")
        .join(entity_names, "legal_entity_id", "left")
        .join(entity_counts, "trader_id", "left")
        .select("trader_id", "legal_entity_id", "trader_name", "legal_entity_name", "entity_count")
    )
