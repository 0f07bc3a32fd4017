"""Tables that grow by whole parts and never rewrite old files.

A part's rows are stored first and the part is listed after that, so a job that
stops halfway leaves the table as it was. One job at a time may add parts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotelens.streaming.batches import read_table


def listed_parts(spark: SparkSession, path: str) -> list[Row]:
    """The parts of a table in the order they came, each with the facts it was stored with."""
    parts = read_table(spark, f"{path}/parts")
    # one row for each part ever added: few enough to list
    return parts.orderBy("number").collect() if parts is not None else []


def add_part(rows: DataFrame, path: str, **facts: int | None) -> DataFrame:
    """Store rows as a new part, with whole numbers that say what it holds; return the rows as stored."""
    spark = rows.sparkSession
    number, name = len(listed_parts(spark, path)), f"p{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/rows/part={name}")
    entry = {"number": F.lit(number), "part": F.lit(name)} | {fact: F.lit(value).cast("long") for fact, value in facts.items()}
    spark.range(1).select(*[value.alias(fact) for fact, value in entry.items()]).write.mode("append").parquet(f"{path}/parts")
    return spark.read.parquet(f"{path}/rows/part={name}")


def read_parts(spark: SparkSession, path: str, parts: list[Row]) -> DataFrame | None:
    """The rows of some parts with their part's name in ``part``; None when there are no parts."""
    if not parts:
        return None
    return spark.read.option("basePath", f"{path}/rows").parquet(*[f"{path}/rows/part={part['part']}" for part in parts])
