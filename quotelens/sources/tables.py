"""Readers for the four raw tables, each with its fixed schema.

Parquet columns are selected by name and cast to the declared types, so extra
columns are ignored and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A pattern that a file stream reads the table by, be it one file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_fixed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table's declared columns, each cast to its declared type."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_trade_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade report archive, one row per delivered report."""
    return read_fixed(spark, table_path(tables_dir, "trade_reports"), schemas.TRADE_REPORTS)


def read_rfq_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw request message log, one row per delivered record."""
    return read_fixed(spark, table_path(tables_dir, "rfq_messages"), schemas.RFQ_MESSAGES)


def read_counterparty_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_fixed(spark, table_path(tables_dir, "counterparties"), schemas.COUNTERPARTIES)


def read_instrument_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_fixed(spark, table_path(tables_dir, "instruments"), schemas.INSTRUMENTS)
