"""Stream sources: request messages and trade reports as unbounded tables.

File sources are replayable and record what they have read in the query's
checkpoint, so a restarted query resumes where it stopped, neither losing nor
repeating input. The socket source of the original service is available for
development, but it is not replayable and gives no stream position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens import schemas


def _file_stream(spark, path, schema, format, glob, max_files_per_trigger, options) -> DataFrame:
    reader = spark.readStream.format(format).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.options(**options).load(path)


def read_request_stream(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Raw request lines from the earliest position: log_partition, log_offset,
    received_at and ``value`` (the message exactly as logged). Nothing is parsed
    or dropped."""
    raw = _file_stream(spark, path, schemas.RFQ_MESSAGES, format, glob, max_files_per_trigger, options)
    return raw.select("log_partition", "log_offset", "received_at", F.col("message").alias("value"))


def read_message_stream(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """The request stream with the raw text under its table name ``message``."""
    return read_request_stream(spark, path, **kwargs).withColumnRenamed("value", "message")


def read_request_socket(spark: SparkSession, host: str = "localhost", port: int = 9000) -> DataFrame:
    """Request lines from a text socket, as the original service received them.

    A socket carries no stream position, so every line is put in partition 0
    with a null offset and stamped with its arrival time; such a stream cannot
    be replayed after a restart.
    """
    lines = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return lines.select(
        F.lit(0).cast("int").alias("log_partition"),
        F.lit(None).cast("long").alias("log_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value"),
    )


def read_trade_report_stream(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Trade reports as they are delivered, with the archive's fixed schema."""
    return _file_stream(spark, path, schemas.TRADE_REPORTS, format, glob, max_files_per_trigger, options)
