"""Tables that streams write batch by batch, and starting a stream.

Every row is stored under its batch's number and a batch replaces only its own
rows, so a batch that runs again after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, path: str, batch_id: int, *extra_partitions: str, format: str = "parquet", **options) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing only that batch."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.format(format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy("batch_id", *extra_partitions)
        .save(path)
    )


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame | None:
    """A stored table, or None when nothing has been written there yet; other errors are raised."""
    try:
        return spark.read.format(format).load(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def left_by_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` stored; only its folder is read."""
    return read_table(spark, f"{path}/batch_id={int(batch_id) - 1}")


def start_stream(writer, checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
