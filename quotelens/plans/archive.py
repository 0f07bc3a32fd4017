"""An archive of trade reports that grows by merges and never rewrites old files.

Each merge adds its reports as a delta, named by what it holds, so the same
increment merged again is found there and changes nothing. Reading resolves the
archive to the newest delivery of each report id. Compaction gathers deltas of a
past period into one; later compactions leave earlier periods' files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators.trade_quality import latest_delivery
from quotelens.session import stage
from quotelens.streaming.batches import read_table


def _name_of(increment: DataFrame) -> str | None:
    """A name made of an increment's time span and a checksum of its rows; None when it is empty."""
    checksum = F.bit_xor(F.xxhash64("trade_report_id", "received_at"))
    span = increment.distinct().agg(F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at")), F.count("*"), checksum).first()
    return f"{span[0]}_{span[1]}_{span[2]}_{span[3] & (1 << 64) - 1:x}" if span[2] else None


def merge_into_archive(spark: SparkSession, increment: DataFrame, path: str) -> None:
    """Add delivered reports to the archive at ``path``, in any order and cut in any way."""
    newest = stage(latest_delivery(increment))
    name = _name_of(newest)
    if name and read_table(spark, f"{path}/deltas/delta={name}") is None:
        newest.write.parquet(f"{path}/deltas/delta={name}")


def _open_deltas(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the deltas that no compaction has taken up, each with its delta's name."""
    deltas, taken = spark.read.parquet(f"{path}/deltas"), read_table(spark, f"{path}/taken")
    # one name for each merge since the archive began: few enough to list
    names = [row["name"] for row in taken.select("name").distinct().collect()] if taken is not None else []
    return deltas.filter(~F.col("delta").isin(names)) if names else deltas


def compact_archive(spark: SparkSession, path: str, before) -> None:
    """Gather the deltas whose reports all arrived before a time into one period."""
    deltas = _open_deltas(spark, path)
    old = deltas.filter(F.split("delta", "_")[1].cast("long") < F.unix_micros(F.lit(before).cast("timestamp")))
    names = [row["delta"] for row in old.select("delta").distinct().collect()]
    if names:
        period = f"{path}/periods/period={min(names)}_{len(names)}"
        latest_delivery(old).write.parquet(period)
        spark.createDataFrame([(name,) for name in names], "name string").coalesce(1).write.mode("append").parquet(f"{path}/taken")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive as one row per report id: its most recently received copy."""
    rows, periods = _open_deltas(spark, path).drop("delta"), read_table(spark, f"{path}/periods")
    return latest_delivery(rows if periods is None else rows.unionByName(periods.drop("period")))
