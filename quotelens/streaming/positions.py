"""Which stream positions were read already, remembered as ranges of offsets.

Offsets of a log partition have hardly any gaps, so what was read of it is a few
ranges, however long the log is. Ranges are cut at fixed offsets: long stretches
of one partition then spread over tasks, and a batch meets only ranges near it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.streaming.batches import left_by_batch, write_batch

#: Ranges are cut after so many bits' worth of offsets.
BLOCK_BITS = 18


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges (log_partition, first, last) that overlap or touch within a block, as one each."""
    block = F.shiftright("first", BLOCK_BITS)
    order = Window.partitionBy("log_partition", "block").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = ranges.withColumn("block", block).withColumn("begins", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    numbered = begins.withColumn("number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy("log_partition", "block", "number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.select("log_partition", "first", "last")


def unseen(batch: DataFrame, rows: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Those of ``rows`` whose position no earlier batch read.

    ``batch`` holds all positions of this batch. The ranges read so far are stored under ``path``, and
    only those of the batch before are read, so a batch that runs again sees the same ones.
    """
    before = left_by_batch(batch.sparkSession, path, batch_id)
    points = batch.select("log_partition", F.col("log_offset").alias("first"), F.col("log_offset").alias("last")).distinct()
    write_batch(merged_ranges(points if before is None else points.unionByName(before)), path, batch_id)
    if before is None:
        return rows
    seen = before.select(F.col("log_partition").alias("p"), F.shiftright("first", BLOCK_BITS).alias("b"), "first", "last")
    block = F.shiftright("log_offset", BLOCK_BITS)
    same = (F.col("log_partition") == F.col("p")) & (block == F.col("b")) & F.col("log_offset").between(F.col("first"), F.col("last"))
    return rows.join(seen, same, "left_anti")
