"""Sinks: the published JSON record and user-chosen destinations.

Every sink is idempotent per micro-batch: a stream hands each batch to a sink
with its batch id, and a retried batch replaces what it wrote before instead of
adding rows twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens import schemas


def published_json(enriched: DataFrame, custom=()) -> DataFrame:
    """One JSON object per enriched request under the published metric names.

    Keys: ``id`` (the request id as text, or null), then the standard metrics that
    ``enriched`` has in their usual order, then the custom ones named in ``custom``;
    nulls are written, not dropped.
    """
    standard = [F.col(ours).alias(published) for ours, published in schemas.METRIC_PUBLISHED_NAMES if ours in enriched.columns]
    fields = [F.col("request_id").alias("id"), *standard, *custom]
    return enriched.select(
        "log_partition",
        "log_offset",
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"),
    )


def write_text_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the ``json`` column as text lines (one object per line), compressed with gzip.

    The records repeat their keys on every line and take several times the room of the table otherwise.
    """
    lines.select("json").write.mode(mode).text(path, compression="gzip")


def publish_to(enriched: DataFrame, format: str, path: str, mode: str = "append", **options) -> None:
    """Write enriched requests to a destination of the user's choice."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    enriched.write.format(format).mode(mode).options(**options).save(path)


def batch_partitioned_writer(format: str, path: str, **options) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch under ``batch_id=<id>``.

    Only the batch's own partition is overwritten (dynamic partition overwrite),
    so replaying a batch after a failure replaces its rows and adds none.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.format(format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**options)
            .partitionBy("batch_id")
            .save(path)
        )

    return write


def publish_batch_to(sink) -> Callable[[DataFrame, int], None]:
    """Adapt a sink for streams: a callable ``(batch, batch_id)`` is used as is; a
    ``(format, path)`` pair becomes a batch-partitioned, replay-safe writer."""
    if callable(sink):
        return sink
    format, path = sink
    return batch_partitioned_writer(format, path)
