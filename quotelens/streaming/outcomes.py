"""What became of each request: filled, or still unfilled after a given time.

Requests and trade reports are joined as two streams. Spark keeps a request, and
a report, as long as the other stream may still bring its match, and the join
gives up on a request once both streams have passed its deadline: that row is
the alert that nobody filled it. A stream that runs ahead only waits longer in
the state, as the slower one's time decides. After a restart, alerts go on when
both streams have brought a new row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelens.functions.text import exact_long
from quotelens.sources import requests as RQ
from quotelens.streaming.batches import start_stream, write_batch

REQUEST = ("log_partition", "log_offset", "request_id", "trader_id", "received_at")


def outcome_events(messages: DataFrame, reports: DataFrame, hours: float = 24, late: str = "1 hour") -> DataFrame:
    """A stream of what happens to requests: ``asked`` on arrival, ``filled`` with each delivered
    report that fills it, ``unfilled`` once ``hours`` have passed without any.

    A report fills a request when its order id is the request's numeric id and the two arrived at
    most ``hours`` apart, whichever came first. ``late`` is how far a part of either stream may lag
    behind the rest of it.
    """
    requests = RQ.accepted(RQ.validate_requests(messages)).select(*REQUEST)
    asked = requests.withColumns({"trade_report_id": F.lit(None).cast("long"), "filled_at": F.lit(None).cast("timestamp"), "event": F.lit("asked")})
    waiting = requests.withColumn("numeric_id", exact_long("request_id")).withWatermark("received_at", late)
    fills = reports.select("order_id", "trade_report_id", F.col("received_at").alias("filled_at")).withWatermark("filled_at", late)
    span = F.expr(f"interval {int(hours * 3600)} seconds")
    near = F.col("filled_at").between(F.col("received_at") - span, F.col("received_at") + span)
    joined = waiting.join(fills, (F.col("numeric_id") == F.col("order_id")) & near, "left_outer")
    event = F.when(F.col("trade_report_id").isNull(), "unfilled").otherwise("filled")
    return asked.unionByName(joined.withColumn("event", event).select(asked.columns))


def stream_request_outcomes(
    messages: DataFrame, reports: DataFrame, out_path: str, checkpoint: str, hours: float = 24, late: str = "1 hour", trigger="1 second", available_now=False
) -> StreamingQuery:
    """Keep the outcome events of every request in a table partitioned by batch and event."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id, "event")

    return start_stream(outcome_events(messages, reports, hours, late).writeStream.foreachBatch(write), checkpoint, trigger, available_now)


def unfilled_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Requests whose time passed without a fill, each once."""
    return spark.read.parquet(out_path).filter("event = 'unfilled'").select(*REQUEST).distinct()


def request_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    """Every request so far with its number of fills and the first one's arrival.

    Copies of a message or of a report count once.
    """
    counted = spark.read.parquet(out_path).groupBy(*REQUEST).agg(
        F.count_distinct("trade_report_id").alias("fills"), F.min("filled_at").alias("first_fill_at")
    )
    return counted.select("log_partition", "log_offset", "request_id", "trader_id", "received_at", "fills", "first_fill_at")
