"""The trade history: loading, first-delivery de-duplication and the nine trade columns.

The archive receives redeliveries (identical copies) and resends (same report id,
later ``received_at``). Metrics read each trade once, from its first delivery.
De-duplication is an aggregation keyed by report id, so Spark combines copies
map-side before the shuffle and a report id with very many copies costs no more
than one with two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens.sources.report import LoadReport, report_load

TRADE_FIELDS = (
    "trader_id",
    "entity_id",
    "security_id",
    "order_id",
    "last_qty",
    "last_px",
    "trade_date",
    "side",
)


def first_delivery(reports: DataFrame, fields=TRADE_FIELDS) -> DataFrame:
    """One row per ``trade_report_id``: the fields of its earliest-received copy.

    Copies received at the same instant are identical, so taking the least
    ``(received_at, fields...)`` struct picks that copy deterministically.
    Filters on fields such as ``trade_date`` must come after this step: a
    resend may carry other values than the first delivery.
    """
    fields = [f for f in fields if f not in ("trade_report_id", "received_at")]
    first = reports.groupBy("trade_report_id").agg(
        F.min(F.struct("received_at", *fields)).alias("_first")
    )
    return first.select(
        "trade_report_id",
        *[F.col("_first." + f).alias(f) for f in fields],
        F.col("_first.received_at").alias("received_at"),
    )


#: Bits of the filter in ``with_copy_in``: a million words of 64, some 50 MB in each executor.
FILTER_BITS = 1 << 26


def with_copy_in(reports: DataFrame, inside: Column) -> DataFrame:
    """Reports of every id that has a copy for which ``inside`` holds, and a few others.

    A narrow scan marks a bit for each such id; all reports are then checked against the
    bits as they are read, so that a job on a short window shuffles little of a long history.
    The bits never outgrow their fixed size: more ids only let more others through. Rows
    that must lie inside are still to be told after de-duplication.
    """
    place = F.pmod(F.xxhash64("trade_report_id"), F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    marked = reports.filter(inside).groupBy(F.shiftright(place, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    known = (F.shiftright(place, 6) == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return reports.join(F.broadcast(marked), known, "left_semi")


def as_trades(reports_or_first: DataFrame) -> DataFrame:
    """Rename report fields to the nine trade columns that metrics read."""
    return reports_or_first.select(
        F.col("trader_id").cast("long").alias("trader_id"),
        F.col("entity_id").cast("long").alias("entity_id"),
        F.col("security_id").alias("instrument_id"),
        F.col("order_id").cast("long").alias("order_id"),
        F.col("last_qty").cast("long").alias("qty"),
        F.col("last_px").cast("double").alias("price"),
        F.col("trade_date").cast("date").alias("trade_date"),
        F.col("currency").alias("currency"),
        F.col("side").cast("long").alias("side"),
    )


def load_trade_archive(reports: DataFrame) -> tuple[DataFrame, LoadReport]:
    """All delivered reports as the nine trade columns, repeats kept, with a load report
    (fixed schema; row count once they are read)."""
    return report_load(as_trades(reports), "trade_archive")


def trade_history(reports: DataFrame) -> DataFrame:
    """De-duplicated trades (first delivery per report id) with report field names.

    Columns: trade_report_id, trader_id, entity_id, security_id, order_id,
    last_qty, last_px, trade_date, side, received_at.
    """
    return first_delivery(reports, TRADE_FIELDS)


# Trade reports as JSON lines under their wire (FIX) names, as the original service read them.
TRADE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("TraderId", T.LongType()),
        T.StructField("EntityId", T.LongType()),
        T.StructField("SecurityID", T.StringType()),
        T.StructField("OrderID", T.LongType()),
        T.StructField("LastQty", T.LongType()),
        T.StructField("LastPx", T.DoubleType()),
        T.StructField("TradeDate", T.DateType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("Side", T.LongType()),
    ]
)


def read_trades_json(spark, path: str) -> DataFrame:
    """JSON-lines trade reports (either quote style) as the nine trade columns.

    The schema is fixed: other keys are ignored and only these nine fields are
    read, so the scan never infers types from the data.
    """
    raw = spark.read.schema(TRADE_JSON_SCHEMA).option("allowSingleQuotes", "true").option("dateFormat", "yyyy-MM-dd").json(path)
    return raw.select(
        F.col("TraderId").alias("trader_id"),
        F.col("EntityId").alias("entity_id"),
        F.col("SecurityID").alias("instrument_id"),
        F.col("OrderID").alias("order_id"),
        F.col("LastQty").alias("qty"),
        F.col("LastPx").alias("price"),
        F.col("TradeDate").alias("trade_date"),
        F.col("Currency").alias("currency"),
        F.col("Side").alias("side"),
    )
