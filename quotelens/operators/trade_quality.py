"""Checks and clean-up of delivered trade reports and their reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.isin import isin_status
from quotelens.functions.text import trim_ws, utc_time_from_fix

REPORT_FIELDS = (
    "trader_id",
    "entity_id",
    "msg_type",
    "previously_reported",
    "security_id",
    "security_id_source",
    "last_qty",
    "last_px",
    "trade_date",
    "transact_time",
    "no_sides",
    "side",
    "order_id",
    "currency",
)

QUARANTINE_COLUMNS = (
    "trade_report_id",
    "trader_id",
    "entity_id",
    "security_id",
    "last_qty",
    "last_px",
    "trade_date",
    "transact_time",
    "side",
    "order_id",
    "currency",
    "received_at",
)


def report_reject_reason() -> F.Column:
    """The first failing check of a delivered report, or null when it is usable."""
    side, qty, px = F.col("side"), F.col("last_qty"), F.col("last_px")
    currency = F.upper(trim_ws(F.col("currency")))
    return (
        F.when(side.isNull() | ~side.isin(1, 2), F.lit("bad_side"))
        .when(qty.isNull() | (qty <= 0), F.lit("bad_qty"))
        .when(px.isNull(), F.lit("missing_price"))
        .when(currency.isNull() | ~currency.rlike(r"^[A-Z]{3}\z"), F.lit("bad_currency"))
        .when(utc_time_from_fix("transact_time").isNull(), F.lit("bad_time"))
    )


def quarantine_trade_reports(reports: DataFrame) -> DataFrame:
    """Every delivered report with ``reject_reason`` (null when valid); negative prices are valid."""
    return reports.select(*QUARANTINE_COLUMNS, report_reject_reason().alias("reject_reason"))


def dedupe_trade_reports(reports: DataFrame) -> DataFrame:
    """One row per report id: its first delivery, how many copies arrived, and whether a resend came.

    A single aggregation keyed by report id; copies of a hot id are combined
    map-side before the shuffle.
    """
    fields = ("trader_id", "entity_id", "security_id", "last_qty", "last_px", "trade_date", "side", "order_id")
    agg = reports.groupBy("trade_report_id").agg(
        F.min(F.struct("received_at", *fields)).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.max(F.coalesce(F.col("previously_reported") == F.lit("Y"), F.lit(False))).alias("resent"),
    )
    return agg.select(
        "trade_report_id",
        *[F.col("_first." + f).alias(f) for f in fields],
        F.col("_first.received_at").alias("received_at"),
        F.col("copies").cast("long"),
        F.col("resent"),
    )


def latest_delivery(reports: DataFrame) -> DataFrame:
    """One row per report id: all sixteen columns of its most recently received copy."""
    agg = reports.groupBy("trade_report_id").agg(F.max(F.struct("received_at", *REPORT_FIELDS)).alias("_last"))
    return agg.select(
        "trade_report_id",
        *[F.col("_last." + f).alias(f) for f in REPORT_FIELDS],
        F.col("_last.received_at").alias("received_at"),
    )


def late_trade_reports(reports: DataFrame, hours: float = 1) -> DataFrame:
    """Deliveries that reached the archive more than ``hours`` after execution."""
    executed = utc_time_from_fix("transact_time")
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros(executed)) / F.lit(1_000_000)).cast("long")
    return (
        reports.select(
            "trade_report_id", "received_at", "trade_date", "transact_time", "previously_reported",
            delay.alias("delay_seconds"),
        )
        .filter(F.col("delay_seconds").isNotNull() & (F.col("delay_seconds") > F.lit(3600.0 * hours)))
        .dropDuplicates(["trade_report_id", "received_at"])
    )


def isin_check(instruments: DataFrame, reports: DataFrame) -> DataFrame:
    """Format and check-digit status of every distinct ISIN text per source, with row counts."""
    texts = instruments.select(F.lit("instruments").alias("source"), F.col("isin")).unionByName(
        reports.select(F.lit("trades").alias("source"), F.col("security_id").alias("isin"))
    )
    counted = texts.groupBy("source", "isin").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("source", "isin", F.col("rows").cast("long"), isin_status(F.col("isin")).alias("status"))


def trader_entity_mismatch(trades: DataFrame, counterparties: DataFrame) -> DataFrame:
    """(trader, entity) combinations on trades that the master does not list, for known traders."""
    listed = counterparties.select("trader_id", F.col("legal_entity_id").alias("entity_id")).distinct()
    known = counterparties.groupBy("trader_id").agg(F.count_distinct("legal_entity_id").alias("master_entities"))
    off_master = trades.join(listed, ["trader_id", "entity_id"], "left_anti")
    per_pair = off_master.groupBy("trader_id", "entity_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("last_qty").alias("volume"),
        F.max("trade_date").alias("last_trade_date"),
    )
    return per_pair.join(known, "trader_id", "inner").select(
        "trader_id",
        "entity_id",
        F.col("trades").cast("long"),
        F.col("volume").cast("long"),
        F.col("master_entities").cast("long"),
        "last_trade_date",
    )


def unknown_trader_trades(trades: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Per trader missing from the master: trades, volume, entities and date range."""
    known = counterparties.select("trader_id").distinct()
    return (
        trades.join(known, "trader_id", "left_anti")
        .groupBy("trader_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("trades"),
            F.sum("last_qty").cast("long").alias("volume"),
            F.count_distinct("entity_id").cast("long").alias("entities"),
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
        )
    )
