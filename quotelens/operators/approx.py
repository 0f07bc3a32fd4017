"""Approximate aggregates for archive-scale questions: price quantiles, distinct
counterparties per instrument and the instruments that carry most of the volume.

All use mergeable sketches or partial aggregates, so each map task keeps a
bounded summary per group and the shuffle moves summaries, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.windows import in_window

# Relative rank error of the quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_instrument_price_quantiles(trades: DataFrame, as_of, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per instrument, the 5th, 50th and 95th percentile of trade prices over the past
    calendar month, each an observed price whose rank is within n/accuracy of target."""
    window = trades.filter(in_window("trade_date", as_of, "month", inclusive=True) & F.col("last_px").isNotNull())
    q = F.percentile_approx("last_px", [0.05, 0.5, 0.95], accuracy)
    return (
        window.groupBy(F.col("security_id").alias("instrument_id"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
        .select("instrument_id", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def approx_distinct_traders_per_instrument(reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per instrument: estimated distinct traders and entities, exact distinct report ids."""
    by_instrument = reports.withColumnRenamed("security_id", "instrument_id").groupBy("instrument_id")
    # Apart from the exact count: beside it, each report id would carry both sketches.
    sketches = by_instrument.agg(
        F.approx_count_distinct("trader_id", rsd).cast("long").alias("traders_est"),
        F.approx_count_distinct("entity_id", rsd).cast("long").alias("entities_est"),
    )
    exact = by_instrument.agg(F.count_distinct("trade_report_id").cast("long").alias("trades"))
    same = sketches["instrument_id"].eqNullSafe(exact["instrument_id"])
    return sketches.join(exact, same).select(sketches["instrument_id"], "traders_est", "entities_est", "trades")


def approx_heavy_instruments(trades: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Instruments whose volume of positive quantities is at least ``share`` of the total.

    Per-instrument volumes come from one partial/final aggregation (memory per
    task bounded by the instruments it sees, spilling beyond that), so the
    estimates are exact and well inside the ``error`` allowance. The total is a
    scalar subquery, not a join.
    """
    positive = trades.filter(F.col("last_qty") > 0)
    per_instrument = positive.groupBy(F.col("security_id").alias("instrument_id")).agg(
        F.sum("last_qty").cast("long").alias("volume_est")
    )
    total = positive.agg(F.sum("last_qty").cast("double")).scalar()
    return per_instrument.filter(F.col("volume_est") >= F.lit(float(share)) * total).select(
        "instrument_id", "volume_est", (F.col("volume_est") / total).alias("share_est")
    )
