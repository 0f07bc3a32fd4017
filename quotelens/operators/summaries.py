"""Daily instrument summaries and top-k volume rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.windows import in_window


def instrument_daily_summary(trades: DataFrame) -> DataFrame:
    """Per instrument and day: trades, volume by side, price range and mean, entities."""
    side, qty, px = F.col("side"), F.col("last_qty"), F.col("last_px")
    return trades.groupBy(F.col("security_id").alias("instrument_id"), "trade_date").agg(
        F.count(F.lit(1)).cast("long").alias("trades"),
        F.sum(qty).cast("long").alias("volume"),
        F.coalesce(F.sum(F.when(side == 1, qty)), F.lit(0)).cast("long").alias("buy_volume"),
        F.coalesce(F.sum(F.when(side == 2, qty)), F.lit(0)).cast("long").alias("sell_volume"),
        F.avg(px).alias("avg_price"),
        F.min(px).alias("min_price"),
        F.max(px).alias("max_price"),
        F.count_distinct("entity_id").cast("long").alias("entities"),
    )


def entity_markouts(trades: DataFrame, days: int = 7) -> DataFrame:
    """Per entity and side, how prices moved in the ``days`` days after its trades.

    The later price of a trade is the plain mean price of its instrument over the days after it,
    by any entity. ``price_move`` above 1 means that prices rose. Later prices come from a window
    over one row per instrument and day, not from pairs of trades.
    """
    later = Window.partitionBy("security_id").orderBy(F.unix_date("trade_date")).rangeBetween(1, days)
    prices = trades.groupBy("security_id", "trade_date").agg(F.sum("last_px").alias("total"), F.count("last_px").alias("priced"))
    prices = prices.select(
        "security_id", "trade_date", F.try_divide(F.sum("total").over(later), F.sum("priced").over(later)).alias("later_price")
    )
    counted = trades.filter(F.col("side").isin(1, 2) & F.col("last_px").isNotNull())
    per_day = counted.groupBy("entity_id", "side", "security_id", "trade_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("last_qty").alias("qty"), F.sum(F.col("last_qty") * F.col("last_px")).alias("value")
    )
    moved = per_day.join(prices.filter("later_price is not null"), ["security_id", "trade_date"]).groupBy("entity_id", "side").agg(
        F.sum("n").alias("trades"),
        F.sum("qty").cast("long").alias("volume"),
        F.sum("value").alias("traded_value"),
        F.sum(F.col("qty") * F.col("later_price")).alias("later_value"),
    )
    return moved.select(
        F.col("entity_id").cast("long").alias("entity_id"),
        F.col("side").cast("int").alias("side"),
        "trades",
        "volume",
        "traded_value",
        "later_value",
        F.try_divide("later_value", "traded_value").alias("price_move"),
    )


def _month_trades(trades: DataFrame, as_of) -> DataFrame:
    return trades.filter(in_window("trade_date", as_of, "month", inclusive=True))


def top_entities_per_instrument(trades: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Per instrument, the ``k`` entities with the most volume over the past calendar month.

    Ties go to the smaller entity id. Ranking is a window over one instrument's
    entities, which the filter on rank cuts to ``k`` before the final sort.
    """
    per_pair = _month_trades(trades, as_of).groupBy(F.col("security_id").alias("instrument_id"), "entity_id").agg(
        F.sum("last_qty").cast("long").alias("volume"), F.count(F.lit(1)).cast("long").alias("trades")
    )
    w = Window.partitionBy("instrument_id").orderBy(F.desc("volume"), F.asc("entity_id"))
    return (
        per_pair.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= int(k))
        .select("instrument_id", F.col("rank").cast("int"), "entity_id", "volume", "trades")
    )


def top_instruments_by_volume(trades: DataFrame, as_of, k: int = 20) -> DataFrame:
    """The ``k`` instruments with the most volume over the past calendar month (a bounded top-k)."""
    per_instrument = _month_trades(trades, as_of).groupBy(F.col("security_id").alias("instrument_id")).agg(
        F.sum("last_qty").cast("long").alias("volume"),
        F.count(F.lit(1)).cast("long").alias("trades"),
        F.count_distinct("entity_id").cast("long").alias("entities"),
    )
    order = (F.desc("volume"), F.asc("instrument_id"))
    top = per_instrument.orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "instrument_id",
        "volume",
        "trades",
        "entities",
    )
