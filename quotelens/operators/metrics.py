"""The dated quote metrics, aggregated per key as of one date.

Every metric is a (key, measure, window) triple declared in ``PAIR_METRICS``,
``INSTRUMENT_METRICS`` and ``ENTITY_METRICS``. All metrics of one key are
computed in a single aggregation with conditional sums, over a daily rollup of
the de-duplicated trades, so the trade history is scanned and shuffled once no
matter how many metrics or requests there are. Tables of a single key group the
trades themselves. Hot keys (an entity with a tenth of all trades) are absorbed
by the map-side partial aggregation.

Inputs are de-duplicated trades with report field names (``trade_history``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import java_double_text
from quotelens.functions.windows import Lookback, as_date_column, in_window

PAIR_KEYS = ("entity_id", "instrument_id")

# metric column -> (rollup measure, window)
PAIR_METRICS = {
    "pair_trades_today": ("trades", Lookback("today")),
    "pair_trades_week": ("trades", Lookback("week")),
    "pair_trades_year": ("trades", Lookback("year")),
    "pair_volume_ytd": ("volume", Lookback("ytd")),
    "pair_volume_week": ("volume", Lookback("week")),
    "pair_volume_month": ("volume", Lookback("month")),
    "pair_volume_year": ("volume", Lookback("year")),
}
RATIO_WINDOWS = {"week": Lookback("week"), "month": Lookback("month")}
INSTRUMENT_AVG_PRICE = Lookback("week")
INSTRUMENT_VOLUME = Lookback("month", inclusive=True)
ENTITY_METRICS = {
    "entity_volume_week": Lookback("week", inclusive=True),
    "entity_volume_month": Lookback("month", inclusive=True),
    "entity_volume_year": Lookback("year", inclusive=True),
}
#: The window of every dated metric.
METRIC_WINDOWS = {
    **{name: window for name, (_, window) in PAIR_METRICS.items()},
    **{f"buy_sell_ratio_{label}": window for label, window in RATIO_WINDOWS.items()},
    "instrument_avg_price_week": INSTRUMENT_AVG_PRICE,
    "instrument_volume_month": INSTRUMENT_VOLUME,
    **ENTITY_METRICS,
}


def ratio_text(buy: Column, sell: Column) -> Column:
    """Bought over sold volume as text, with the marker values of the published record.

    ``-1`` when neither side traded, ``0`` when only sells, ``Infinity`` when only
    buys; otherwise the quotient in double arithmetic (x/0 is Infinity, 0/0 NaN).
    A side is absent when its volume is null, not when it is zero.
    """
    b, s = buy.cast("double"), sell.cast("double")
    return (
        F.when(buy.isNull() & sell.isNull(), F.lit("-1"))
        .when(buy.isNull(), F.lit("0"))
        .when(sell.isNull(), F.lit("Infinity"))
        .when(
            s == 0,
            F.when(b > 0, F.lit("Infinity")).when(b < 0, F.lit("-Infinity")).otherwise(F.lit("NaN")),
        )
        .otherwise(java_double_text(b / s))
    )


def filter_trades(
    trades: DataFrame,
    as_of,
    window: str,
    entity_id: int | None = None,
    instrument_id: str | None = None,
    inclusive: bool = False,
    since=None,
) -> DataFrame:
    """Trades of an entity, an instrument or both inside a look-back window ending at ``as_of``."""
    cond = in_window("trade_date", as_of, window, inclusive, since)
    if entity_id is not None:
        cond = cond & (F.col("entity_id") == F.lit(int(entity_id)))
    if instrument_id is not None:
        cond = cond & (F.col("security_id") == F.lit(instrument_id))
    return trades.filter(cond)


def pair_day_rollup(trades: DataFrame) -> DataFrame:
    """One row per (entity, instrument, trade date) with additive measures.

    Measures: trades, volume, buy/sell volume (null when no trade of that side)
    and their trade counts, priced trades and their price sum (double, and an
    exact decimal for differences of running sums).
    """
    side = F.col("side")
    qty = F.col("last_qty")
    px = F.col("last_px")
    return trades.groupBy(
        "entity_id", F.col("security_id").alias("instrument_id"), "trade_date"
    ).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(qty).alias("volume"),
        F.sum(F.when(side == 1, qty)).alias("buy_volume"),
        F.sum(F.when(side == 2, qty)).alias("sell_volume"),
        F.count(F.when(side == 1, F.lit(1))).alias("buy_trades"),
        F.count(F.when(side == 2, F.lit(1))).alias("sell_trades"),
        F.count(px).alias("priced_trades"),
        F.sum(px).alias("price_sum"),
        F.sum(px.cast("decimal(38,12)")).alias("price_sum_exact"),
    )


def trade_measures(trades: DataFrame) -> DataFrame:
    """Every trade with the measures of the pair-day rollup, for metrics that need one key and one date only."""
    side, qty, px = F.col("side"), F.col("last_qty"), F.col("last_px")
    return trades.select(
        "entity_id",
        F.col("security_id").alias("instrument_id"),
        "trade_date",
        F.lit(1).alias("trades"),
        qty.alias("volume"),
        F.when(side == 1, qty).alias("buy_volume"),
        F.when(side == 2, qty).alias("sell_volume"),
        px.isNotNull().cast("int").alias("priced_trades"),
        px.alias("price_sum"),
    )


def daily_key_rollups(trades: DataFrame) -> DataFrame:
    """The pair-day rollup as published: the base for dated metrics over many dates."""
    return pair_day_rollup(trades).select(
        "entity_id",
        "instrument_id",
        "trade_date",
        "trades",
        "volume",
        "buy_volume",
        "sell_volume",
        "priced_trades",
        "price_sum",
    )


def _sum_in(window: Lookback, measure: str, as_of, compat: bool) -> Column:
    return F.sum(F.when(window.predicate("trade_date", as_of, compat), F.col(measure)))


def _restrict(rollup: DataFrame, windows, as_of, compat: bool) -> DataFrame:
    """Keep only days that some window can hold, so the date filter reaches the scan."""
    first = F.least(*[w.first_day(as_of) for w in windows]) if len(windows) > 1 else windows[0].first_day(as_of)
    cond = F.col("trade_date") >= first
    if not compat:
        cond = cond & (F.col("trade_date") <= as_date_column(as_of))
    return rollup.filter(cond)


def within_reach(trades: DataFrame, metrics, as_of) -> DataFrame:
    """Trades that the windows of the named dated metrics can hold as of a date or any later one."""
    return _restrict(trades, [METRIC_WINDOWS[name] for name in metrics], as_of, compat=True)


def pair_metrics(rollup: DataFrame, as_of, compat: bool = False, restrict: bool = False) -> DataFrame:
    """All pair metrics (counts, volumes, ratios with their volumes) as of one date."""
    if restrict:
        rollup = _restrict(rollup, [w for _, w in PAIR_METRICS.values()] + list(RATIO_WINDOWS.values()), as_of, compat)
    aggs = [F.coalesce(_sum_in(w, m, as_of, compat), F.lit(0)).cast("long").alias(name) for name, (m, w) in PAIR_METRICS.items()]
    for label, w in RATIO_WINDOWS.items():
        aggs.append(_sum_in(w, "buy_volume", as_of, compat).cast("long").alias(f"buy_volume_{label}"))
        aggs.append(_sum_in(w, "sell_volume", as_of, compat).cast("long").alias(f"sell_volume_{label}"))
    out = rollup.groupBy(*PAIR_KEYS).agg(*aggs)
    for label in RATIO_WINDOWS:
        out = out.withColumn(
            f"buy_sell_ratio_{label}", ratio_text(F.col(f"buy_volume_{label}"), F.col(f"sell_volume_{label}"))
        )
    return out


def instrument_metrics(
    rollup: DataFrame, as_of, compat: bool = False, restrict: bool = False, since=None
) -> DataFrame:
    """Average price over the past week and volume over the past month, per instrument."""
    avg_w = Lookback("since", since=since) if since is not None else INSTRUMENT_AVG_PRICE
    vol_w = Lookback("since", since=since) if since is not None else INSTRUMENT_VOLUME
    if restrict:
        rollup = _restrict(rollup, [avg_w, vol_w], as_of, compat)
    priced = _sum_in(avg_w, "priced_trades", as_of, compat)
    price_sum = _sum_in(avg_w, "price_sum", as_of, compat)
    return (
        rollup.groupBy("instrument_id")
        .agg(
            priced.alias("_n"),
            price_sum.alias("_s"),
            F.coalesce(_sum_in(vol_w, "volume", as_of, compat), F.lit(0)).cast("long").alias(
                "instrument_volume_month"
            ),
        )
        .select(
            "instrument_id",
            F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).otherwise(F.lit(0.0)).alias(
                "instrument_avg_price_week"
            ),
            "instrument_volume_month",
        )
    )


def entity_metrics(rollup: DataFrame, as_of, compat: bool = False, restrict: bool = False) -> DataFrame:
    """Volume per entity over the past week, month and year (inclusive starts)."""
    if restrict:
        rollup = _restrict(rollup, list(ENTITY_METRICS.values()), as_of, compat)
    return rollup.groupBy("entity_id").agg(
        *[
            F.coalesce(_sum_in(w, "volume", as_of, compat), F.lit(0)).cast("long").alias(name)
            for name, w in ENTITY_METRICS.items()
        ]
    )


# Published per-metric tables: one row per key present among trades.


def pair_trade_counts(trades: DataFrame, as_of) -> DataFrame:
    return pair_metrics(trade_measures(trades), as_of).select(
        *PAIR_KEYS, "pair_trades_today", "pair_trades_week", "pair_trades_year"
    )


def pair_volume_ytd(trades: DataFrame, as_of, since=None) -> DataFrame:
    window = Lookback("since", since=since) if since is not None else Lookback("ytd")
    return (
        trade_measures(trades)
        .groupBy(*PAIR_KEYS)
        .agg(F.coalesce(_sum_in(window, "volume", as_of, False), F.lit(0)).cast("long").alias("pair_volume_ytd"))
    )


def instrument_avg_price(trades: DataFrame, as_of, since=None) -> DataFrame:
    return instrument_metrics(trade_measures(trades), as_of, since=since).select(
        "instrument_id", "instrument_avg_price_week"
    )


def instrument_volume(trades: DataFrame, as_of, since=None) -> DataFrame:
    return instrument_metrics(trade_measures(trades), as_of, since=since).select(
        "instrument_id", "instrument_volume_month"
    )


def entity_volume(trades: DataFrame, as_of) -> DataFrame:
    return entity_metrics(trade_measures(trades), as_of)


def pair_volume(trades: DataFrame, as_of) -> DataFrame:
    return pair_metrics(trade_measures(trades), as_of).select(
        *PAIR_KEYS, "pair_volume_week", "pair_volume_month", "pair_volume_year"
    )


def buy_sell_ratio(trades: DataFrame, as_of) -> DataFrame:
    return pair_metrics(trade_measures(trades), as_of).select(
        *PAIR_KEYS,
        "buy_volume_week",
        "sell_volume_week",
        "buy_sell_ratio_week",
        "buy_volume_month",
        "sell_volume_month",
        "buy_sell_ratio_month",
    )
