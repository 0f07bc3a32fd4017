"""Fills: which trades filled which logged requests, and the strike rates built on that.

A trade fills a request when its ``order_id`` equals the request's numeric id.
Request ids are text; only an optional minus and digits within 64 bits count as
numeric, read exactly, so two 19-digit ids one apart never match each other.

Counting figures (strike rates, fill counts) never materialise the pairs: both
sides are first aggregated by order id, so the join sees one row per id on the
request side and a hot order id or trader costs one partial-aggregate row per
map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.text import exact_long

ARRIVAL_ORDER = ("received_at", "log_partition", "log_offset")


def with_numeric_id(requests: DataFrame) -> DataFrame:
    return requests.withColumn("numeric_id", exact_long(F.col("request_id")))


def match_fills(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per (trade, logged request) with order_id = numeric request id.

    A request logged twice under different offsets pairs twice with each trade.
    """
    t = trades.select("trade_report_id", "order_id", F.col("trader_id").alias("trade_trader_id"))
    r = with_numeric_id(requests).filter(F.col("numeric_id").isNotNull()).select(
        "log_partition", "log_offset", "numeric_id", F.col("trader_id").alias("request_trader_id")
    )
    return t.join(r, t["order_id"] == r["numeric_id"], "inner").select(
        "trade_report_id", "log_partition", "log_offset", "order_id", "trade_trader_id", "request_trader_id"
    )


def _copies_per_id(requests: DataFrame) -> DataFrame:
    """Number of logged requests per numeric id."""
    return (
        with_numeric_id(requests)
        .filter(F.col("numeric_id").isNotNull())
        .groupBy("numeric_id")
        .agg(F.count(F.lit(1)).alias("log_copies"))
    )


def strike_rate(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Per trader: matched fills as a percentage of logged requests, over all time.

    Fills count by the trade's trader, requests by the request's trader; several
    fills of one request can push the figure above 100. Null with no requests.
    """
    fills_by_order = trades.groupBy("order_id", "trader_id").agg(F.count(F.lit(1)).alias("fills"))
    copies = _copies_per_id(requests)
    matches = (
        fills_by_order.join(copies, fills_by_order["order_id"] == copies["numeric_id"], "inner")
        .groupBy("trader_id")
        .agg(F.sum(F.col("fills") * F.col("log_copies")).alias("matches"))
    )
    asked = requests.groupBy("trader_id").agg(F.count(F.lit(1)).alias("requests"))
    both = matches.join(asked, "trader_id", "full_outer")
    m = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("requests"), F.lit(0)).cast("long")
    return both.select(
        F.col("trader_id").cast("long").alias("trader_id"),
        m.alias("matches"),
        n.alias("requests"),
        F.when(n > 0, F.lit(100.0) * m.cast("double") / n.cast("double")).alias("strike_rate"),
    )


def strike_rate_by_instrument(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Strike rates per trader and instrument, and per legal entity.

    ``level`` tells the rows apart: ``trader_instrument`` has no entity_id, ``entity`` only that.
    Fills count under the trade's own keys, requests under the request's; requests without an
    instrument have one row per trader.
    """
    fills = trades.groupBy("order_id", "trader_id", "entity_id", "security_id").agg(F.count(F.lit(1)).alias("fills"))
    copies = _copies_per_id(requests)
    matched = fills.join(copies, fills["order_id"] == copies["numeric_id"]).select(
        "trader_id",
        F.col("security_id").alias("instrument_id"),
        "entity_id",
        (F.col("fills") * F.col("log_copies")).alias("matches"),
        F.lit(0).alias("requests"),
    )
    asked = requests.select("trader_id", "instrument_id", "entity_id", F.lit(0).alias("matches"), F.lit(1).alias("requests"))
    levels = [[F.col("trader_id"), F.col("instrument_id")], [F.col("entity_id")]]
    counted = matched.unionByName(asked).groupingSets(levels, "trader_id", "instrument_id", "entity_id").agg(
        F.grouping("entity_id").alias("without_entity"), F.sum("matches").alias("matches"), F.sum("requests").alias("requests")
    )
    return counted.select(
        F.when(F.col("without_entity") == 1, "trader_instrument").otherwise("entity").alias("level"),
        F.col("entity_id").cast("long").alias("entity_id"),
        F.col("trader_id").cast("long").alias("trader_id"),
        "instrument_id",
        "matches",
        "requests",
        F.when(F.col("requests") > 0, F.lit(100.0) * F.col("matches") / F.col("requests")).alias("strike_rate"),
    )


def reconcile_requests(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """How far each request was filled, at what price, and which fills were booked differently.

    One row per logged request. The ``*_breaks`` columns count fills whose trader, entity,
    instrument or side differs from the request's; null differs from any value but null.
    """
    booked = {"trader": "trader_id", "entity": "entity_id", "instrument": "security_id", "side": "side"}
    # fills booked alike are added up first, so an order with very many fills joins as a few rows
    fills = trades.groupBy("order_id", *(F.col(c).alias("fill_" + k) for k, c in booked.items())).agg(
        F.count(F.lit(1)).alias("n"), F.sum("last_qty").alias("sum_qty"), F.sum("last_px").alias("sum_px"), F.count("last_px").alias("n_px")
    )
    asked = {"trader": "trader_id", "entity": "entity_id", "instrument": "instrument_id", "side": "side"}
    req = with_numeric_id(requests)
    matched = req.join(fills, req["numeric_id"] == fills["order_id"])
    position = ["log_partition", "log_offset"]
    per_request = matched.groupBy(*position).agg(
        F.sum("n").alias("fills"),
        F.sum("sum_qty").alias("filled_qty"),
        F.try_divide(F.sum("sum_px"), F.sum("n_px")).alias("avg_fill_price"),
        *(F.sum(F.when(~F.col(c).eqNullSafe(F.col("fill_" + k)), F.col("n")).otherwise(0)).alias(k + "_breaks") for k, c in asked.items()),
    )
    counts = ["fills", "filled_qty", *(k + "_breaks" for k in asked)]
    out = requests.join(per_request, position, "left").fillna(0, counts)
    status = (
        F.when(F.col("fills") == 0, "unfilled")
        .when(F.col("filled_qty") < F.col("qty"), "partial")
        .when(F.col("filled_qty") == F.col("qty"), "filled")
        .otherwise("overfilled")
    )
    return out.select(
        *position, "request_id", "trader_id", "entity_id", "instrument_id", "qty", "price",
        "fills", "filled_qty", "avg_fill_price", status.alias("status"), *counts[2:],
    )


def running_strike_rate(trades: DataFrame, requests: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The strike rate each request sees on arrival: its trader's matches and requests
    over that request and all earlier ones, in (received_at, partition, offset) order.

    A running count per trader is a prefix sum. To keep a hot trader from landing
    in one task, arrival time is cut into hourly buckets: bucket totals are summed
    over earlier buckets (a window over at most one row per trader-hour), and the
    running count inside a bucket is a window over that bucket only.

    ``carried`` names request columns to keep, which saves joining them back. Then a request
    without an arrival time has a row too, with a null rate.
    """
    fills_by_order = trades.groupBy("order_id", "trader_id").agg(F.count(F.lit(1)).alias("fills"))
    req = with_numeric_id(requests).select(*ARRIVAL_ORDER, "trader_id", "numeric_id", *carried)
    # One event per request (its own trader, one request) ...
    asked = req.select(*ARRIVAL_ORDER, "trader_id", F.lit(1).cast("long").alias("req"), F.lit(0).cast("long").alias("mat"), *carried)
    # ... and one per (request, filling trader): the fills that count for that trader.
    filled = (
        req.filter(F.col("numeric_id").isNotNull())
        .join(fills_by_order, req["numeric_id"] == fills_by_order["order_id"], "inner")
        .select(
            *ARRIVAL_ORDER,
            fills_by_order["trader_id"].alias("trader_id"),
            F.lit(0).cast("long").alias("req"),
            F.col("fills").cast("long").alias("mat"),
        )
    )
    counted = running_counts(asked.unionByName(filled, allowMissingColumns=True), carried)
    rate = F.lit(100.0) * F.col("running_matches").cast("double") / F.col("running_requests").cast("double")
    return counted.withColumn("running_strike_rate", rate)


def running_counts(events: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Each request's running counts of its trader's requests and matches, up to and with its own.

    ``events`` has the arrival columns, trader_id, and ``req`` and ``mat``: what the event adds to either.
    """
    events = events.withColumn(
        "bucket", F.floor(F.unix_seconds(F.col("received_at")) / F.lit(3600)).cast("long")
    )
    per_bucket = events.groupBy("trader_id", "bucket").agg(F.sum("req").alias("b_req"), F.sum("mat").alias("b_mat"))
    before = Window.partitionBy("trader_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(
        "trader_id",
        "bucket",
        F.coalesce(F.sum("b_req").over(before), F.lit(0)).alias("prior_req"),
        F.coalesce(F.sum("b_mat").over(before), F.lit(0)).alias("prior_mat"),
    )
    # RANGE frame up to the current row includes peers: a request's own fills count.
    within = Window.partitionBy("trader_id", "bucket").orderBy(*ARRIVAL_ORDER).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = events.select(
        *ARRIVAL_ORDER,
        "trader_id",
        "bucket",
        "req",
        F.sum("req").over(within).alias("w_req"),
        F.sum("mat").over(within).alias("w_mat"),
        *carried,
    ).filter(F.col("req") == 1)
    out = running.join(prior, ["trader_id", "bucket"], "left" if carried else "inner")
    n = (F.col("prior_req") + F.col("w_req")).cast("long")
    m = (F.col("prior_mat") + F.col("w_mat")).cast("long")
    return out.select(
        "log_partition",
        "log_offset",
        F.col("trader_id").cast("long").alias("trader_id"),
        m.alias("running_matches"),
        n.alias("running_requests"),
        *carried,
    )


def unfilled_requests(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Logged requests that no trade fills, including those with a non-numeric or null id."""
    orders = trades.select("order_id").distinct()
    r = with_numeric_id(requests)
    return r.join(orders, r["numeric_id"] == orders["order_id"], "left_anti").select(
        "log_partition", "log_offset", "request_id", "trader_id", "entity_id", "instrument_id", "request_date"
    )


def orphan_trades(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Trades whose order id matches no logged request."""
    ids = with_numeric_id(requests).filter(F.col("numeric_id").isNotNull()).select("numeric_id").distinct()
    return trades.join(ids, trades["order_id"] == ids["numeric_id"], "left_anti").select(
        "trade_report_id", "trader_id", "entity_id", "security_id", "order_id", "last_qty", "trade_date"
    )


def multi_fill_requests(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests filled by two or more trades, with fill count, quantity and traders."""
    per_order = trades.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum("last_qty").alias("filled_qty"),
        F.count_distinct("trader_id").alias("fill_traders"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
    ).filter(F.col("fills") >= 2)
    copies = _copies_per_id(requests)
    return per_order.join(copies, per_order["order_id"] == copies["numeric_id"], "inner").select(
        F.col("order_id").cast("long"),
        F.col("fills").cast("long"),
        F.col("filled_qty").cast("long"),
        F.col("fill_traders").cast("long"),
        "first_trade_date",
        "last_trade_date",
        F.col("log_copies").cast("long"),
    )
