"""Enrichment: the fifteen quote metrics attached to every request.

Rather than one query per metric per request, the trade history is aggregated
once per key (pair, instrument, entity, trader) and the requests are
left-joined to those aggregates, so the number of scans does not grow with the
number of requests. A key with no trades in a window gives 0,
0.0 or the ratio marker ``-1``.

Join strategy is left to adaptive execution: the per-key aggregates are small
next to the requests for instruments and entities and get broadcast at run time
when their measured size allows; pair and trader aggregates, which grow with
the data, fall back to a sort-merge join with skew splitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens import schemas
from quotelens.functions.windows import as_date_column
from quotelens.operators import metrics as M
from quotelens.operators.asof import window_sums_by_date
from quotelens.operators.fills import running_strike_rate, strike_rate

REQUEST_COLUMNS = (
    "log_partition",
    "log_offset",
    "request_id",
    "trader_id",
    "entity_id",
    "instrument_id",
    "qty",
    "price",
    "side",
)

PAIR_OUT = [c for c in schemas.DATED_METRIC_COLUMNS if c.startswith("pair_") or c.startswith("buy_sell")]


def _with_defaults(df: DataFrame, columns) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in columns],
        *[
            F.coalesce(F.col(c), F.lit(schemas.METRIC_EMPTY_VALUES.get(c)))
            .cast(schemas.METRIC_TYPES[c])
            .alias(c)
            if c != "strike_rate"
            else F.col(c).cast("double").alias(c)
            for c in columns
        ],
    )


def dated_metric_tables(
    trades: DataFrame, as_of, compat: bool = False, restrict: bool = True, rollup: DataFrame | None = None
):
    """Pair, instrument and entity metric tables as of one date, from one rollup.

    ``rollup`` is the pair-day rollup of ``trades`` when it is already stored.
    """
    rollup = M.pair_day_rollup(trades) if rollup is None else rollup
    pairs = M.pair_metrics(rollup, as_of, compat, restrict).select(*M.PAIR_KEYS, *PAIR_OUT)
    instruments = M.instrument_metrics(rollup, as_of, compat, restrict)
    entities = M.entity_metrics(rollup, as_of, compat, restrict)
    return pairs, instruments, entities


def enrich_requests(
    requests: DataFrame,
    trades: DataFrame,
    as_of,
    request_log: DataFrame | None = None,
    compat: bool = False,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Every request with the fifteen metrics as of ``as_of``; one output row per request.

    ``requests`` is the typed request log (or any subset of it); ``request_log``
    is what the strike rate counts and defaults to ``requests``. ``compat``
    reproduces the original windows: no window has an end and "today" counts
    trades dated after the as-of date. ``carried`` names further request columns to keep.
    """
    log = requests if request_log is None else request_log
    pairs, instruments, entities = dated_metric_tables(trades, as_of, compat)
    rates = strike_rate(trades, log).select("trader_id", "strike_rate")
    out = (
        requests.select(*REQUEST_COLUMNS, *carried)
        .join(rates, "trader_id", "left")
        .join(instruments, "instrument_id", "left")
        .join(entities, "entity_id", "left")
        .join(pairs, list(M.PAIR_KEYS), "left")  # last, as every join shuffles what came before it
    )
    out = _with_defaults(out, schemas.METRIC_COLUMNS)
    return out.select(*REQUEST_COLUMNS, *carried, *schemas.METRIC_COLUMNS)


def metrics_snapshot(trades: DataFrame, as_of) -> DataFrame:
    """All fourteen dated metrics for every pair present among trades, as of one date."""
    pairs, instruments, entities = dated_metric_tables(trades, as_of, restrict=False)
    out = pairs.join(instruments, "instrument_id", "left").join(entities, "entity_id", "left")
    out = _with_defaults(out, schemas.DATED_METRIC_COLUMNS)
    return out.select(
        as_date_column(as_of).alias("as_of"), *M.PAIR_KEYS, *schemas.DATED_METRIC_COLUMNS
    )


# Windows of the dated metrics as (output, rollup measure, window), per key level.
PAIR_WINDOW_SPECS = [
    (name, measure, window) for name, (measure, window) in M.PAIR_METRICS.items()
] + [
    spec
    for label, w in M.RATIO_WINDOWS.items()
    for spec in (
        (f"buy_volume_{label}", "buy_volume", w),
        (f"sell_volume_{label}", "sell_volume", w),
        (f"buy_trades_{label}", "buy_trades", w),
        (f"sell_trades_{label}", "sell_trades", w),
    )
]
INSTRUMENT_WINDOW_SPECS = [
    ("_priced", "priced_trades", M.INSTRUMENT_AVG_PRICE),
    ("_price_sum", "price_sum_exact", M.INSTRUMENT_AVG_PRICE),
    ("instrument_volume_month", "volume", M.INSTRUMENT_VOLUME),
]
ENTITY_WINDOW_SPECS = [(name, "volume", w) for name, w in M.ENTITY_METRICS.items()]


def _side_volume(label: str, side: str):
    return F.when(F.col(f"{side}_trades_{label}") > 0, F.col(f"{side}_volume_{label}"))


def ratio_of_sums(label: str):
    """The buy/sell ratio of a window from its sums of volume and trades by side."""
    return M.ratio_text(_side_volume(label, "buy"), _side_volume(label, "sell"))


def instrument_metric_columns() -> list:
    """An instrument's average price and volume from its window sums; 0.0 without priced trades."""
    average = F.when(F.col("_priced") > 0, (F.col("_price_sum") / F.col("_priced")).cast("double")).otherwise(F.lit(0.0))
    return [average.alias("instrument_avg_price_week"), F.col("instrument_volume_month")]


def pair_metrics_by_date(rollup: DataFrame, key_dates: DataFrame, columns=None) -> DataFrame:
    """Pair metrics as of each (entity_id, instrument_id, as_of) in ``key_dates``.

    ``columns`` limits the output to some pair metrics (all by default), so only
    the window boundaries they need are probed.
    """
    wanted = list(M.PAIR_METRICS) + [f"buy_sell_ratio_{label}" for label in M.RATIO_WINDOWS] if columns is None else list(columns)
    ratios = [label for label in M.RATIO_WINDOWS if f"buy_sell_ratio_{label}" in wanted]
    specs = [spec for spec in PAIR_WINDOW_SPECS if spec[0] in wanted or any(spec[0].endswith("_" + label) and not spec[0].startswith("pair_") for label in ratios)]
    facts = rollup.fillna(0, ["buy_volume", "sell_volume"])
    sums = window_sums_by_date(facts, list(M.PAIR_KEYS), key_dates, specs)
    return sums.select(
        *M.PAIR_KEYS,
        "as_of",
        *[F.col(name).cast("long").alias(name) for name in M.PAIR_METRICS if name in wanted],
        *[
            ratio_of_sums(label).alias(f"buy_sell_ratio_{label}")
            for label in ratios
        ],
    )


def instrument_window_prices(rollup: DataFrame, key_dates: DataFrame) -> DataFrame:
    """Per (instrument_id, as_of): priced trades and average price of the past week, month volume."""
    facts = rollup.groupBy("instrument_id", "trade_date").agg(
        F.sum("priced_trades").alias("priced_trades"),
        F.sum("price_sum_exact").alias("price_sum_exact"),
        F.sum("volume").alias("volume"),
    )
    sums = window_sums_by_date(facts, ["instrument_id"], key_dates, INSTRUMENT_WINDOW_SPECS)
    return sums.select(
        "instrument_id",
        "as_of",
        F.col("_priced").cast("long").alias("window_trades"),
        F.when(F.col("_priced") > 0, (F.col("_price_sum") / F.col("_priced")).cast("double")).alias("avg_price_week"),
        F.col("instrument_volume_month").cast("long").alias("instrument_volume_month"),
    )


def entity_metrics_by_date(rollup: DataFrame, key_dates: DataFrame) -> DataFrame:
    facts = rollup.groupBy("entity_id", "trade_date").agg(F.sum("volume").alias("volume"))
    sums = window_sums_by_date(facts, ["entity_id"], key_dates, ENTITY_WINDOW_SPECS)
    return sums.select("entity_id", "as_of", *[F.col(n).cast("long").alias(n) for n in M.ENTITY_METRICS])


def enrich_point_in_time(requests: DataFrame, trades: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every request with the fourteen dated metrics as of its own ``request_date``,
    and the strike rate as it stood on its arrival.

    Dates have day resolution, so a request sees all trades of its own day, and
    the strike rate counts fills of earlier requests whenever they traded; the
    figures are therefore not free of look-ahead within a day. ``carried`` names further
    request columns to keep.
    """
    rollup = M.pair_day_rollup(trades)
    dated = requests.select("entity_id", "instrument_id", F.col("request_date").alias("as_of"))
    pairs = pair_metrics_by_date(rollup, dated.filter(F.col("instrument_id").isNotNull()))
    instruments = instrument_window_prices(
        rollup, dated.filter(F.col("instrument_id").isNotNull()).select("instrument_id", "as_of")
    ).select("instrument_id", "as_of", F.coalesce("avg_price_week", F.lit(0.0)).alias("instrument_avg_price_week"), "instrument_volume_month")
    entities = entity_metrics_by_date(rollup, dated.select("entity_id", "as_of"))
    kept = ("request_id", "entity_id", "instrument_id", "request_date", *(c for c in carried if c != "received_at"))
    if "received_at" in carried:
        requests = requests.withColumn("arrived", F.col("received_at"))
        kept += ("arrived",)
    running = running_strike_rate(trades, requests, kept).withColumnsRenamed(
        {"running_strike_rate": "strike_rate", "request_date": "as_of", "arrived": "received_at"}
    )
    # every join shuffles what the ones before it brought, so the many pair metrics come last
    out = (
        running.join(instruments, ["instrument_id", "as_of"], "left")
        .join(entities, ["entity_id", "as_of"], "left")
        .join(pairs, [*M.PAIR_KEYS, "as_of"], "left")
        .withColumnRenamed("as_of", "request_date")
    )
    out = _with_defaults(out, schemas.METRIC_COLUMNS)
    return out.select(
        "log_partition",
        "log_offset",
        "request_date",
        "request_id",
        "trader_id",
        "entity_id",
        "instrument_id",
        *carried,
        *schemas.METRIC_COLUMNS,
    )


def request_price_deviation(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Each request's price against the instrument's plain average trade price over the
    week up to the request's own date."""
    rollup = M.pair_day_rollup(trades)
    dated = requests.filter(F.col("instrument_id").isNotNull()).select(
        "instrument_id", F.col("request_date").alias("as_of")
    )
    prices = instrument_window_prices(rollup, dated).select(
        "instrument_id", F.col("as_of").alias("request_date"), "avg_price_week", "window_trades"
    )
    out = requests.join(prices, ["instrument_id", "request_date"], "left")
    return out.select(
        "log_partition",
        "log_offset",
        "instrument_id",
        "price",
        "avg_price_week",
        (F.col("price") - F.col("avg_price_week")).alias("price_diff"),
        F.coalesce(F.col("window_trades"), F.lit(0)).cast("long").alias("window_trades"),
    )


# User-defined metrics.

CUSTOM_KEYS = {
    "entity": ("entity_id",),
    "instrument": ("instrument_id",),
    "pair": ("entity_id", "instrument_id"),
    "trader": ("trader_id",),
}


@dataclass(frozen=True)
class CustomMetric:
    """A user metric: an aggregate over trades sharing the request's key within the
    ``days`` before the as-of date (inclusive), or ``default`` when none match.

    ``aggregate`` is one of count, sum (of quantity), mean, min or max (of
    non-null price).
    """

    name: str
    key: str
    aggregate: str
    days: int
    default: float | None = 0.0

    def column(self, as_of):
        d = as_date_column(as_of)
        inside = (F.col("trade_date") >= F.date_sub(d, int(self.days))) & (F.col("trade_date") <= d)
        qty, px = F.col("last_qty"), F.col("last_px")
        agg = {
            "count": lambda: F.count(F.when(inside, F.lit(1))),
            "sum": lambda: F.sum(F.when(inside, qty)),
            "mean": lambda: F.avg(F.when(inside, px)),
            "min": lambda: F.min(F.when(inside, px)),
            "max": lambda: F.max(F.when(inside, px)),
        }
        if self.aggregate not in agg:
            raise ValueError(f"metric {self.name}: unknown aggregate {self.aggregate!r}")
        value = agg[self.aggregate]()
        if self.aggregate == "count":
            value = F.when(value > 0, value)
        return value.cast("double").alias(self.name)


def check_metric_names(custom: list[CustomMetric], taken=()) -> None:
    for m in custom:
        if m.key not in CUSTOM_KEYS:
            raise ValueError(f"metric {m.name}: unknown key {m.key!r}")
    names = [m.name for m in custom]
    repeated = {n for n in names if names.count(n) > 1} | (set(names) & set(taken))
    if repeated:
        raise ValueError(f"repeated metric names: {sorted(repeated)}")


def check_metric_choice(standard, custom) -> None:
    """An error for an unknown standard metric, or a name that comes twice."""
    unknown = set(standard) - set(schemas.METRIC_COLUMNS)
    if unknown:
        raise ValueError(f"unknown standard metrics: {sorted(unknown)}")
    check_metric_names(list(custom), taken=standard)


def in_custom_windows(custom, as_of) -> Column:
    """Whether a trade lies in the longest window of the metrics."""
    earliest = F.date_sub(as_date_column(as_of), max((int(m.days) for m in custom), default=0))
    return F.col("trade_date").between(earliest, as_date_column(as_of))


def custom_metric_tables(trades: DataFrame, as_of, custom: list[CustomMetric]) -> list[tuple[list[str], DataFrame]]:
    """One table per key that the metrics share, with its key columns; a key without trades in the window has no row."""
    window_trades = trades.filter(in_custom_windows(custom, as_of)).withColumnRenamed("security_id", "instrument_id")
    by_key = {key: [m.column(as_of) for m in custom if m.key == key] for key in CUSTOM_KEYS}
    return [(list(CUSTOM_KEYS[key]), window_trades.groupBy(*CUSTOM_KEYS[key]).agg(*columns)) for key, columns in by_key.items() if columns]


def standard_metric_tables(trades: DataFrame, as_of, standard, rollup: DataFrame | None = None) -> list[tuple[list[str], DataFrame]]:
    """The chosen dated metrics as one table per key, with its key columns."""
    keys = (list(M.PAIR_KEYS), ["instrument_id"], ["entity_id"])
    out = []
    for cols, table in zip(keys, dated_metric_tables(trades, as_of, rollup=rollup)):
        chosen = [c for c in standard if c in table.columns]
        if chosen:
            out.append((cols, table.select(*cols, *chosen)))
    return out


def custom_metric_columns(requests: DataFrame, trades: DataFrame, as_of, custom: list[CustomMetric]) -> DataFrame:
    """Requests (log position and keys) with one column per custom metric.

    Metrics sharing a key are computed in one aggregation over the window's
    trades; each key level costs one join.
    """
    check_metric_names(custom)
    out = requests.select("log_partition", "log_offset", "trader_id", "entity_id", "instrument_id")
    for cols, table in custom_metric_tables(trades, as_of, custom):
        out = out.join(table, cols, "left")
    for m in custom:
        out = out.withColumn(m.name, F.coalesce(F.col(m.name), F.lit(m.default).cast("double")))
    return out.select("log_partition", "log_offset", *[m.name for m in custom])


def custom_metric(requests: DataFrame, trades: DataFrame, as_of, custom: list[CustomMetric]) -> DataFrame:
    """One row per request and custom metric: (log_partition, log_offset, metric, value)."""
    wide = custom_metric_columns(requests, trades, as_of, custom)
    return wide.unpivot(
        ["log_partition", "log_offset"], [m.name for m in custom], "metric", "value"
    ).select("log_partition", "log_offset", "metric", F.col("value").cast("double"))


def custom_metric_set(
    requests: DataFrame,
    trades: DataFrame,
    as_of,
    standard: list[str],
    custom: list[CustomMetric] = (),
    request_log: DataFrame | None = None,
) -> DataFrame:
    """Requests with a chosen subset of the fifteen standard metrics plus custom ones."""
    check_metric_choice(standard, custom)
    base = enrich_requests(requests, trades, as_of, request_log).select("log_partition", "log_offset", *standard)
    if custom:
        extra = custom_metric_columns(requests, trades, as_of, list(custom))
        base = base.join(extra, ["log_partition", "log_offset"], "left")
    return base.select("log_partition", "log_offset", *standard, *[m.name for m in custom])
