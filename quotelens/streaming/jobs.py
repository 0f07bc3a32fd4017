"""Structured Streaming jobs for the request feed and the trade report feed.

Exactly-once output comes from two mechanisms:

* file sinks and stateful operators keep their progress in the query's
  checkpoint folder, so a restarted query resumes without loss or repeats;
* ``foreachBatch`` writers put every row they write under ``batch_id=<id>``
  and overwrite only that partition, so a batch that is run again after a
  failure replaces its own rows instead of adding them twice. State carried
  between batches (running totals, seen positions) is written per batch too,
  and batch ``b`` reads only what batch ``b - 1`` left, so a rerun sees the
  same inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelens import schemas
from quotelens.functions.text import exact_long
from quotelens.operators import metrics as M
from quotelens.operators.enrich import REQUEST_COLUMNS, check_metric_choice, custom_metric_tables, standard_metric_tables
from quotelens.operators.fills import running_counts
from quotelens.operators.requests import latest_requests_per_trader
from quotelens.session import stage
from quotelens.sources import requests as RQ
from quotelens.sources import sinks
from quotelens.sources.parts import add_part, listed_parts, read_parts
from quotelens.sources.tables import read_fixed
from quotelens.sources.trades import first_delivery, trade_history
from quotelens.streaming.batches import left_by_batch, read_table, start_stream, write_batch
from quotelens.streaming.positions import unseen

ARRIVAL = ("received_at", "log_partition", "log_offset")


# Raw lines, the request log, validation and redelivery


def stream_raw_lines(lines: DataFrame, out_path: str, checkpoint: str, trigger="1 second", available_now=False) -> StreamingQuery:
    """Copy the raw stream to a Parquet table, exactly once across restarts."""
    return start_stream(lines.writeStream.format("parquet").option("path", out_path), checkpoint, trigger, available_now)


def append_request_log(messages: DataFrame, log_path: str, checkpoint: str, trigger="1 second", available_now=False) -> StreamingQuery:
    """Keep every raw message, unparsed and with repeats, in a log partitioned by batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("log_partition", "log_offset", "received_at", "message"), log_path, batch_id)

    return start_stream(messages.writeStream.foreachBatch(write), checkpoint, trigger, available_now)


def stream_validate_requests(
    messages: DataFrame, accepted_path: str, quarantine_path: str, checkpoint: str, trigger="1 second", available_now=False
) -> StreamingQuery:
    """Validate messages as they arrive: accepted rows to one sink, rejects with reason to a quarantine sink."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = RQ.validate_requests(batch).persist()
        write_batch(checked.filter(F.col("reject_reason").isNull()), accepted_path, batch_id)
        write_batch(checked.filter(F.col("reject_reason").isNotNull()), quarantine_path, batch_id)
        checked.unpersist()

    return start_stream(messages.writeStream.foreachBatch(write), checkpoint, trigger, available_now)


def stream_dedupe_redelivered_requests(
    messages: DataFrame, out_path: str, checkpoint: str, trigger="1 second", available_now=False
) -> StreamingQuery:
    """Keep each stream position's message once, however late a copy comes; the positions that
    were read are remembered as ranges beside the output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, batch.dropDuplicates(["log_partition", "log_offset"]), batch_id, f"{out_path}__positions")
        write_batch(fresh.select("log_partition", "log_offset", "received_at", "message"), out_path, batch_id)

    return start_stream(messages.writeStream.foreachBatch(write), checkpoint, trigger, available_now)


def accepted_once(checked: DataFrame, batch_id: int, positions_path: str) -> DataFrame:
    """A batch's typed, accepted requests, without those of positions that earlier batches read.

    ``checked`` holds the whole batch as validated. It is read twice, so it should be persisted.
    """
    return unseen(checked, RQ.accepted(checked).drop("message").distinct(), batch_id, positions_path)


# Running strike rate


def fills_by_order(trades: DataFrame) -> DataFrame:
    """Number of fills per (order id, filling trader) in the static trade history."""
    return trades.groupBy("order_id", "trader_id").agg(F.count(F.lit(1)).alias("fills"))


def stored_fills(spark: SparkSession, trades: DataFrame, path: str) -> DataFrame:
    """Fill counts written once and read back, so a stream joins a stored table instead
    of re-aggregating the trade history in every micro-batch."""
    fills_by_order(trades).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fill_events(requests: DataFrame, fills: DataFrame) -> DataFrame:
    """Per request: one event for its trader (a request) and one per filling trader
    (that trader's fills of it), all at the request's arrival position.

    ``fills`` is ``fills_by_order`` of the trade history.
    """
    req = requests.select(*ARRIVAL, "trader_id", exact_long("request_id").alias("numeric_id"))
    asked = req.select(*ARRIVAL, "trader_id", F.lit(1).cast("long").alias("req"), F.lit(0).cast("long").alias("mat"))
    filled = req.join(fills, req["numeric_id"] == fills["order_id"], "inner").select(
        *ARRIVAL,
        fills["trader_id"].alias("trader_id"),
        F.lit(0).cast("long").alias("req"),
        F.col("fills").cast("long").alias("mat"),
    )
    return asked.unionByName(filled)


def rates_on_arrival(spark: SparkSession, events: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Each request's running counts and strike rate: its trader's totals of earlier batches plus
    those in this one. The new totals are stored under ``path``.

    ``events`` is ``fill_events`` of the batch. It is read several times, so it should be persisted.
    """
    totals = events.groupBy("trader_id").agg(F.sum("req").alias("requests"), F.sum("mat").alias("matches"))
    running = running_counts(events)
    before = left_by_batch(spark, path, batch_id)
    if before is not None:
        running = running.join(before, "trader_id", "left")
        totals = totals.unionByName(before).groupBy("trader_id").agg(F.sum("requests").alias("requests"), F.sum("matches").alias("matches"))
    else:
        running = running.withColumns({"requests": F.lit(0), "matches": F.lit(0)})
    write_batch(totals, path, batch_id)
    n = F.col("running_requests") + F.coalesce("requests", F.lit(0))
    m = F.col("running_matches") + F.coalesce("matches", F.lit(0))
    return running.select(
        "log_partition",
        "log_offset",
        "trader_id",
        m.cast("long").alias("running_matches"),
        n.cast("long").alias("running_requests"),
        (F.lit(100.0) * m / n).alias("running_strike_rate"),
    )


def stream_running_strike_rate(
    messages: DataFrame, trades: DataFrame, out_dir: str, checkpoint: str, trigger="1 second", available_now=False
) -> StreamingQuery:
    """Each request's strike rate on arrival, under ``out_dir``/rates; totals per trader are kept beside it."""
    spark = messages.sparkSession
    fills = stored_fills(spark, trades, f"{out_dir}/fills_by_order")

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = RQ.validate_requests(batch).drop("message").persist()
        accepted = accepted_once(checked, batch_id, f"{out_dir}/positions").persist()
        events = fill_events(accepted, fills).persist()
        write_batch(rates_on_arrival(spark, events, batch_id, f"{out_dir}/trader_totals"), f"{out_dir}/rates", batch_id)
        for frame in (events, accepted, checked):
            frame.unpersist()

    return start_stream(messages.writeStream.foreachBatch(write), checkpoint, trigger, available_now)


def running_rates_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All that ``stream_running_strike_rate`` has emitted."""
    return spark.read.parquet(f"{out_dir}/rates").drop("batch_id")


# Latest requests per trader


def stream_latest_requests(
    messages: DataFrame, out_dir: str, checkpoint: str, n: int = 5, trigger="1 second", available_now=False
) -> StreamingQuery:
    """Keep each trader's ``n`` latest requests: every batch merges its own into the list that the
    one before left, so a request that is no longer among them is gone from the next list."""
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = RQ.validate_requests(batch).drop("message").persist()
        new = accepted_once(checked, batch_id, f"{out_dir}/positions")
        latest = latest_requests_per_trader(new, n)
        before = left_by_batch(spark, f"{out_dir}/latest", batch_id)
        if before is not None:
            latest = latest_requests_per_trader(latest.unionByName(before).drop("rank"), n)
        write_batch(latest, f"{out_dir}/latest", batch_id)
        checked.unpersist()

    return start_stream(messages.writeStream.foreachBatch(write), checkpoint, trigger, available_now)


def latest_requests_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live table of ``stream_latest_requests``: the list that the last batch left."""
    lists = spark.read.parquet(f"{out_dir}/latest")
    return lists.filter(F.col("batch_id") == lists.agg(F.max("batch_id")).first()[0]).drop("batch_id")


# Trade report feed


def _in_time(lateness_days: int):
    days = F.unix_date(F.col("trade_date")).cast("long") + F.lit(1 + int(lateness_days))
    return F.unix_micros(F.col("received_at")) < days * F.lit(86_400_000_000)


def stream_daily_trade_rollups(
    reports: DataFrame, out_dir: str, checkpoint: str, lateness_days: int = 3, trigger="1 second", available_now=False
) -> StreamingQuery:
    """Keep pair-day rollups current as reports arrive.

    A delivery is in time when it arrives before midnight UTC that starts day
    trade_date + 1 + lateness; later ones go to ``late``. Each report id counts
    once, with its first in-time copy. Every batch leaves the ids already counted
    for dates that can still take deliveries, and no others, to the next one.
    Rollup deltas per batch are summed on read.
    """
    spark = reports.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(~_in_time(lateness_days)), f"{out_dir}/late", batch_id)
        first = first_delivery(batch.filter(_in_time(lateness_days)))
        counted = left_by_batch(spark, f"{out_dir}/counted", batch_id)
        if counted is not None:
            first = first.join(counted, "trade_report_id", "left_anti")
        first = first.persist()
        ids = first.select("trade_report_id", "trade_date")
        ids = ids if counted is None else ids.unionByName(counted)
        newest = batch.agg(F.max("received_at")).first()[0]
        if newest is not None:
            # a day more on either side covers any session time zone
            ids = ids.filter(F.col("trade_date") >= F.lit((newest - dt.timedelta(days=int(lateness_days) + 2)).date()))
        write_batch(ids, f"{out_dir}/counted", batch_id)
        write_batch(M.pair_day_rollup(first), f"{out_dir}/deltas", batch_id)
        first.unpersist()
        batch.unpersist()

    return start_stream(reports.writeStream.foreachBatch(write), checkpoint, trigger, available_now)


def rollups_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily rollups: per-batch deltas summed by key."""
    deltas = spark.read.parquet(f"{out_dir}/deltas")
    return deltas.groupBy(*M.PAIR_KEYS, "trade_date").agg(
        F.sum("trades").cast("long").alias("trades"),
        F.sum("volume").cast("long").alias("volume"),
        F.sum("buy_volume").cast("long").alias("buy_volume"),
        F.sum("sell_volume").cast("long").alias("sell_volume"),
        F.sum("priced_trades").cast("long").alias("priced_trades"),
        F.sum("price_sum").cast("double").alias("price_sum"),
    )


ARCHIVE_FIELDS = ("trader_id", "entity_id", "security_id", "last_qty", "last_px", "trade_date", "side", "order_id")


def stream_trade_archive_ingest(reports: DataFrame, out_dir: str, checkpoint: str, trigger="1 second", available_now=False) -> StreamingQuery:
    """Ingest reports into a de-duplicated archive: each batch writes its per-id summary
    (first copy, copies, resend seen) under its batch id; ``archive_table`` merges the
    summaries by report id, and ``compact_archive`` gathers many small ones into one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        summary = batch.groupBy("trade_report_id").agg(
            F.min(F.struct("received_at", *ARCHIVE_FIELDS)).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.max(F.coalesce(F.col("previously_reported") == F.lit("Y"), F.lit(False))).alias("resent"),
        )
        write_batch(summary, f"{out_dir}/deltas", batch_id)

    return start_stream(reports.writeStream.foreachBatch(write), checkpoint, trigger, available_now)


def _gathered(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("trade_report_id").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.max("resent").alias("resent")
    )


def _open_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summaries of all batches that no compaction has gathered yet."""
    gathered = listed_parts(spark, f"{out_dir}/gathered")
    return spark.read.parquet(f"{out_dir}/deltas").filter(F.col("batch_id") > (gathered[-1]["last_batch"] if gathered else -1))


def archive_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The archive as one row per report id."""
    summaries = _open_summaries(spark, out_dir).drop("batch_id")
    gathered = read_parts(spark, f"{out_dir}/gathered", listed_parts(spark, f"{out_dir}/gathered"))
    merged = _gathered(summaries if gathered is None else summaries.unionByName(gathered.drop("part")))
    return merged.select(
        "trade_report_id",
        *[F.col("first." + f).alias(f) for f in ARCHIVE_FIELDS],
        F.col("first.received_at").alias("received_at"),
        F.col("copies").cast("long"),
        "resent",
    )


def compact_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Gather the batches since the last compaction into one part, and return the archive.

    Parts gathered earlier stay as they are, so the work grows with what is new.
    """
    summaries = _open_summaries(spark, out_dir)
    last = summaries.agg(F.max("batch_id")).first()[0]
    if last is not None:
        new = summaries.filter(F.col("batch_id") <= last).drop("batch_id")
        add_part(_gathered(new), f"{out_dir}/gathered", last_batch=last)
    return archive_table(spark, out_dir)


# The live service

SERVED_KEYS = [c for c in REQUEST_COLUMNS if c not in ("qty", "price", "side")]


class MetricTables:
    """The static side of the service, computed once and stored: fill counts per order,
    and one table for each key of the chosen metrics, for one as-of date.

    With a fixed date the metric tables are built before the stream starts; with
    the live clock they are rebuilt the first time a batch runs on a new day.
    """

    def __init__(self, spark: SparkSession, trades: DataFrame, out_dir: str, standard=schemas.METRIC_COLUMNS, custom=()):
        check_metric_choice(standard, custom)
        self.spark, self.trades, self.out_dir = spark, trades, out_dir
        self.standard, self.custom = list(standard), list(custom)
        self.dated = [name for name in self.standard if name != "strike_rate"]
        self._date = self._rolled_up_from = None
        self._tables: list[tuple[list[str], DataFrame]] = []
        self.fills = stored_fills(spark, trades, f"{out_dir}/fills_by_order") if "strike_rate" in standard else None

    def rollup(self, as_of: dt.date) -> DataFrame:
        """The pair-day rollup, stored with the days that the chosen metrics can need on a date and later."""
        path = f"{self.out_dir}/pair_day_rollup"
        if self._rolled_up_from is None or as_of < self._rolled_up_from:
            M.pair_day_rollup(M.within_reach(self.trades, self.dated, as_of)).write.mode("overwrite").parquet(path)
            self._rolled_up_from = as_of
        return self.spark.read.parquet(path)

    def for_date(self, as_of: dt.date) -> list[tuple[list[str], DataFrame]]:
        """Key columns and stored table of each kind of metric."""
        if as_of != self._date:
            rollup = self.rollup(as_of) if self.dated else None
            tables = standard_metric_tables(self.trades, as_of, self.standard, rollup) + custom_metric_tables(self.trades, as_of, self.custom)
            self._tables = []
            for number, (keys, table) in enumerate(tables):
                path = f"{self.out_dir}/metrics/as_of={as_of.isoformat()}/{number}_{'_'.join(keys)}"
                table.write.mode("overwrite").parquet(path)
                self._tables.append((keys, self.spark.read.parquet(path)))
            self._date = as_of
        return self._tables

    def defaults(self) -> dict:
        """What a metric is without trades in its window."""
        standard = {c: F.lit(schemas.METRIC_EMPTY_VALUES[c]).cast(schemas.METRIC_TYPES[c]) for c in self.dated}
        return standard | {m.name: F.lit(m.default).cast("double") for m in self.custom}


def serve_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    tables: MetricTables,
    as_of: dt.date | None,
    out_dir: str,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """One micro-batch of the live service: log, quarantine, enrich, publish."""
    batch = batch.persist()
    write_batch(batch, f"{out_dir}/request_log", batch_id)
    checked = RQ.validate_requests(batch).persist()
    write_batch(checked.filter(F.col("reject_reason").isNotNull()), f"{out_dir}/quarantine", batch_id)
    unique = RQ.accepted(checked).drop("message").distinct()
    accepted = unseen(batch, unique, batch_id, f"{out_dir}/served_positions").persist()
    persisted = [batch, checked, accepted]

    enriched = accepted.select(*REQUEST_COLUMNS)
    for keys, table in tables.for_date(as_of or dt.datetime.now(dt.timezone.utc).date()):
        enriched = enriched.join(table, keys, "left")
    if tables.fills is not None:
        events = fill_events(accepted, tables.fills).persist()
        persisted.append(events)
        rates = rates_on_arrival(spark, events, batch_id, f"{out_dir}/trader_totals")
        rates = rates.select("log_partition", "log_offset", F.col("running_strike_rate").alias("strike_rate"))
        enriched = enriched.join(rates, ["log_partition", "log_offset"], "left")
    enriched = enriched.withColumns({name: F.coalesce(F.col(name), empty) for name, empty in tables.defaults().items()})
    custom = [m.name for m in tables.custom]
    out = enriched.select(*REQUEST_COLUMNS, *tables.standard, *custom).persist()
    write_batch(out, f"{out_dir}/enriched", batch_id)
    if publish:
        publish(out, batch_id)
    else:
        write_batch(sinks.published_json(out, custom).select("json"), f"{out_dir}/published", batch_id, format="text", compression="gzip")
    for frame in (out, *reversed(persisted)):
        frame.unpersist()


def serve_request_stream(
    spark: SparkSession,
    messages: DataFrame,
    trades: DataFrame | str,
    out_dir: str,
    checkpoint: str,
    as_of: dt.date | None = None,
    trigger: str = "1 second",
    available_now: bool = False,
    publish: Callable[[DataFrame, int], None] | tuple[str, str] | None = None,
    standard=schemas.METRIC_COLUMNS,
    custom=(),
) -> StreamingQuery:
    """The live service: log every message, quarantine rejects, enrich each request
    with the chosen metrics and publish one JSON record per request.

    ``trades`` is the de-duplicated trade history, or the path of the trade report archive.
    ``standard`` names some of the fifteen standard metrics (all by default) and ``custom`` adds
    metrics of the user's own. With ``publish`` given, each batch's enriched requests go there
    instead: to a callable, with the batch's number, or to a (format, path). A batch that failed is
    given again under the same number. With ``as_of`` None, each batch uses the current UTC date,
    as the original service did.
    """
    if isinstance(trades, str):
        trades = stage(trade_history(read_fixed(spark, trades, schemas.TRADE_REPORTS)).drop("received_at"))
    tables = MetricTables(spark, trades, out_dir, standard, custom)
    if as_of is not None:
        tables.for_date(as_of)
    publisher = sinks.publish_batch_to(publish) if publish else None

    def run(batch: DataFrame, batch_id: int) -> None:
        serve_batch(spark, batch, batch_id, tables, as_of, out_dir, publisher)

    return start_stream(messages.writeStream.foreachBatch(run), checkpoint, trigger, available_now)


def served_table(spark: SparkSession, out_dir: str, metrics=schemas.METRIC_COLUMNS) -> DataFrame:
    """Everything the service has published so far, as enriched rows."""
    return spark.read.parquet(f"{out_dir}/enriched").select(*SERVED_KEYS, *metrics)
