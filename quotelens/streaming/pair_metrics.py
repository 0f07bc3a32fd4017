"""The dated quote metrics of every pair, kept current as trade reports stream in.

Every metric comes from sums over a window of trade dates, so a new trade adds
to the windows that hold its date and nothing is summed again. Each batch writes
what it adds, per pair, instrument and entity. When the as-of date moves, the
days that enter or leave a window are read from a daily rollup, partitioned by
month, and added or taken away: only they are read, not the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelens import schemas
from quotelens.functions.windows import as_date_column
from quotelens.operators import enrich as E
from quotelens.operators import metrics as M
from quotelens.sources.trades import TRADE_FIELDS
from quotelens.streaming.batches import read_table, start_stream, write_batch

#: Keys and window sums (name, rollup measure, window) of each level.
LEVELS = {
    "pairs": (list(M.PAIR_KEYS), E.PAIR_WINDOW_SPECS),
    "instruments": (["instrument_id"], E.INSTRUMENT_WINDOW_SPECS),
    "entities": (["entity_id"], E.ENTITY_WINDOW_SPECS),
}
#: After so many batches the sums written so far are added up and stored as one.
COMPACT_EVERY = 100


def new_trades(reports: DataFrame) -> DataFrame:
    """Each report id once, in the batch that first brings it, with its earliest copy there.

    Running minima per id live in the streaming state. All rows of a batch share one timestamp, so
    an id is new when the first and the last batch that had it are the same.
    """
    seen = reports.withColumn("read_at", F.current_timestamp()).groupBy("trade_report_id")
    first = seen.agg(F.min(F.struct("received_at", *TRADE_FIELDS)).alias("first"), F.min("read_at").alias("since"), F.max("read_at").alias("now"))
    return first.filter("since = now").select("trade_report_id", "first.*")


def _inside(window, as_of) -> Column:
    return window.predicate("trade_date", as_of).cast("int")


def window_sums(rollup: DataFrame, as_of, before=None) -> dict[str, DataFrame]:
    """Per level, what the rollup's days add to each window as of a date.

    With ``before`` given, what moving from that date to ``as_of`` changes; days that stay inside or
    outside every window are filtered out at the scan.
    """
    change = lambda w: _inside(w, as_of) - (_inside(w, before) if before else F.lit(0))
    if before:
        moved = F.lit(False)
        for window in {spec[2] for _, specs in LEVELS.values() for spec in specs}:
            moved = moved | (change(window) != 0)
        rollup = rollup.filter(moved)
    out = {}
    for level, (keys, specs) in LEVELS.items():
        sums = [F.sum(F.coalesce(F.col(measure), F.lit(0)) * change(window)).alias(name) for name, measure, window in specs]
        out[level] = rollup.groupBy(*keys).agg(*sums)
    return out


def add_up(parts: list[DataFrame], level: str) -> DataFrame:
    """Sums of several parts of a level, added by key."""
    keys, specs = LEVELS[level]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy(*keys).agg(*[F.sum(name).alias(name) for name, _, _ in specs])


def _days(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame | None:
    days = read_table(spark, f"{out_dir}/days")
    return days.filter(F.col("batch_id") < before_batch) if days is not None and before_batch is not None else days


def _date_of_batch(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> tuple[int, dt.date] | None:
    """The last batch and the as-of date that it left the sums at."""
    dates = read_table(spark, f"{out_dir}/dates")
    if dates is None:
        return None
    if before_batch is not None:
        dates = dates.filter(F.col("batch_id") < before_batch)
    last = dates.orderBy(F.desc("batch_id")).first()
    return (last["batch_id"], last["as_of"]) if last else None


def _stored_sums(spark: SparkSession, out_dir: str, level: str) -> list[DataFrame]:
    """The latest compacted sums of a level and what later batches added."""
    changes = spark.read.parquet(f"{out_dir}/{level}")
    compacted = read_table(spark, f"{out_dir}/{level}_compacted")
    if compacted is None:
        return [changes.drop("batch_id")]
    upto = compacted.agg(F.max("batch_id")).first()[0]
    return [compacted.filter(F.col("batch_id") == upto).drop("batch_id"), changes.filter(F.col("batch_id") > upto).drop("batch_id")]


def update_batch(spark: SparkSession, trades: DataFrame, batch_id: int, as_of: dt.date, out_dir: str) -> None:
    """Add one batch of new trades to the sums, and move them to ``as_of`` first if the date changed.

    All writes replace the batch's own partitions, and nothing of this batch or a later one is read,
    so a batch that is run again leaves the same tables.
    """
    rollup = M.pair_day_rollup(trades).withColumn("month", F.date_format("trade_date", "yyyy-MM")).persist()
    changes = {level: [sums] for level, sums in window_sums(rollup, as_of).items()}
    last = _date_of_batch(spark, out_dir, batch_id)
    if last and last[1] != as_of:
        for level, sums in window_sums(_days(spark, out_dir, batch_id), as_of, last[1]).items():
            changes[level].append(sums)
    for level, parts in changes.items():
        write_batch(add_up(parts, level), f"{out_dir}/{level}", batch_id)
    write_batch(rollup.repartition("month"), f"{out_dir}/days", batch_id, "month")
    write_batch(spark.range(1).select(F.lit(as_of).alias("as_of")), f"{out_dir}/dates", batch_id)
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        for level in LEVELS:
            write_batch(add_up(_stored_sums(spark, out_dir, level), level), f"{out_dir}/{level}_compacted", batch_id)
    rollup.unpersist()


def stream_pair_metrics(
    reports: DataFrame, out_dir: str, checkpoint: str, as_of: dt.date | None = None, trigger="1 second", available_now=False
) -> StreamingQuery:
    """Keep all pairs' metrics current; without ``as_of`` each batch takes the current UTC date."""

    def write(batch: DataFrame, batch_id: int) -> None:
        update_batch(batch.sparkSession, batch, batch_id, as_of or dt.datetime.now(dt.timezone.utc).date(), out_dir)

    return start_stream(new_trades(reports).writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, available_now)


def current_pair_metrics(spark: SparkSession, out_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The fourteen dated metrics of every pair with trades so far.

    ``as_of`` defaults to the last batch's date. On another date, as on a new day before its first
    trade, the days that enter or leave the windows are added to the stored sums.
    """
    _, stored_at = _date_of_batch(spark, out_dir)
    day = as_of or stored_at
    parts = {level: _stored_sums(spark, out_dir, level) for level in LEVELS}
    if day != stored_at:
        for level, sums in window_sums(_days(spark, out_dir), day, stored_at).items():
            parts[level].append(sums)
    sums = {level: add_up(found, level) for level, found in parts.items()}
    instruments = sums["instruments"].select("instrument_id", *E.instrument_metric_columns())
    joined = sums["pairs"].join(instruments, "instrument_id").join(sums["entities"], "entity_id")
    ratios = {f"buy_sell_ratio_{label}": E.ratio_of_sums(label) for label in M.RATIO_WINDOWS}
    columns = [F.col(c).cast(schemas.METRIC_TYPES[c]).alias(c) for c in schemas.DATED_METRIC_COLUMNS]
    return joined.withColumns(ratios).select(as_date_column(day).alias("as_of"), *M.PAIR_KEYS, *columns)
