"""Streams equal their batch counterparts for any in-order split into micro-batches,
and a restart from the checkpoint neither loses nor repeats rows."""

import datetime as dt
import os
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelens.operators import fills as FL
from quotelens.operators import enrich as E
from quotelens.operators.requests import latest_requests_per_trader
from quotelens.operators.trade_quality import dedupe_trade_reports
from quotelens.sources import requests as RQ
from quotelens.sources import tables as TB
from quotelens.sources.trades import trade_history
from quotelens.streaming import jobs as J
from quotelens.streaming import positions
from quotelens.streaming.sources import read_message_stream, read_trade_report_stream
from tests.frames import assert_same_rows

AS_OF = "2026-06-30"


def split_by_arrival(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in arrival order (file times follow that order)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", *df.columns[:2])))
    Path(folder).mkdir(parents=True, exist_ok=True)
    files = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        ranked.filter(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("overwrite").parquet(path + ".dir")
        src = next(Path(path + ".dir").glob("*.parquet"))
        shutil.copyfile(src, path)
        # The file source reads files in order of modification time.
        stamp = 1_700_000_000 + 10 * i
        os.utime(path, (stamp, stamp))
        files.append(path)
    return files


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def run_in_two_legs(spark, files, start_query, scratch):
    """Run a query over the first half of the files, stop, add the rest, restart."""
    live = f"{scratch}/live"
    Path(live).mkdir()
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy2(f, live)
    start_query(live).awaitTermination()
    for f in files[half:]:
        shutil.copy2(f, live)
    start_query(live).awaitTermination()


def test_live_service_equals_batch_after_restart(spark, small, scratch):
    messages = TB.read_rfq_messages(spark, small)
    files = split_by_arrival(spark, messages, f"{scratch}/msgs", 6)
    trades = trade_history(TB.read_trade_reports(spark, small))
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def start(path):
        stream = read_message_stream(spark, path, max_files_per_trigger=1)
        return J.serve_request_stream(spark, stream, trades, out, ck, pd.Timestamp(AS_OF).date(), available_now=True)

    run_in_two_legs(spark, files, start, scratch)
    served = J.served_table(spark, out).toPandas()
    assert not served.duplicated(["log_partition", "log_offset"]).any()

    requests = RQ.request_log(messages)
    expected = E.enrich_requests(requests, trades, AS_OF).drop("qty", "price", "side", "strike_rate").join(
        FL.running_strike_rate(trades, requests).select(
            "log_partition", "log_offset", F.col("running_strike_rate").alias("strike_rate")
        ),
        ["log_partition", "log_offset"],
    ).toPandas()
    assert_same_rows(served[list(expected.columns)], expected)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == RQ.rejected(RQ.validate_requests(messages)).count()
    assert spark.read.parquet(f"{out}/request_log").count() == messages.count()
    assert spark.read.text(f"{out}/published").count() == len(served)
    assert all(name.endswith(".gz") for name in spark.read.text(f"{out}/published").inputFiles())


def test_running_strike_rate_stream_any_split(spark, small, scratch):
    messages = TB.read_rfq_messages(spark, small)
    trades = trade_history(TB.read_trade_reports(spark, small))
    expected = FL.running_strike_rate(trades, RQ.request_log(messages)).toPandas()
    for parts in (1, 5):
        base = f"{scratch}/split{parts}"
        files = split_by_arrival(spark, messages, f"{base}/msgs", parts)

        def start(path, base=base):
            stream = read_message_stream(spark, path, max_files_per_trigger=1)
            return J.stream_running_strike_rate(stream, trades, f"{base}/out", f"{base}/ck", available_now=True)

        Path(f"{base}/run").mkdir()
        run_in_two_legs(spark, files, start, f"{base}/run")
        actual = J.running_rates_table(spark, f"{base}/out").toPandas()
        assert_same_rows(actual[list(expected.columns)], expected)


def test_latest_requests_stream(spark, small, scratch):
    messages = TB.read_rfq_messages(spark, small)
    files = split_by_arrival(spark, messages, f"{scratch}/msgs", 4)

    def start(path):
        stream = read_message_stream(spark, path, max_files_per_trigger=1)
        return J.stream_latest_requests(stream, f"{scratch}/out", f"{scratch}/ck", 3, available_now=True)

    run_in_two_legs(spark, files, start, scratch)
    actual = J.latest_requests_table(spark, f"{scratch}/out").toPandas()
    expected = latest_requests_per_trader(RQ.request_log(messages), 3).toPandas()
    assert_same_rows(actual[list(expected.columns)], expected)


def test_trade_archive_ingest_and_rollups(spark, small, scratch):
    reports = TB.read_trade_reports(spark, small)
    files = split_by_arrival(spark, reports, f"{scratch}/reports", 5)

    def start_ingest(path):
        stream = read_trade_report_stream(spark, path, max_files_per_trigger=1)
        return J.stream_trade_archive_ingest(stream, f"{scratch}/archive", f"{scratch}/ck1", available_now=True)

    Path(f"{scratch}/a").mkdir()
    run_in_two_legs(spark, files[:3], start_ingest, f"{scratch}/a")
    J.compact_archive(spark, f"{scratch}/archive")
    gathered = {p: p.stat().st_mtime_ns for p in Path(f"{scratch}/archive/gathered").rglob("*.parquet")}
    for file in files[3:]:
        shutil.copy2(file, f"{scratch}/a/live")
    start_ingest(f"{scratch}/a/live").awaitTermination()
    expected = dedupe_trade_reports(reports).toPandas()
    assert_same_rows(J.archive_table(spark, f"{scratch}/archive").toPandas(), expected)
    for _ in range(2):  # the second compaction finds nothing new
        assert_same_rows(J.compact_archive(spark, f"{scratch}/archive").toPandas(), expected)
    assert gathered.items() <= {p: p.stat().st_mtime_ns for p in Path(f"{scratch}/archive/gathered").rglob("*.parquet")}.items()

    def start_rollups(path):
        stream = read_trade_report_stream(spark, path, max_files_per_trigger=1)
        return J.stream_daily_trade_rollups(stream, f"{scratch}/rollups", f"{scratch}/ck2", 3, available_now=True)

    Path(f"{scratch}/b").mkdir()
    run_in_two_legs(spark, files, start_rollups, f"{scratch}/b")
    actual = J.rollups_table(spark, f"{scratch}/rollups").toPandas()

    # Brute force in pandas: in-time deliveries, earliest copy per id, then the rollup.
    r = reports.toPandas()
    deadline = pd.to_datetime(r["trade_date"]) + pd.Timedelta(days=4)
    received = pd.to_datetime(r["received_at"])
    r = r[received < deadline].sort_values(["trade_report_id", "received_at"]).drop_duplicates("trade_report_id")
    r["buy"] = r["last_qty"].where(r["side"] == 1)
    r["sell"] = r["last_qty"].where(r["side"] == 2)
    g = r.groupby(["entity_id", "security_id", "trade_date"], dropna=False)
    expected = pd.DataFrame(
        {
            "trades": g.size(),
            "volume": g["last_qty"].sum(),
            "buy_volume": g["buy"].sum(min_count=1),
            "sell_volume": g["sell"].sum(min_count=1),
            "priced_trades": g["last_px"].count(),
            "price_sum": g["last_px"].sum(min_count=1),
        }
    ).reset_index().rename(columns={"security_id": "instrument_id"})
    assert_same_rows(actual[list(expected.columns)], expected, rel=1e-9, abs_tol=1e-6)
    counted = spark.read.parquet(f"{scratch}/rollups/counted").filter("batch_id = 4")
    assert counted.agg(F.min("trade_date")).first()[0] >= (received.max() - pd.Timedelta(days=5)).date()


def test_batch_writer_replay_adds_nothing(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    for _ in range(2):
        J.write_batch(df, f"{scratch}/t", 7)
    J.write_batch(df.limit(1), f"{scratch}/t", 8)
    stored = spark.read.parquet(f"{scratch}/t")
    assert stored.count() == 3
    assert sorted(r.batch_id for r in stored.select("batch_id").distinct().collect()) == [7, 8]


def test_raw_validate_and_redelivery_streams_after_restart(spark, small, scratch):
    from quotelens.streaming.sources import read_request_stream

    messages = TB.read_rfq_messages(spark, small)
    files = split_by_arrival(spark, messages, f"{scratch}/msgs", 4)

    def raw(path):
        return J.stream_raw_lines(read_request_stream(spark, path, max_files_per_trigger=1), f"{scratch}/raw", f"{scratch}/ck1", available_now=True)

    def log(path):
        return J.append_request_log(read_message_stream(spark, path, max_files_per_trigger=1), f"{scratch}/log", f"{scratch}/ck2", available_now=True)

    def validate(path):
        stream = read_message_stream(spark, path, max_files_per_trigger=1)
        return J.stream_validate_requests(stream, f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/ck3", available_now=True)

    def dedupe(path):
        stream = read_message_stream(spark, path, max_files_per_trigger=1)
        return J.stream_dedupe_redelivered_requests(stream, f"{scratch}/dd", f"{scratch}/ck4", available_now=True)

    for i, start in enumerate((raw, log, validate, dedupe)):
        Path(f"{scratch}/run{i}").mkdir()
        run_in_two_legs(spark, files, start, f"{scratch}/run{i}")

    expected_raw = messages.withColumnRenamed("message", "value").toPandas()
    assert_same_rows(spark.read.parquet(f"{scratch}/raw").toPandas()[list(expected_raw.columns)], expected_raw)
    logged = spark.read.parquet(f"{scratch}/log").toPandas()
    assert_same_rows(logged[list(messages.columns)], messages.toPandas())
    assert logged.batch_id.nunique() == 4
    validated = RQ.validate_requests(messages).toPandas()
    cols = list(validated.columns)
    streamed = pd.concat([spark.read.parquet(f"{scratch}/ok").toPandas(), spark.read.parquet(f"{scratch}/bad").toPandas()])
    assert_same_rows(streamed[cols], validated)
    distinct = messages.dropDuplicates(["log_partition", "log_offset"]).toPandas()
    assert_same_rows(spark.read.parquet(f"{scratch}/dd").toPandas()[list(distinct.columns)], distinct)


def test_lagging_partitions_and_folders_lose_nothing(spark, small, scratch):
    """One file per log partition, read one by one: the later ones lag years behind the first."""
    log = TB.read_rfq_messages(spark, small)
    folder = f"{scratch}/rfq_messages.parquet"
    log.repartition("log_partition").write.parquet(folder)
    stream = read_message_stream(spark, TB.stream_path(scratch, "rfq_messages"), max_files_per_trigger=1)
    J.stream_dedupe_redelivered_requests(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
    ranges = spark.read.parquet(f"{scratch}/out__positions")
    last = ranges.filter(F.col("batch_id") == ranges.agg(F.max("batch_id")).first()[0])
    assert last.count() == log.select("log_partition").distinct().count()  # gapless, so one range each
    positions = spark.read.parquet(f"{scratch}/out").select("log_partition", "log_offset")
    assert positions.count() == positions.distinct().count() == log.select("log_partition", "log_offset").distinct().count()


def test_service_survives_a_batch_of_rejects_and_uses_the_given_publisher(spark, small, scratch):
    log, trades = TB.read_rfq_messages(spark, small), trade_history(TB.read_trade_reports(spark, small))
    # A blank message at a position of its own, made up for this test, is all that the first batch holds.
    log.limit(1).withColumns({"log_offset": F.lit(-1).cast("long"), "message": F.lit(" ")}).write.parquet(f"{scratch}/live")
    published = []

    def serve():
        stream = read_message_stream(spark, f"{scratch}/live")
        J.serve_request_stream(
            spark, stream, trades, f"{scratch}/served", f"{scratch}/ck", pd.Timestamp(AS_OF).date(), available_now=True,
            publish=lambda rows, batch: published.append((batch, rows.count())),
        ).awaitTermination()

    serve()
    log.write.mode("append").parquet(f"{scratch}/live")
    serve()
    assert published == [(0, 0), (1, RQ.request_log(log).count())]


def test_positions_are_kept_as_ranges_and_no_late_copy_passes(spark, scratch, monkeypatch):
    monkeypatch.setattr(positions, "BLOCK_BITS", 3)
    batches, seen = [[0, 1, 2, 7, 8], [3, 3, 9, 20], [2, 20, 21, 0], [4, 5, 6, 7, 8]], set()
    for number, offsets in enumerate(batches):
        rows = spark.createDataFrame([(p, o) for p in (0, 1) for o in offsets], "log_partition int, log_offset long")
        for _ in range(2):  # the second time as after a failure
            fresh = positions.unseen(rows, rows.distinct(), number, f"{scratch}/ranges").collect()
            assert sorted(tuple(r) for r in fresh) == [(p, o) for p in (0, 1) for o in sorted(set(offsets) - seen)]
        seen |= set(offsets)
    left = spark.read.parquet(f"{scratch}/ranges/batch_id=3").filter("log_partition = 1").orderBy("first")
    assert [tuple(r)[1:] for r in left.collect()] == [(0, 7), (8, 9), (20, 21)]


def test_fills_are_joined_once_per_batch(spark, scratch):
    """Requests and fills made up for the test; the accumulator counts how often rows of fills are read."""
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([(1, 10, 2), (1, 11, 1), (2, 10, 1), (9, 12, 5)], 2).map(counted)
    fills = spark.createDataFrame(rows, "order_id long, trader_id long, fills long")
    asked = "log_partition int, log_offset long, received_at timestamp, request_id string, trader_id long"
    at = [dt.datetime(2026, 1, 5, 10) + dt.timedelta(minutes=50 * i) for i in range(4)]
    batch = spark.createDataFrame([(0, 0, at[0], "1", 10), (0, 1, at[1], "2", 10), (0, 2, at[2], None, 11), (0, 3, at[3], "no number", 10)], asked)
    events = J.fill_events(batch, fills).persist()
    rates = J.rates_on_arrival(spark, events, 0, f"{scratch}/totals").collect()
    assert read.value == 4
    assert sorted(tuple(r)[1:] for r in rates) == [(0, 10, 2, 1, 200.0), (1, 10, 3, 2, 150.0), (2, 11, 1, 1, 100.0), (3, 10, 3, 3, 100.0)]
    totals = spark.read.parquet(f"{scratch}/totals").collect()
    assert sorted((r["trader_id"], r["requests"], r["matches"]) for r in totals) == [(10, 3, 3), (11, 1, 1)]


def test_strike_rate_stream_reads_each_message_once(spark, small, scratch):
    messages = TB.read_rfq_messages(spark, small)
    messages.coalesce(1).write.parquet(f"{scratch}/live")
    trades = trade_history(TB.read_trade_reports(spark, small))
    query = J.stream_running_strike_rate(read_message_stream(spark, f"{scratch}/live"), trades, f"{scratch}/out", f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == messages.count()


def test_metric_tables_roll_up_only_the_days_they_need(spark, scratch):
    """Trades made up for the test, some without a date or an instrument."""
    days = ["2024-12-31", "2025-06-29", "2025-12-01", "2026-05-30", "2026-05-31", "2026-06-30", None]
    trades = spark.createDataFrame(
        [(i, 1, 5, name, 100 + i, 10 * (i + 1), 99.5, dt.date.fromisoformat(day) if day else None, 1 + i % 2)
         for i, (day, name) in enumerate((d, n) for d in days for n in ("XS0000000001", None))],
        "trade_report_id long, trader_id long, entity_id long, security_id string, order_id long, last_qty long, last_px double, trade_date date, side int",
    )
    today, before = dt.date.fromisoformat(AS_OF), dt.date(2025, 12, 31)
    for chosen, kept in ((["pair_volume_month", "strike_rate"], 2), (["pair_volume_year", "entity_volume_month"], 4)):
        out = f"{scratch}/{chosen[0]}"
        tables = J.MetricTables(spark, trades, out, chosen)
        tables.for_date(today)
        assert spark.read.parquet(f"{out}/pair_day_rollup").select("trade_date").distinct().count() == kept
        for as_of in (before, today):  # an earlier date than the first one, and back
            for (_, actual), (_, full) in zip(tables.for_date(as_of), E.standard_metric_tables(trades, as_of, chosen), strict=True):
                metric = actual.columns[-1]  # a key without trades in the window may have a row of 0 or none
                assert_same_rows(actual.filter(f"{metric} != 0").toPandas(), full.filter(f"{metric} != 0").toPandas())
    assert J.MetricTables(spark, trades, f"{scratch}/none", ["strike_rate"]).for_date(today) == []
