"""Outcomes of requests and live pair metrics: any split of the streams gives the batch result.

All requests, trades and their times are taken from the tables or made up for the tests.
"""

import datetime as dt
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotelens.operators import enrich as E
from quotelens.operators.fills import running_strike_rate
from quotelens.sources import requests as RQ
from quotelens.sources import tables as TB
from quotelens.sources.trades import trade_history
from quotelens.streaming import jobs as J
from quotelens.streaming import pair_metrics as PM
from quotelens.streaming.outcomes import request_outcomes, stream_request_outcomes, unfilled_alerts
from quotelens.streaming.sources import read_message_stream, read_trade_report_stream
from tests.frames import assert_same_rows
from tests.test_streams import split_by_arrival

AS_OF = dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def outcomes_by_definition(messages, reports, hours):
    requests = RQ.request_log(messages).select("log_partition", "log_offset", "request_id", "trader_id", "received_at").toPandas()
    deliveries = reports.select("order_id", "trade_report_id", F.col("received_at").alias("at")).toPandas().groupby("order_id")
    rows = []
    for r in requests.itertuples(index=False):
        order = int(r.request_id) if r.request_id and r.request_id.lstrip("-").isdigit() else None
        found = deliveries.get_group(order) if order in deliveries.groups else None
        near = found[(found["at"] - r.received_at).abs() <= pd.Timedelta(hours=hours)] if found is not None else []
        rows.append((*r, len(set(near["trade_report_id"])) if len(near) else 0, near["at"].min() if len(near) else None))
    return pd.DataFrame(rows, columns=[*requests.columns, "fills", "first_fill_at"])


@pytest.mark.parametrize("ahead", ["none", "requests", "trades"])
def test_outcomes_with_either_stream_ahead_and_a_restart(spark, small, scratch, ahead):
    messages, reports = TB.read_rfq_messages(spark, small), TB.read_trade_reports(spark, small)
    parts = {"requests": split_by_arrival(spark, messages, f"{scratch}/m", 4), "trades": split_by_arrival(spark, reports, f"{scratch}/t", 3)}
    for name in parts:
        Path(f"{scratch}/{name}").mkdir()

    def run():
        asked = read_message_stream(spark, f"{scratch}/requests", max_files_per_trigger=1)
        traded = read_trade_report_stream(spark, f"{scratch}/trades", max_files_per_trigger=1)
        stream_request_outcomes(asked, traded, f"{scratch}/out", f"{scratch}/ck", 24, available_now=True).awaitTermination()

    for leg in range(2):
        for name, files in parts.items():
            first = len(files) - 1 if name == ahead else 0 if ahead != "none" else 1
            for file in files[first:] if leg else files[:first]:
                shutil.copy2(file, f"{scratch}/{name}")
        run()
    expected = outcomes_by_definition(messages, reports, 24)
    assert_same_rows(request_outcomes(spark, f"{scratch}/out").toPandas(), expected)
    alerts = unfilled_alerts(spark, f"{scratch}/out").toPandas()
    end = min(messages.agg(F.max("received_at")).first()[0], reports.agg(F.max("received_at")).first()[0]) - dt.timedelta(hours=26)
    due = expected[(expected["fills"] == 0) & (expected["received_at"] < end)]
    positions = lambda df: set(zip(df["log_partition"], df["log_offset"]))
    assert positions(due) <= positions(alerts) <= positions(expected[expected["fills"] == 0])


def test_pair_metrics_equal_the_snapshot_after_every_batch_and_date(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(PM, "COMPACT_EVERY", 2)
    reports, live, out = TB.read_trade_reports(spark, small), f"{scratch}/live", f"{scratch}/out"
    files = split_by_arrival(spark, reports, f"{scratch}/files", 4)
    Path(live).mkdir()
    days = [dt.date(2026, 3, 31), dt.date(2026, 3, 31), dt.date(2026, 4, 30), dt.date(2026, 6, 30)]
    for n, (file, day) in enumerate(zip(files, days)):
        shutil.copy2(file, live)
        stream = read_trade_report_stream(spark, live)
        PM.stream_pair_metrics(stream, out, f"{scratch}/ck", day, available_now=True).awaitTermination()
        trades = trade_history(spark.read.parquet(*files[: n + 1]))
        for date in (None, dt.date(2026, 7, 1)) if n in (1, 3) else (None,):
            actual = PM.current_pair_metrics(spark, out, date)
            assert_same_rows(actual.toPandas(), E.metrics_snapshot(trades, date or day).toPandas(), rel=1e-9)
    # the last batch once more, as after a failure before its commit
    before = PM.current_pair_metrics(spark, out).toPandas()
    seen = trade_history(spark.read.parquet(*files[:3])).select("trade_report_id")
    again = trade_history(spark.read.parquet(files[3])).join(seen, "trade_report_id", "left_anti")
    PM.update_batch(spark, again, 3, days[3], out)
    assert_same_rows(PM.current_pair_metrics(spark, out).toPandas(), before)


def test_service_with_chosen_metrics_a_trade_path_and_a_publisher_that_fails_once(spark, small, scratch):
    messages, live = TB.read_rfq_messages(spark, small), f"{scratch}/live"
    files = split_by_arrival(spark, messages, f"{scratch}/files", 3)
    Path(live).mkdir()
    custom, handed, failing = [E.CustomMetric("trader_trades_90d", "trader", "count", 90, 0.0)], {}, [True]

    def publish(rows, batch_id):
        handed.setdefault(batch_id, []).append(rows.toPandas())
        if batch_id == 1 and failing.pop():
            failing.append(False)
            raise RuntimeError("made up for this test")

    def serve():
        stream = read_message_stream(spark, live, max_files_per_trigger=1)
        return J.serve_request_stream(
            spark, stream, TB.table_path(small, "trade_reports"), f"{scratch}/out", f"{scratch}/ck", AS_OF,
            available_now=True, publish=publish, standard=["pair_volume_month", "strike_rate"], custom=custom,
        )

    for file in files:
        shutil.copy2(file, live)
    with pytest.raises(StreamingQueryException):
        serve().awaitTermination()
    serve().awaitTermination()
    first, again = handed[1]
    assert sorted(handed) == [0, 1, 2]
    assert_same_rows(again, first)

    requests, trades = RQ.request_log(messages), trade_history(TB.read_trade_reports(spark, small))
    on_arrival = running_strike_rate(trades, requests).select("log_partition", "log_offset", F.col("running_strike_rate").alias("strike_rate"))
    expected = E.custom_metric_set(requests, trades, AS_OF, ["pair_volume_month"], custom).join(on_arrival, ["log_partition", "log_offset"]).toPandas()
    published = pd.concat([attempts[-1] for attempts in handed.values()])
    assert_same_rows(published[list(expected.columns)], expected)
    assert not {"entity_volume_week", "pair_trades_today"} & set(published.columns)


def test_service_publishes_to_a_format_and_path(spark, small, scratch):
    messages = TB.read_rfq_messages(spark, small)
    messages.coalesce(1).write.parquet(f"{scratch}/live")
    J.serve_request_stream(
        spark, read_message_stream(spark, f"{scratch}/live"), TB.table_path(small, "trade_reports"), f"{scratch}/out", f"{scratch}/ck", AS_OF,
        available_now=True, publish=("orc", f"{scratch}/sink"), standard=["entity_volume_week"],
    ).awaitTermination()
    stored = spark.read.orc(f"{scratch}/sink")
    assert stored.count() == RQ.request_log(messages).count()
    with pytest.raises(ValueError):
        J.MetricTables(spark, messages, f"{scratch}/none", ["entity_volume_week"], [E.CustomMetric("entity_volume_week", "entity", "sum", 7)])
