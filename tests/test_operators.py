"""Checks of queries without a SQL statement: brute force in plain Python, exact round
trips, laws between queries, and held-out accuracy."""

import datetime as dt
import json
import math
import os
import random
import re
import threading
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelens.functions.isin import isin_status
from quotelens.operators import approx as A
from quotelens.operators import enrich as E
from quotelens.operators import metrics as M
from quotelens.operators import requests as R
from quotelens.operators import synth as S
from quotelens.operators.backfill import backfill_daily_pair_metrics
from quotelens.operators.graph import counterparty_groups, entity_links, group_labels
from quotelens.operators.trade_quality import isin_check
from quotelens.plans import jobs, runs
from quotelens.plans.archive import compact_archive, merge_into_archive, read_archive
from quotelens.plans.results import publish_results, read_results
from quotelens.sources import requests as RQ
from quotelens.sources import tables as TB
from quotelens.sources.masters import read_counterparties, read_instruments
from quotelens.sources.trades import trade_history, with_copy_in
from tests.builders import I1, T1, messages_df, report, reports_df, request_message
from tests.frames import assert_same_rows

AS_OF = dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {
        "reports": TB.read_trade_reports(spark, sf001),
        "messages": TB.read_rfq_messages(spark, sf001),
        "cps": TB.read_counterparty_master(spark, sf001),
        "ins": TB.read_instrument_master(spark, sf001),
    }


def test_assign_request_ids_unique_stable_and_free(spark):
    texts = [request_message(None if i % 3 == 0 else 100 + i, T1, I1, 1, 1.0, 1).replace("'id': None, ", "") for i in range(12)]
    # one logged id looks exactly like the first id the scheme would assign
    texts.append(request_message(str((1 << 60) + 5), T1, I1, 1, 1.0, 1))
    req = RQ.request_log(messages_df(spark, texts))
    first = R.assign_request_ids(req).toPandas()
    again = R.assign_request_ids(req).toPandas()
    assert_same_rows(first, again)
    assigned = first[first.id_assigned]
    assert len(assigned) == 4 and assigned.request_id.str.fullmatch(r"[0-9]+").all()
    assert assigned.request_id.is_unique
    present = set(first[~first.id_assigned].request_id)
    assert not (set(assigned.request_id) & present)
    assert all(0 <= int(x) < 2**63 for x in assigned.request_id)


def test_side_flags_never_both(spark, sf001):
    flags = runs.run_side_flags(spark, sf001).toPandas()
    assert not (flags.is_buy & flags.is_sell).any()
    assert flags.is_buy.equals(flags.side == 1) and flags.is_sell.equals(flags.side == 2)


def test_resent_requests_and_reject_summary_brute_force(spark, tables):
    v = RQ.validate_requests(tables["messages"]).toPandas()
    acc = v[v.reject_reason.isna() & v.request_id.notna()].drop_duplicates(["log_partition", "log_offset"])
    acc = acc.assign(text=acc.message.str.strip())
    g = acc.groupby("request_id")
    expected = pd.DataFrame(
        {
            "copies": g.size(),
            "distinct_messages": g.text.nunique(),
            "first_received_at": g.received_at.min(),
            "last_received_at": g.received_at.max(),
        }
    ).reset_index()
    expected = expected[expected.copies >= 2]
    actual = R.resent_requests(RQ.accepted(RQ.validate_requests(tables["messages"]))).toPandas()
    assert_same_rows(actual, expected[list(actual.columns)])

    v["day"] = pd.to_datetime(v.received_at).dt.date
    totals = v.groupby("day").size()
    rej = v[v.reject_reason.notna()].groupby(["day", "reject_reason"]).size().rename("rows").reset_index()
    rej["share"] = rej.apply(lambda r: r.rows / totals[r.day], axis=1)
    summary = R.reject_summary(RQ.validate_requests(tables["messages"])).toPandas()
    assert_same_rows(summary, rej[list(summary.columns)])


def test_validate_law_every_row_once(spark, tables):
    v = RQ.validate_requests(tables["messages"])
    assert RQ.accepted(v).count() + RQ.rejected(v).count() == tables["messages"].count()
    assert set(r[0] for r in v.select("reject_reason").distinct().collect()) <= set(RQ.REJECT_REASONS) | {None}


def luhn_isin(isin):
    if not re.fullmatch(r"[A-Z]{2}[A-Z0-9]{9}[0-9]", isin or ""):
        return "bad_format"
    digits = "".join(str(int(c, 36)) for c in isin[:11])
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch) * (2 if i % 2 == 0 else 1)
        total += d // 10 + d % 10
    return "valid" if (10 - total % 10) % 10 == int(isin[11]) else "bad_check_digit"


def test_isin_check_against_plain_luhn(spark, tables):
    out = isin_check(tables["ins"], tables["reports"]).toPandas()
    assert all(luhn_isin(i) == s for i, s in zip(out["isin"], out.status))
    examples = {"US0378331005": "valid", "US0378331006": "bad_check_digit", "us0378331005": "bad_format", " US037833100": "bad_format"}
    df = spark.createDataFrame([(k,) for k in examples], "isin string")
    got = {r.isin: r.s for r in df.select("isin", isin_status(F.col("isin")).alias("s")).collect()}
    assert got == examples
    rows = {(r.source, r.isin): r.rows for r in isin_check(tables["ins"], tables["reports"]).collect()}
    assert sum(v for (s, _), v in rows.items() if s == "trades") == tables["reports"].count()


def test_counterparty_groups_against_union_find(spark, tables):
    cps = tables["cps"].toPandas()
    rep = tables["reports"].select("trader_id", "entity_id").toPandas()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = list(zip(cps.trader_id, cps.legal_entity_id)) + list(zip(rep.trader_id, rep.entity_id))
    for t, e in edges:
        parent[find(("t", t))] = find(("e", e))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), set()).add(node)
    expected = {}
    for members in comps.values():
        ents = [n[1] for n in members if n[0] == "e"]
        trs = [n for n in members if n[0] == "t"]
        for e in ents:
            expected[e] = (min(ents), len(ents), len(trs))
    out = {r.entity_id: (r.group_id, r.group_entities, r.group_traders) for r in counterparty_groups(tables["cps"], tables["reports"]).collect()}
    assert out == expected


def test_counterparty_groups_follow_long_chains(spark):
    # a chain e1 - t1 - e2 - t2 - ... needs several propagation rounds
    rows = [(100 + i, 1000 + i) for i in range(6)] + [(100 + i, 1000 + i + 1) for i in range(6)]
    cps = spark.createDataFrame([(t, "x", e, "y") for t, e in rows], "trader_id long, trader_name string, legal_entity_id long, legal_entity_name string")
    reports = spark.createDataFrame([], "trader_id long, entity_id long")
    out = counterparty_groups(cps, reports).collect()
    assert {r.group_id for r in out} == {1000} and {r.group_entities for r in out} == {7}


def test_groups_of_a_chain_take_few_rounds(spark):
    firms = list(range(1000))
    random.Random(5).shuffle(firms)
    for chain in (sorted(firms), firms):
        rows = [(trader, firm) for trader, pair in enumerate(zip(chain, chain[1:])) for firm in pair]
        edges = spark.createDataFrame(rows, "trader_id long, entity_id long")
        labels, rounds = group_labels(edges.select("entity_id").distinct(), entity_links(edges))
        assert [(r.label, r["count"]) for r in labels.groupBy("label").count().collect()] == [(0, 1000)]
        assert rounds <= 13


def test_masters_readers(spark, tables):
    ins = tables["ins"].toPandas()
    plain = ins[ins.ref_price.fillna("").str.fullmatch(r"[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")]
    got = read_instruments(tables["ins"]).toPandas()
    assert sorted(zip(got["isin"], got.price)) == sorted(zip(plain["isin"], plain.ref_price.astype(float)))
    first3 = read_instruments(tables["ins"], 3).toPandas()
    assert list(zip(first3["isin"], first3.price)) == sorted(zip(plain["isin"], plain.ref_price.astype(float)))[:3]
    cps = read_counterparties(tables["cps"], 5).toPandas()
    allc = tables["cps"].toPandas()
    assert list(zip(cps.trader_id, cps.legal_entity_id)) == sorted(zip(allc.trader_id, allc.legal_entity_id))[:5]


def test_approximate_queries_within_bounds(spark, tables):
    trades = trade_history(tables["reports"])
    t = trades.toPandas()
    q = A.approx_instrument_price_quantiles(trades, AS_OF).toPandas()
    month = t[(pd.to_datetime(t.trade_date) >= pd.Timestamp("2026-05-30")) & (pd.to_datetime(t.trade_date) <= pd.Timestamp(AS_OF)) & t.last_px.notna()]
    for row in q.itertuples():
        prices = sorted(month[month.security_id == row.instrument_id].last_px)
        n = len(prices)
        assert row.n == n and row.p05 <= row.p50 <= row.p95
        for qq, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(r - qq * n) for r in ranks) <= 0.01 * n + 1

    d = A.approx_distinct_traders_per_instrument(tables["reports"]).toPandas().set_index("instrument_id")
    r = tables["reports"].toPandas()
    exact = r.groupby("security_id").agg(traders=("trader_id", "nunique"), entities=("entity_id", "nunique"), trades=("trade_report_id", "nunique"))
    ok = 0
    for iid, row in exact.iterrows():
        est = d.loc[iid]
        good = all(
            abs(e - x) <= (2 if x < 40 else 0.05 * x) for e, x in ((est.traders_est, row.traders), (est.entities_est, row.entities))
        )
        ok += good
        assert est.trades == row.trades
    assert ok >= 0.99 * len(exact)

    heavy = A.approx_heavy_instruments(trades, 0.01, 0.001).toPandas().set_index("instrument_id")
    pos = t[t.last_qty > 0]
    V = pos.last_qty.sum()
    vol = pos.groupby("security_id").last_qty.sum()
    assert set(vol[vol >= 0.01 * V].index) <= set(heavy.index)
    assert all(vol[i] >= (0.01 - 0.001) * V and abs(heavy.loc[i].volume_est - vol[i]) <= 0.001 * V for i in heavy.index)


def test_custom_metrics_brute_force(spark, tables):
    trades = trade_history(tables["reports"])
    req = RQ.request_log(tables["messages"])
    metrics = list(runs.DEFAULT_CUSTOM_METRICS)
    out = E.custom_metric(req, trades, AS_OF, metrics).toPandas()
    t = trades.toPandas()
    t["trade_date"] = pd.to_datetime(t.trade_date)
    rq = req.toPandas()
    keys = {"entity": ["entity_id"], "instrument": ["instrument_id"], "pair": ["entity_id", "instrument_id"], "trader": ["trader_id"]}
    rows = []
    for m in metrics:
        w = t[(t.trade_date >= pd.Timestamp(AS_OF) - pd.Timedelta(days=m.days)) & (t.trade_date <= pd.Timestamp(AS_OF))]
        w = w.rename(columns={"security_id": "instrument_id"})
        col = {"count": None, "sum": "last_qty", "mean": "last_px", "min": "last_px", "max": "last_px"}[m.aggregate]
        g = w.groupby(keys[m.key])
        agg = g.size() if col is None else getattr(g[col], m.aggregate)()
        lookup = agg.to_dict()
        for r in rq.itertuples():
            k = tuple(getattr(r, c) for c in keys[m.key])
            k = k[0] if len(k) == 1 else k
            v = lookup.get(k)
            v = m.default if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
            rows.append((r.log_partition, r.log_offset, m.name, v))
    expected = pd.DataFrame(rows, columns=["log_partition", "log_offset", "metric", "value"])
    assert_same_rows(out, expected)
    with pytest.raises(ValueError):
        E.custom_metric(req, trades, AS_OF, [metrics[0], metrics[0]])
    with pytest.raises(ValueError):
        E.custom_metric_set(req, trades, AS_OF, ["strike_rate"], [E.CustomMetric("strike_rate", "entity", "count", 5)])


def test_point_in_time_equals_single_date_enrichment(spark, tables):
    trades = trade_history(tables["reports"])
    req = RQ.request_log(tables["messages"])
    pit = E.enrich_point_in_time(req, trades)
    for day in ("2024-02-29", "2025-12-31", "2026-06-30"):
        d = dt.date.fromisoformat(day)
        sub = req.filter(F.col("request_date") == F.lit(d))
        if sub.count() == 0:
            continue
        one = E.enrich_requests(sub, trades, d).select("log_partition", "log_offset", *[c for c in E.schemas.DATED_METRIC_COLUMNS]).toPandas()
        got = pit.filter(F.col("request_date") == F.lit(d)).select(*one.columns).toPandas()
        assert_same_rows(got, one)


def test_backfill_equals_snapshots(spark, tables):
    trades = trade_history(tables["reports"])
    first, last = dt.date(2026, 6, 20), dt.date(2026, 6, 30)
    bf = backfill_daily_pair_metrics(trades, first, last).toPandas()
    assert (bf.pair_trades_year >= 1).all()
    for d in (first, dt.date(2026, 6, 25), last):
        snap = E.metrics_snapshot(trades, d).filter(F.col("pair_trades_year") >= 1).toPandas()
        cols = list(bf.columns)
        got = bf[pd.to_datetime(bf.as_of) == pd.Timestamp(d)]
        assert_same_rows(got[cols], snap[cols])


def test_backfill_over_month_ends_and_a_leap_day(spark):
    days = ["2023-01-29", "2023-01-31", "2023-02-28", "2023-12-31", "2024-01-30", "2024-01-31", "2024-02-29", "2024-02-29"]
    trades = trade_history(reports_df(spark, [report(T1, n, I1, 10 ** (n % 5), 1.0, day, 1 + n % 2) for n, day in enumerate(days)]))
    for first, last in ((dt.date(2023, 2, 26), dt.date(2023, 3, 3)), (dt.date(2024, 2, 27), dt.date(2024, 3, 2)), (dt.date(2025, 2, 26), dt.date(2025, 3, 2))):
        got = backfill_daily_pair_metrics(trades, first, last).toPandas()
        for day in pd.date_range(first, last):
            want = E.metrics_snapshot(trades, day.date()).filter(F.col("pair_trades_year") >= 1).toPandas()
            assert_same_rows(got[pd.to_datetime(got.as_of) == day], want[list(got.columns)])


def test_backfill_sums_before_it_makes_days(spark, tables):
    """Rows per day come last, so that nothing is sorted or summed once for every day of the range."""
    daily = backfill_daily_pair_metrics(trade_history(tables["reports"]), dt.date(2026, 6, 1), AS_OF)
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(sequence") < plan.index("Window")


def test_snapshot_metrics_equal_their_own_queries(spark, tables):
    trades = trade_history(tables["reports"])
    snap = E.metrics_snapshot(trades, AS_OF)
    pv = M.pair_volume(trades, AS_OF)
    joined = snap.join(pv, ["entity_id", "instrument_id"]).filter(
        (snap.pair_volume_month != pv.pair_volume_month) | (snap.pair_volume_year != pv.pair_volume_year)
    )
    assert joined.count() == 0


def test_dated_tables_rewrite_only_their_date(spark, tables, scratch):
    path = f"{scratch}/snap"
    a = jobs.snapshot_metrics(spark, tables["reports"], dt.date(2026, 6, 29), path).count()
    b = jobs.snapshot_metrics(spark, tables["reports"], dt.date(2026, 6, 30), path).count()
    jobs.snapshot_metrics(spark, tables["reports"], dt.date(2026, 6, 30), path)
    stored = spark.read.parquet(path).groupBy("as_of").count().collect()
    assert sorted(r["count"] for r in stored) == sorted([a, b])


def newest_copies(reports):
    """One row per report id, the one received last."""
    return reports.toPandas().sort_values("received_at", kind="stable").drop_duplicates("trade_report_id", keep="last")


def test_upsert_archive_independent_of_increments(spark, small):
    expected = newest_copies(TB.read_trade_reports(spark, small))
    for increment in ("year", "month"):
        got = runs.run_upsert_trade_archive(spark, small, increment).toPandas()
        assert_same_rows(got[list(expected.columns)], expected)


def test_merges_and_compactions_leave_older_archive_files_alone(spark, small, scratch):
    reports, path = TB.read_trade_reports(spark, small), f"{scratch}/archive"
    expected = newest_copies(reports)
    year = lambda y: reports.filter(F.year("received_at") == y)
    files = lambda: {str(f): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    before = {}
    for step in (2026, 2023, 2024, 2023, "compact 2025", 2025, "compact 2026", 2024):
        if isinstance(step, int):
            merge_into_archive(spark, year(step), path)
        else:
            compact_archive(spark, path, f"{step[-4:]}-01-01")
        after = files()
        assert before.items() <= after.items(), step
        before = after
    assert len([p for p in Path(f"{path}/deltas").iterdir() if p.is_dir()]) == 4
    assert len([p for p in Path(f"{path}/periods").iterdir() if p.is_dir()]) == 2
    assert_same_rows(read_archive(spark, path).toPandas()[list(expected.columns)], expected)


def test_stored_history_holds_first_deliveries_by_day(spark, small, scratch):
    stored = jobs.store_trade_history(spark, TB.read_trade_reports(spark, small), f"{scratch}/history", files_per_day=2).toPandas()
    reports = TB.read_trade_reports(spark, small).toPandas()
    expected = reports.sort_values("received_at", kind="stable").drop_duplicates("trade_report_id")[list(stored.columns)]
    assert_same_rows(stored, expected)
    assert {p.name.partition("=")[0] for p in Path(f"{scratch}/history").iterdir() if p.is_dir()} == {"trade_date"}


def test_replays_replace_their_span_and_leave_earlier_files(spark, small, scratch):
    requests, trades = RQ.request_log(TB.read_rfq_messages(spark, small)), trade_history(TB.read_trade_reports(spark, small))
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}
    jobs.publish_enriched(requests, trades, AS_OF, scratch)
    before, old_files = read_results(spark, scratch).toPandas(), files()
    since, until, as_of = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1), dt.date(2026, 2, 1)
    replayed = jobs.publish_enriched(requests, trades, as_of, scratch, since, until).toPandas()
    after = read_results(spark, scratch).toPandas()
    assert old_files.items() <= files().items()

    dated = E.enrich_requests(requests, trades, as_of, carried=("received_at",)).toPandas()
    inside = lambda rows: (rows.received_at >= since) & (rows.received_at < until)
    assert 0 < len(replayed) < len(before)
    assert_same_rows(replayed, dated[inside(dated)])
    assert_same_rows(after, pd.concat([before[~inside(before)], dated[inside(dated)]]))
    jobs.publish_enriched(requests, trades, as_of, scratch, since, until)
    assert_same_rows(read_results(spark, scratch).toPandas(), after)


def test_results_of_a_run_that_stopped_halfway_do_not_count(spark, scratch):
    rows = spark.createDataFrame([(1, dt.datetime(2026, 1, 1)), (2, None)], "log_offset long, received_at timestamp")
    publish_results(rows, scratch)
    rows.write.parquet(f"{scratch}/rows/part=unlisted")
    publish_results(rows.filter("log_offset = 1"), scratch, since=dt.datetime(2025, 12, 31))
    assert sorted(r.log_offset for r in read_results(spark, scratch).collect()) == [1, 2]


def test_published_lines_are_compressed(spark, small, scratch):
    """Every line repeats the record's keys, so plain text would take several times the room of the table."""
    from quotelens.sources.sinks import published_json, write_text_lines

    lines = published_json(runs.run_enrich_requests_plain(spark, small)).persist()
    write_text_lines(lines, f"{scratch}/lines")
    files = [name for name in os.listdir(f"{scratch}/lines") if name.startswith("part-")]
    assert files and all(name.endswith(".gz") for name in files)
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/lines").collect()) == sorted(r.json for r in lines.collect())


def test_point_in_time_shuffles_one_row_per_date(spark, tables):
    """The dates at which windows start are worked out after the shuffle, not sent through it."""
    rollup = M.pair_day_rollup(trade_history(tables["reports"]))
    dates = rollup.select(*M.PAIR_KEYS, F.col("trade_date").alias("as_of"))
    plan = E.pair_metrics_by_date(rollup, dates)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("explode(") == 1
    assert plan.index("explode(") < plan.index("RepartitionByExpression")


def test_point_in_time_keeps_carried_columns(spark, tables):
    requests = RQ.request_log(tables["messages"]).limit(200).persist()
    carried = ("received_at", "qty", "price", "side")
    got = E.enrich_point_in_time(requests, trade_history(tables["reports"]), carried).select("log_partition", "log_offset", *carried)
    assert_same_rows(got.toPandas(), requests.select(*got.columns).toPandas())


def test_published_json_round_trip(spark, small, scratch):
    enriched = runs.run_enrich_requests_plain(spark, small)
    from quotelens.sources.sinks import published_json

    lines = published_json(enriched).toPandas()
    rows = enriched.toPandas().set_index(["log_partition", "log_offset"])
    names = dict(E.schemas.METRIC_PUBLISHED_NAMES)
    for rec in lines.itertuples():
        obj = json.loads(rec.json)
        assert list(obj) == ["id", *names.values()]
        row = rows.loc[(rec.log_partition, rec.log_offset)]
        assert obj["id"] == row.request_id
        for ours, published in names.items():
            v = row[ours]
            assert obj[published] == (v if not isinstance(v, float) else pytest.approx(v))


def test_publish_to_sink_modes(spark, small, scratch):
    from quotelens.sources.sinks import publish_to

    enriched = runs.run_enrich_requests_plain(spark, small)
    n = enriched.count()
    path = f"{scratch}/sink"
    publish_to(enriched, "parquet", path, "overwrite")
    publish_to(enriched, "parquet", path, "append")
    assert spark.read.parquet(path).count() == 2 * n
    publish_to(enriched, "json", f"{scratch}/sinkjson", "overwrite")
    back = spark.read.schema(enriched.schema).json(f"{scratch}/sinkjson")
    assert_same_rows(back.toPandas(), enriched.toPandas())


def test_generated_trades_follow_the_rules(spark, tables, scratch):
    cps, ins = read_counterparties(tables["cps"], 10), read_instruments(tables["ins"], 10)
    end = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    a = S.generate_trades(cps, ins, end, 7).toPandas()
    b = S.generate_trades(cps.repartition(3), ins.repartition(2), end, 7).toPandas()
    assert_same_rows(a, b)
    assert a.order_id.is_unique and (a.order_id >= 0).all() and (a.trade_report_id >= 0).all()
    per_pair = a.groupby(["trader_id", "entity_id", "security_id"]).size()
    assert per_pair.between(1, 14).all() and len(per_pair) <= 100
    assert ((a.last_qty % 50000 == 0) & a.last_qty.between(50000, 500000)).all()
    ipd = ins.toPandas()
    prices = dict(zip(ipd["isin"], ipd["price"]))
    assert all(abs(p - prices[s]) <= 0.5 + 1e-9 and round(p, 3) == p for p, s in zip(a.last_px, a.security_id))
    times = pd.to_datetime(a.transact_time, format="%Y%m%d-%H:%M:%S")
    assert ((times < pd.Timestamp("2026-06-30")) & (times > pd.Timestamp("2025-06-30"))).all()
    assert (times.dt.date == a.trade_date).all()
    assert set(a.side) <= {1, 2} and set(a.currency) == {"EUR"} and set(a.msg_type) == {35}


def test_synthesized_archive_strike_rate_is_100(spark, tables, scratch):
    from quotelens.operators.fills import strike_rate, unfilled_requests

    out = f"{scratch}/synth"
    stored = jobs.synthesize_archive(spark, tables["cps"], tables["ins"], "2026-06-30T00:00:00", 11, out)
    reports = S.read_trade_report_json(spark, f"{out}/trade_reports")
    assert reports.count() == stored.count()
    req_json = spark.read.schema(S.REQUEST_WIRE_SCHEMA).json(f"{out}/requests")
    requests = req_json.select(
        F.lit(0).alias("log_partition"),
        F.monotonically_increasing_id().alias("log_offset"),
        F.col("id").alias("request_id"),
        F.col("traderId").alias("trader_id"),
        F.col("entityId").alias("entity_id"),
        F.col("instrumentId").alias("instrument_id"),
        F.lit(None).cast("date").alias("request_date"),
    )
    rates = strike_rate(stored, requests).toPandas()
    assert (rates.strike_rate == 100.0).all()
    assert unfilled_requests(stored, requests).count() == 0


def test_written_reports_round_trip_in_order(spark, small, scratch):
    reports = TB.read_trade_reports(spark, small)
    path = f"{scratch}/reports"
    S.write_trade_reports(reports, path)
    files = sorted(p for p in Path(path).glob("part-*"))
    assert len(files) > 1
    keys = []
    for f in files:
        for line in f.read_text().splitlines():
            obj = json.loads(line)
            keys.append((obj["TransactTime"], obj["OrderID"]))
            assert "received_at" not in obj and len(obj) == 15
    assert keys == sorted(keys)
    back = S.read_trade_report_json(spark, path).toPandas()
    wire = reports.select(
        *[(F.date_format(c, "yyyy-MM-dd") if c == "trade_date" else F.col(c)).alias(w) for w, c in E.schemas.TRADE_REPORT_WIRE]
    ).toPandas()
    assert_same_rows(back, wire)


def test_load_reports_count_and_schema(spark, small):
    from quotelens.sources.trades import load_trade_archive

    df, report = load_trade_archive(TB.read_trade_reports(spark, small))
    n = len(df.collect())
    assert report.row_count == n == duckdb.sql(f"select count(*) from '{small}/trade_reports.parquet'").fetchall()[0][0]
    df2, report2 = RQ.load_request_log(TB.read_rfq_messages(spark, small))
    assert df2.count() == report2.row_count


def test_load_logs_its_row_count_after_one_pass(spark, small, caplog):
    df = runs.run_load_request_log(spark, small)
    assert not caplog.records
    rows = len(df.collect())
    for thread in threading.enumerate():
        if thread.name == "load-request_log":
            thread.join(30)
    assert f"request_log: {rows} rows" in caplog.text


def test_only_ids_with_a_copy_inside_reach_deduplication(spark, tables):
    reports, inside = tables["reports"], F.col("trade_date").between("2026-06-01", "2026-06-07")
    wanted = reports.filter(inside).select("trade_report_id").distinct()
    passed = with_copy_in(reports, inside)
    expected = reports.join(wanted, "trade_report_id", "left_semi")
    assert 0 < expected.count() <= passed.count() <= expected.count() + 0.01 * reports.count()
    assert expected.exceptAll(passed).isEmpty()
    plan = passed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_text_request_log_numbers_lines_across_splits(spark, scratch):
    folder = Path(scratch) / "log"
    folder.mkdir()
    sizes = {"a": 300, "b": 7, "c": 120}
    for name, n in sizes.items():
        # made-up request lines; the id is the line number
        lines = "".join(f"{{'id': {i}, 'traderId': 5, 'entityId': 6, 'qty': 10, 'price': 1.5}}\n" for i in range(n))
        (folder / f"{name}.jsonl").write_text(lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        raw = RQ.read_request_lines(spark, str(folder)).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(raw) == sum(sizes.values())
    ids = raw.message.str.extract(r"'id': (\d+)")[0].astype(int)
    assert (ids == raw.log_offset).all()
    assert sorted(raw.groupby("log_partition").size()) == sorted(sizes.values())
    assert RQ.request_log(spark.createDataFrame(raw)).count() == len(raw)
