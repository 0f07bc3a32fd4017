"""Physical plans have the shape the jobs are designed for."""

import re

import pytest

from quotelens.plans import runs

BATCH_QUERIES = [
    "enrich_requests_plain",
    "enrich_requests_compat",
    "enrich_point_in_time",
    "metrics_snapshot_plain",
    "strike_rate",
    "running_strike_rate",
    "match_fills",
    "daily_key_rollups",
    "pair_volume",
    "buy_sell_ratio",
    "request_price_deviation",
    "latest_requests_per_trader",
    "multi_fill_requests",
    "instrument_daily_summary",
    "approx_instrument_price_quantiles",
    "approx_distinct_traders_per_instrument",
    "dedupe_trade_reports",
    "isin_check",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_cartesian(spark, small, name):
    plan = plan_of(getattr(runs, "run_" + name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


@pytest.mark.parametrize("name", ["enrich_requests_plain", "enrich_point_in_time", "strike_rate", "running_strike_rate"])
def test_windows_are_partitioned(spark, small, name):
    plan = plan_of(getattr(runs, "run_" + name)(spark, small))
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"unpartitioned window in {name}: {line[:200]}"


def test_trade_scan_reads_only_needed_columns(spark, small):
    from quotelens.operators.enrich import enrich_requests
    from quotelens.sources import requests as RQ
    from quotelens.sources import tables as TB
    from quotelens.sources.trades import trade_history

    lazy = enrich_requests(
        RQ.request_log(TB.read_rfq_messages(spark, small)),
        trade_history(TB.read_trade_reports(spark, small)),
        "2026-06-30",
    )
    plan = plan_of(lazy)
    scans = [line for line in plan.splitlines() if "trade_reports.parquet" in line]
    assert scans
    for line in scans:
        schema = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        for unused in ("msg_type", "transact_time", "currency", "no_sides", "previously_reported", "security_id_source"):
            assert unused not in schema


def test_only_generation_multiplies_tables(spark, small):
    plan = plan_of(runs.run_generate_trades(spark, small))
    assert "CartesianProduct" in plan or "BroadcastNestedLoopJoin" in plan
    assert "limit" in plan.lower()


@pytest.mark.parametrize("name", ["latest_requests_per_trader", "top_entities_per_instrument"])
def test_top_k_is_limited_before_the_shuffle(spark, small, name):
    plan = plan_of(getattr(runs, "run_" + name)(spark, small))
    assert plan.count("WindowGroupLimit") >= 2, name


def test_running_counts_split_hot_traders_by_hour(spark, small):
    plan = plan_of(runs.run_running_strike_rate(spark, small))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert any(re.search(r"\], \[trader_id#\d+L, bucket#\d+L\], \[", line) for line in windows), windows
