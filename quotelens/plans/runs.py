"""Ready-to-run jobs over a folder of raw tables.

Each ``run_*`` function takes a session and the folder holding the raw tables
(``trade_reports``, ``rfq_messages``, ``counterparties``, ``instruments`` as
Parquet) and returns the job's result as a DataFrame. Parameters default to
values that suit a desk's daily run; the as-of date defaults to
``DEFAULT_AS_OF`` and can be passed explicitly.

Jobs that publish (quarantine tables, JSON records, snapshots) write under the
shared folder named by ``spark.checkpoint.dir`` and return what they wrote,
read back, so the returned frame no longer depends on the input's lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.windows import in_window
from quotelens.operators import enrich as E
from quotelens.operators import fills as FL
from quotelens.operators import metrics as M
from quotelens.operators import requests as R
from quotelens.session import new_work_dir, stage
from quotelens.sources import requests as RQ
from quotelens.sources import tables as TB
from quotelens.sources.trades import load_trade_archive, trade_history, with_copy_in

DEFAULT_AS_OF = dt.date(2026, 6, 30)


def _trades(spark: SparkSession, tables_dir: str, staged: bool = False, inside: Column | None = None) -> DataFrame:
    """First-delivery trades; ``staged`` stores them once for jobs that read them in several branches.

    Jobs that only need trades for which ``inside`` holds name it, and drop the few others themselves.
    """
    reports = TB.read_trade_reports(spark, tables_dir)
    trades = trade_history(reports if inside is None else with_copy_in(reports, inside))
    return stage(trades.drop("received_at")) if staged else trades


def in_past_month(as_of) -> Column:
    return in_window("trade_date", as_of, "month", inclusive=True)


def _requests(spark: SparkSession, tables_dir: str, staged: bool = False) -> DataFrame:
    """The typed request log; ``staged`` stores it once for jobs that read it in several branches."""
    requests = RQ.request_log(TB.read_rfq_messages(spark, tables_dir))
    return stage(requests) if staged else requests


def _stored_by_status(checked: DataFrame, job: str) -> DataFrame:
    """Store checked rows in one pass, those with a ``reject_reason`` in a folder of their own, and read them back."""
    path = new_work_dir(checked.sparkSession, job)
    status = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    checked.withColumn("status", status).write.partitionBy("status").parquet(path)
    return checked.sparkSession.read.parquet(path).select(*checked.columns)


# Loading and parsing


def run_load_trade_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, report = load_trade_archive(TB.read_trade_reports(spark, tables_dir))
    report.announce()
    return df


def run_load_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, report = RQ.load_request_log(TB.read_rfq_messages(spark, tables_dir))
    report.announce()
    return df


def run_parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RQ.parse_requests(TB.read_rfq_messages(spark, tables_dir))


def run_validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every message; accepted and rejected ones are stored apart."""
    return _stored_by_status(RQ.validate_requests(TB.read_rfq_messages(spark, tables_dir)), "validate_requests")


def run_side_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.side_flags(_requests(spark, tables_dir))


def run_assign_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.assign_request_ids(_requests(spark, tables_dir))


# Single-date metrics


def run_filter_trades(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    window: str = "month",
    entity_id: int | None = None,
    instrument_id: str | None = None,
    inclusive: bool = False,
    since=None,
) -> DataFrame:
    trades = _trades(spark, tables_dir, inside=in_window("trade_date", as_of, window, inclusive, since))
    kept = M.filter_trades(trades, as_of, window, entity_id, instrument_id, inclusive, since)
    return kept.select(
        "trade_report_id",
        "trader_id",
        "entity_id",
        "security_id",
        "order_id",
        "last_qty",
        "last_px",
        "trade_date",
        F.col("side").cast("int"),
    )


def run_pair_trade_counts(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.pair_trade_counts(_trades(spark, tables_dir), as_of)


def run_pair_volume_ytd(spark, tables_dir, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    return M.pair_volume_ytd(_trades(spark, tables_dir), as_of, since)


def run_instrument_avg_price(spark, tables_dir, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    return M.instrument_avg_price(_trades(spark, tables_dir), as_of, since)


def run_instrument_volume(spark, tables_dir, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    return M.instrument_volume(_trades(spark, tables_dir), as_of, since)


def run_entity_volume(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.entity_volume(_trades(spark, tables_dir), as_of)


def run_pair_volume(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.pair_volume(_trades(spark, tables_dir), as_of)


def run_buy_sell_ratio(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.buy_sell_ratio(_trades(spark, tables_dir), as_of)


def run_daily_key_rollups(spark, tables_dir) -> DataFrame:
    return M.daily_key_rollups(_trades(spark, tables_dir))


# Fills and strike rates


def run_match_fills(spark, tables_dir) -> DataFrame:
    return FL.match_fills(_trades(spark, tables_dir), _requests(spark, tables_dir))


def run_strike_rate(spark, tables_dir) -> DataFrame:
    return FL.strike_rate(_trades(spark, tables_dir, staged=True), _requests(spark, tables_dir, staged=True))


def run_strike_rate_by_instrument(spark, tables_dir) -> DataFrame:
    return FL.strike_rate_by_instrument(_trades(spark, tables_dir, staged=True), _requests(spark, tables_dir, staged=True))


def run_reconcile_requests(spark, tables_dir) -> DataFrame:
    """The fills of every request; trades that match no request go to a side table."""
    trades, requests = _trades(spark, tables_dir, staged=True), _requests(spark, tables_dir, staged=True)
    FL.orphan_trades(trades, requests).write.parquet(new_work_dir(spark, "orphan_trades"))
    return FL.reconcile_requests(trades, requests)


def run_running_strike_rate(spark, tables_dir) -> DataFrame:
    return FL.running_strike_rate(_trades(spark, tables_dir, staged=True), _requests(spark, tables_dir, staged=True))


def run_unfilled_requests(spark, tables_dir) -> DataFrame:
    return FL.unfilled_requests(_trades(spark, tables_dir), _requests(spark, tables_dir))


def run_orphan_trades(spark, tables_dir) -> DataFrame:
    return FL.orphan_trades(_trades(spark, tables_dir), _requests(spark, tables_dir))


def run_multi_fill_requests(spark, tables_dir) -> DataFrame:
    return FL.multi_fill_requests(_trades(spark, tables_dir), _requests(spark, tables_dir))


# Enrichment


def run_enrich_requests_plain(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enriched requests as a lazy frame, without writing anything."""
    return E.enrich_requests(_requests(spark, tables_dir, staged=True), _trades(spark, tables_dir, staged=True), as_of)


def run_enrich_requests_compat(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    out = E.enrich_requests(_requests(spark, tables_dir, staged=True), _trades(spark, tables_dir, staged=True), as_of, compat=True)
    return out.drop("qty", "price", "side")


def run_enrich_point_in_time(spark, tables_dir) -> DataFrame:
    return E.enrich_point_in_time(_requests(spark, tables_dir, staged=True), _trades(spark, tables_dir, staged=True))


def run_metrics_snapshot_plain(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return E.metrics_snapshot(_trades(spark, tables_dir, staged=True), as_of)


def run_request_price_deviation(spark, tables_dir) -> DataFrame:
    return E.request_price_deviation(_requests(spark, tables_dir, staged=True), _trades(spark, tables_dir, staged=True))


# Request log reviews


def run_latest_requests(spark, tables_dir, n: int = 5) -> DataFrame:
    return R.latest_requests(_requests(spark, tables_dir), n)


def run_latest_requests_per_trader(spark, tables_dir, n: int = 5) -> DataFrame:
    return R.latest_requests_per_trader(_requests(spark, tables_dir), n)


def run_resent_requests(spark, tables_dir) -> DataFrame:
    validated = RQ.validate_requests(TB.read_rfq_messages(spark, tables_dir))
    return R.resent_requests(RQ.accepted(validated))


def run_reject_summary(spark, tables_dir) -> DataFrame:
    return R.reject_summary(RQ.validate_requests(TB.read_rfq_messages(spark, tables_dir)))


# Publishing jobs


def run_enrich_requests(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship job: quarantine rejects, enrich every request, publish JSON records."""
    from quotelens.plans.jobs import enrich_and_publish

    stored, _ = enrich_and_publish(
        spark,
        TB.read_rfq_messages(spark, tables_dir),
        TB.read_trade_reports(spark, tables_dir),
        as_of,
        new_work_dir(spark, "enrich_requests"),
    )
    return stored


def run_publish_metrics_json(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enriched requests as published JSON lines; the lines are written to a text sink."""
    from quotelens.sources import sinks

    lines = sinks.published_json(run_enrich_requests_plain(spark, tables_dir, as_of))
    out = new_work_dir(spark, "publish_metrics_json")
    lines.write.mode("overwrite").parquet(out + "/table")
    stored = spark.read.parquet(out + "/table")
    sinks.write_text_lines(stored, out + "/lines")
    return stored


def run_publish_to_sink(spark, tables_dir, as_of=DEFAULT_AS_OF, format: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Write enriched requests to a chosen format and path, and read the destination back."""
    from quotelens.sources import sinks

    path = new_work_dir(spark, "publish_to_sink")
    sinks.publish_to(run_enrich_requests_plain(spark, tables_dir, as_of), format, path, mode)
    return spark.read.format(format).load(path)


def run_metrics_snapshot(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    from quotelens.plans.jobs import snapshot_metrics

    path = new_work_dir(spark, "metrics_snapshot")
    return snapshot_metrics(spark, TB.read_trade_reports(spark, tables_dir), as_of, path)


def run_replay_request_log(
    spark, tables_dir, as_of=DEFAULT_AS_OF, from_time=dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Publish all requests once, then replay those received from ``from_time`` onward."""
    from quotelens.plans.jobs import publish_enriched

    requests, trades = _requests(spark, tables_dir, staged=True), _trades(spark, tables_dir, staged=True)
    results = new_work_dir(spark, "replay_request_log")
    publish_enriched(requests, trades, as_of, results)
    return publish_enriched(requests, trades, as_of, results, since=from_time).drop("received_at")


DEFAULT_CUSTOM_METRICS = (
    E.CustomMetric("entity_trades_30d", "entity", "count", 30, 0.0),
    E.CustomMetric("pair_volume_90d", "pair", "sum", 90, 0.0),
    E.CustomMetric("instrument_mean_price_7d", "instrument", "mean", 7, 0.0),
    E.CustomMetric("instrument_low_price_30d", "instrument", "min", 30, 0.0),
    E.CustomMetric("trader_high_price_365d", "trader", "max", 365, 0.0),
)


def run_custom_metric(spark, tables_dir, as_of=DEFAULT_AS_OF, metrics=DEFAULT_CUSTOM_METRICS) -> DataFrame:
    trades = _trades(spark, tables_dir, staged=True, inside=E.in_custom_windows(metrics, as_of))
    return E.custom_metric(_requests(spark, tables_dir, staged=True), trades, as_of, list(metrics))


def run_custom_metric_set(
    spark, tables_dir, as_of=DEFAULT_AS_OF, standard=("pair_volume_month", "strike_rate"), custom=()
) -> DataFrame:
    return E.custom_metric_set(
        _requests(spark, tables_dir, staged=True), _trades(spark, tables_dir, staged=True), as_of, list(standard), list(custom)
    )


# Trade report quality


def run_quarantine_trade_reports(spark, tables_dir) -> DataFrame:
    """Check every delivered report; accepted and rejected ones are stored apart."""
    from quotelens.operators.trade_quality import quarantine_trade_reports

    return _stored_by_status(quarantine_trade_reports(TB.read_trade_reports(spark, tables_dir)), "quarantine_trade_reports")


def run_dedupe_trade_reports(spark, tables_dir) -> DataFrame:
    from quotelens.operators.trade_quality import dedupe_trade_reports

    return dedupe_trade_reports(TB.read_trade_reports(spark, tables_dir))


def run_upsert_trade_archive(spark, tables_dir, increment: str = "quarter") -> DataFrame:
    """Merge the delivered reports into an archive, one ``increment`` of arrival time at a time."""
    from quotelens.plans.archive import merge_into_archive, read_archive

    reports = TB.read_trade_reports(spark, tables_dir)
    period = F.date_trunc(increment, F.col("received_at"))
    periods = [r[0] for r in reports.select(period.alias("p")).distinct().orderBy("p").collect()]
    archive = new_work_dir(spark, "upsert_trade_archive") + "/archive"
    for start in periods:
        merge_into_archive(spark, reports.filter(period == F.lit(start)), archive)
    return read_archive(spark, archive)


def run_late_trade_reports(spark, tables_dir, hours: float = 1) -> DataFrame:
    from quotelens.operators.trade_quality import late_trade_reports

    return late_trade_reports(TB.read_trade_reports(spark, tables_dir), hours)


def run_isin_check(spark, tables_dir) -> DataFrame:
    from quotelens.operators.trade_quality import isin_check

    return isin_check(TB.read_instrument_master(spark, tables_dir), TB.read_trade_reports(spark, tables_dir))


def run_trader_entity_mismatch(spark, tables_dir) -> DataFrame:
    from quotelens.operators.trade_quality import trader_entity_mismatch

    return trader_entity_mismatch(_trades(spark, tables_dir), TB.read_counterparty_master(spark, tables_dir))


def run_unknown_trader_trades(spark, tables_dir) -> DataFrame:
    from quotelens.operators.trade_quality import unknown_trader_trades

    return unknown_trader_trades(_trades(spark, tables_dir), TB.read_counterparty_master(spark, tables_dir))


def run_counterparty_groups(spark, tables_dir) -> DataFrame:
    from quotelens.operators.graph import counterparty_groups

    return counterparty_groups(TB.read_counterparty_master(spark, tables_dir), TB.read_trade_reports(spark, tables_dir))


# Master data


def run_read_counterparties(spark, tables_dir, n: int | None = None) -> DataFrame:
    from quotelens.sources.masters import read_counterparties

    return read_counterparties(TB.read_counterparty_master(spark, tables_dir), n)


def run_read_instruments(spark, tables_dir, n: int | None = None) -> DataFrame:
    from quotelens.sources.masters import read_instruments

    return read_instruments(TB.read_instrument_master(spark, tables_dir), n)


def run_clean_counterparties(spark, tables_dir) -> DataFrame:
    from quotelens.sources.masters import clean_counterparties

    return clean_counterparties(TB.read_counterparty_master(spark, tables_dir))


# Summaries and approximations


def run_entity_markouts(spark, tables_dir) -> DataFrame:
    from quotelens.operators.summaries import entity_markouts

    return entity_markouts(_trades(spark, tables_dir, staged=True))


def run_instrument_daily_summary(spark, tables_dir) -> DataFrame:
    from quotelens.operators.summaries import instrument_daily_summary

    return instrument_daily_summary(_trades(spark, tables_dir))


def run_top_entities_per_instrument(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    from quotelens.operators.summaries import top_entities_per_instrument

    return top_entities_per_instrument(_trades(spark, tables_dir, inside=in_past_month(as_of)), as_of, k)


def run_top_instruments_by_volume(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    from quotelens.operators.summaries import top_instruments_by_volume

    return top_instruments_by_volume(_trades(spark, tables_dir, inside=in_past_month(as_of)), as_of, k)


def run_approx_instrument_price_quantiles(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    from quotelens.operators.approx import approx_instrument_price_quantiles

    return approx_instrument_price_quantiles(_trades(spark, tables_dir, inside=in_past_month(as_of)), as_of)


def run_approx_distinct_traders_per_instrument(spark, tables_dir) -> DataFrame:
    from quotelens.operators.approx import approx_distinct_traders_per_instrument

    return approx_distinct_traders_per_instrument(TB.read_trade_reports(spark, tables_dir))


def run_approx_heavy_instruments(spark, tables_dir, share: float = 0.01, error: float = 0.001) -> DataFrame:
    from quotelens.operators.approx import approx_heavy_instruments

    return approx_heavy_instruments(_trades(spark, tables_dir), share, error)


# Daily history and modelling


def run_backfill_daily_pair_metrics(
    spark, tables_dir, first=dt.date(2026, 6, 1), last=DEFAULT_AS_OF
) -> DataFrame:
    """Pair metrics for every day of the range, written partitioned by as-of date."""
    from quotelens.operators.backfill import backfill_daily_pair_metrics
    from quotelens.plans.jobs import write_dated_partition

    path = new_work_dir(spark, "backfill_daily_pair_metrics")
    inside = F.col("trade_date").between(F.add_months(F.lit(first), -12), F.lit(last))
    daily = backfill_daily_pair_metrics(_trades(spark, tables_dir, staged=True, inside=inside), first, last)
    # writing sorts each task's rows by date, so tasks are kept to a fixed size however many rows there are
    write_dated_partition(daily.hint("rebalance", F.col("as_of")), path)
    from quotelens.operators.backfill import BACKFILL_COLUMNS

    return spark.read.parquet(path).select(*BACKFILL_COLUMNS)


def run_strike_probability_model(
    spark, tables_dir, cutoff=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    from quotelens.operators.model import strike_probability_model

    return strike_probability_model(_requests(spark, tables_dir, staged=True), _trades(spark, tables_dir, staged=True), cutoff)


# Synthetic data

SYNTH_AS_OF_TIME = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
SYNTH_SEED = 42


def run_generate_trades(spark, tables_dir, as_of_time=SYNTH_AS_OF_TIME, seed: int = SYNTH_SEED, n: int | None = 10) -> DataFrame:
    from quotelens.operators.synth import generate_trades
    from quotelens.sources.masters import read_counterparties, read_instruments

    return generate_trades(
        read_counterparties(TB.read_counterparty_master(spark, tables_dir), n),
        read_instruments(TB.read_instrument_master(spark, tables_dir), n),
        as_of_time,
        seed,
    )


def run_write_trade_reports(spark, tables_dir) -> DataFrame:
    """Write the archive as ordered JSON lines under wire names and read the folder back."""
    from quotelens.operators.synth import read_trade_report_json, write_trade_reports

    path = new_work_dir(spark, "write_trade_reports")
    write_trade_reports(TB.read_trade_reports(spark, tables_dir), path)
    return read_trade_report_json(spark, path)


def run_requests_from_trades(spark, tables_dir) -> DataFrame:
    """Rebuild the request behind each trade and write them as a JSON request log."""
    from quotelens.operators.synth import requests_from_trades, write_request_json

    requests = requests_from_trades(_trades(spark, tables_dir))
    path = new_work_dir(spark, "requests_from_trades")
    requests.write.mode("overwrite").parquet(path + "/table")
    stored = spark.read.parquet(path + "/table")
    write_request_json(stored, path + "/json")
    return stored


def run_synthesize_trade_archive(spark, tables_dir, as_of_time=SYNTH_AS_OF_TIME, seed: int = SYNTH_SEED, n: int | None = 10) -> DataFrame:
    from quotelens.plans.jobs import synthesize_archive

    stored = synthesize_archive(
        spark,
        TB.read_counterparty_master(spark, tables_dir),
        TB.read_instrument_master(spark, tables_dir),
        as_of_time,
        seed,
        new_work_dir(spark, "synthesize_trade_archive"),
        n,
    )
    return stored.select(
        "trade_report_id", "trader_id", "entity_id", "security_id", "last_qty", "last_px",
        "trade_date", "transact_time", "side", "order_id", "currency",
    )


# Streams over the raw tables, run until caught up


def _stream_dirs(spark, job: str) -> tuple[str, str]:
    base = new_work_dir(spark, job)
    return base + "/out", base + "/checkpoint"


def _messages_stream(spark, tables_dir):
    from quotelens.streaming.sources import read_message_stream

    return read_message_stream(spark, TB.stream_path(tables_dir, "rfq_messages"))


def _reports_stream(spark, tables_dir):
    from quotelens.streaming.sources import read_trade_report_stream

    return read_trade_report_stream(spark, TB.stream_path(tables_dir, "trade_reports"))


def run_read_request_stream(spark, tables_dir) -> DataFrame:
    from quotelens.streaming.jobs import stream_raw_lines
    from quotelens.streaming.sources import read_request_stream

    out, ck = _stream_dirs(spark, "read_request_stream")
    stream_raw_lines(read_request_stream(spark, TB.stream_path(tables_dir, "rfq_messages")), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out).select("log_partition", "log_offset", "received_at", "value")


def run_append_request_log(spark, tables_dir) -> DataFrame:
    from quotelens.streaming.jobs import append_request_log

    out, ck = _stream_dirs(spark, "append_request_log")
    append_request_log(_messages_stream(spark, tables_dir), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out).select(
        F.col("batch_id").cast("long"), "log_partition", "log_offset", "received_at", "message"
    )


def run_stream_validate_requests(spark, tables_dir) -> DataFrame:
    from quotelens.streaming.jobs import stream_validate_requests

    out, ck = _stream_dirs(spark, "stream_validate_requests")
    stream_validate_requests(_messages_stream(spark, tables_dir), out + "/accepted", out + "/quarantine", ck, available_now=True).awaitTermination()
    cols = RQ.validate_requests(TB.read_rfq_messages(spark, tables_dir)).columns
    parts = []
    for sub in ("accepted", "quarantine"):
        try:
            parts.append(spark.read.parquet(f"{out}/{sub}").select(*cols))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def run_stream_dedupe_redelivered_requests(spark, tables_dir) -> DataFrame:
    from quotelens.streaming.jobs import stream_dedupe_redelivered_requests

    out, ck = _stream_dirs(spark, "stream_dedupe_redelivered_requests")
    stream_dedupe_redelivered_requests(_messages_stream(spark, tables_dir), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out).select("log_partition", "log_offset", "received_at", "message")


def run_stream_running_strike_rate(spark, tables_dir) -> DataFrame:
    from quotelens.streaming.jobs import running_rates_table, stream_running_strike_rate

    out, ck = _stream_dirs(spark, "stream_running_strike_rate")
    stream_running_strike_rate(_messages_stream(spark, tables_dir), _trades(spark, tables_dir), out, ck, available_now=True).awaitTermination()
    return running_rates_table(spark, out)


def run_stream_latest_requests(spark, tables_dir, n: int = 5) -> DataFrame:
    from quotelens.streaming.jobs import latest_requests_table, stream_latest_requests

    out, ck = _stream_dirs(spark, "stream_latest_requests")
    stream_latest_requests(_messages_stream(spark, tables_dir), out, ck, n, available_now=True).awaitTermination()
    return latest_requests_table(spark, out)


def run_stream_daily_trade_rollups(spark, tables_dir, lateness_days: int = 3) -> DataFrame:
    from quotelens.streaming.jobs import rollups_table, stream_daily_trade_rollups

    out, ck = _stream_dirs(spark, "stream_daily_trade_rollups")
    stream_daily_trade_rollups(_reports_stream(spark, tables_dir), out, ck, lateness_days, available_now=True).awaitTermination()
    return rollups_table(spark, out)


def run_stream_trade_archive_ingest(spark, tables_dir) -> DataFrame:
    from quotelens.streaming.jobs import compact_archive, stream_trade_archive_ingest

    out, ck = _stream_dirs(spark, "stream_trade_archive_ingest")
    stream_trade_archive_ingest(_reports_stream(spark, tables_dir), out, ck, available_now=True).awaitTermination()
    return compact_archive(spark, out)


def run_stream_request_outcomes(spark, tables_dir, hours: float = 24) -> DataFrame:
    """Requests and trade reports as two streams: the fills of each request within ``hours``."""
    from quotelens.streaming.outcomes import request_outcomes, stream_request_outcomes

    out, ck = _stream_dirs(spark, "stream_request_outcomes")
    stream_request_outcomes(_messages_stream(spark, tables_dir), _reports_stream(spark, tables_dir), out, ck, hours, available_now=True).awaitTermination()
    return request_outcomes(spark, out)


def run_stream_pair_metric_updates(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The metrics of every pair as the stream of trade reports leaves them."""
    from quotelens.streaming.pair_metrics import current_pair_metrics, stream_pair_metrics

    out, ck = _stream_dirs(spark, "stream_pair_metric_updates")
    stream_pair_metrics(_reports_stream(spark, tables_dir), out, ck, as_of, available_now=True).awaitTermination()
    return current_pair_metrics(spark, out)


def run_serve_request_stream(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The live service over the logged messages, with a fixed as-of date."""
    from quotelens.streaming.jobs import serve_request_stream, served_table

    out, ck = _stream_dirs(spark, "serve_request_stream")
    serve_request_stream(spark, _messages_stream(spark, tables_dir), _trades(spark, tables_dir, staged=True), out, ck, as_of, available_now=True).awaitTermination()
    return served_table(spark, out)


SHOWN_METRICS = ("pair_volume_month", "strike_rate")
SHOWN_CUSTOM = (E.CustomMetric("trader_trades_90d", "trader", "count", 90, 0.0),)


def run_serve_chosen_metrics(spark, tables_dir, as_of=DEFAULT_AS_OF, standard=SHOWN_METRICS, custom=SHOWN_CUSTOM) -> DataFrame:
    """The live service with chosen metrics and a publisher of the user's own, which stores what it is handed."""
    from quotelens.sources.sinks import batch_partitioned_writer
    from quotelens.streaming.jobs import serve_request_stream

    out, ck = _stream_dirs(spark, "serve_chosen_metrics")
    published = new_work_dir(spark, "chosen_metrics_published")
    serve_request_stream(
        spark, _messages_stream(spark, tables_dir), TB.table_path(tables_dir, "trade_reports"), out, ck, as_of,
        available_now=True, publish=batch_partitioned_writer("parquet", published), standard=standard, custom=custom,
    ).awaitTermination()
    return spark.read.parquet(published).select("log_partition", "log_offset", *standard, *[m.name for m in custom])


def run_enrich_stream_live_clock(spark, tables_dir) -> DataFrame:
    """The live service taking each batch's UTC wall-clock date as its as-of date."""
    from quotelens.streaming.jobs import serve_request_stream, served_table

    out, ck = _stream_dirs(spark, "enrich_stream_live_clock")
    serve_request_stream(spark, _messages_stream(spark, tables_dir), _trades(spark, tables_dir, staged=True), out, ck, None, available_now=True).awaitTermination()
    return served_table(spark, out)


def run_store_trade_history(spark, tables_dir) -> DataFrame:
    """De-duplicate the archive once into a date-partitioned first-delivery history."""
    from quotelens.plans.jobs import store_trade_history

    return store_trade_history(spark, TB.read_trade_reports(spark, tables_dir), new_work_dir(spark, "trade_history"))
