"""End-to-end batch jobs that write their results: enrichment with quarantine and
publication, dated snapshots, backfills and replays.

Each job writes a table and returns it read back, so later steps start from
stored data rather than re-running the whole lineage, and a lost executor
costs a retried task rather than the whole plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens import schemas
from quotelens.operators import enrich as E
from quotelens.plans.results import publish_results, received_within
from quotelens.sources import requests as RQ
from quotelens.sources import sinks
from quotelens.session import stage
from quotelens.sources.trades import trade_history


@dataclass
class EnrichOutputs:
    enriched: str
    quarantine: str
    published: str
    validated: str
    trade_history: str


def stage_validated(messages: DataFrame, path: str) -> None:
    """Parse and check every message once; store the result partitioned by status.

    Accepted rows keep their typed fields only; rejected rows also keep the raw
    message, so the quarantine holds the text that failed.
    """
    checked = RQ.validate_requests(messages)
    status = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    (
        checked.withColumn("status", status)
        .withColumn("message", F.when(F.col("status") == "rejected", F.col("message")))
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(path)
    )


def stage_trade_history(reports: DataFrame, path: str) -> None:
    """De-duplicate the delivered reports once and store the trade columns metrics read."""
    trade_history(reports).drop("received_at").write.mode("overwrite").parquet(path)


def enrich_and_publish(
    spark: SparkSession,
    messages: DataFrame,
    reports: DataFrame,
    as_of,
    out_dir: str,
    compat: bool = False,
) -> tuple[DataFrame, EnrichOutputs]:
    """Quarantine rejected messages, enrich accepted requests, publish JSON records.

    Messages are parsed once and trades de-duplicated once; both are stored and
    every later step reads the stored tables. Writes ``quarantine`` (rejected
    rows with raw message and reason), ``enriched`` (one row per request) and
    ``published`` (JSON lines).
    """
    paths = EnrichOutputs(
        f"{out_dir}/enriched",
        f"{out_dir}/quarantine",
        f"{out_dir}/published",
        f"{out_dir}/validated",
        f"{out_dir}/trade_history",
    )
    stage_validated(messages, paths.validated)
    stage_trade_history(reports, paths.trade_history)
    validated = spark.read.parquet(paths.validated)
    validated.filter(F.col("status") == "rejected").drop("status").write.mode("overwrite").parquet(paths.quarantine)
    requests = (
        validated.filter(F.col("status") == "accepted")
        .select(*[f.name for f in schemas.REQUESTS.fields])
        .distinct()
    )
    trades = spark.read.parquet(paths.trade_history)
    enriched = E.enrich_requests(requests, trades, as_of, compat=compat)
    enriched.write.mode("overwrite").parquet(paths.enriched)
    stored = spark.read.parquet(paths.enriched)
    sinks.write_text_lines(sinks.published_json(stored), paths.published)
    return stored, paths


def write_dated_partition(df: DataFrame, path: str, date_col: str = "as_of") -> None:
    """Write a table partitioned by date; rewriting a date replaces only that date."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def snapshot_metrics(spark: SparkSession, reports: DataFrame, as_of, path: str) -> DataFrame:
    """Write the metric snapshot for one as-of date into a date-partitioned table."""
    trades = stage(trade_history(reports).drop("received_at"))
    snapshot = E.metrics_snapshot(trades, as_of)
    write_dated_partition(snapshot, path)
    stored = spark.read.parquet(path).filter(F.col("as_of") == F.lit(as_of).cast("date"))
    return stored.select(*snapshot.columns)


def publish_enriched(requests: DataFrame, trades: DataFrame, as_of, path: str, since=None, until=None) -> DataFrame:
    """Enrich the requests received within a span and publish them in place of their earlier results.

    Strike rates still count every request and fill. Returns the rows as stored, with ``received_at``;
    ``results.read_results`` reads the whole table. Publishing a span again leaves the same results,
    and no run touches the files of earlier ones.
    """
    wanted = requests.filter(received_within(since, until)) if since is not None or until is not None else requests
    enriched = E.enrich_requests(wanted, trades, as_of, request_log=requests, carried=("received_at",))
    return publish_results(enriched, path, since, until)


def synthesize_archive(
    spark: SparkSession,
    counterparties: DataFrame,
    instruments: DataFrame,
    as_of_time,
    seed: int,
    out_dir: str,
    n: int | None = 10,
) -> DataFrame:
    """Read both masters, generate trades, write ordered trade reports and the matching
    request log as JSON lines; return the generated trades as stored."""
    from quotelens.operators import synth
    from quotelens.sources.masters import read_counterparties, read_instruments

    trades = synth.generate_trades(
        read_counterparties(counterparties, n), read_instruments(instruments, n), as_of_time, seed
    )
    trades.write.mode("overwrite").parquet(f"{out_dir}/generated")
    stored = spark.read.parquet(f"{out_dir}/generated")
    synth.write_trade_reports(stored, f"{out_dir}/trade_reports")
    synth.write_request_json(synth.requests_from_trades(stored), f"{out_dir}/requests")
    return stored


def store_trade_history(spark: SparkSession, reports: DataFrame, path: str, files_per_day: int = 1) -> DataFrame:
    """Write the first-delivery trade history partitioned by trade date and return it.

    Busy archives take more ``files_per_day``, so that several tasks write one day.

    Daily metric jobs that read this table instead of the raw archive skip the
    de-duplication shuffle, and their window filters on ``trade_date`` prune
    whole partitions at the scan.
    """
    (
        trade_history(reports)
        .withColumn("part", F.pmod(F.xxhash64("trade_report_id"), F.lit(files_per_day)))
        .repartition("trade_date", "part")
        .drop("part")
        .write.mode("overwrite")
        .partitionBy("trade_date")
        .parquet(path)
    )
    return read_trade_history(spark, path)


def read_trade_history(spark: SparkSession, path: str) -> DataFrame:
    """A stored first-delivery trade history, with report field names."""
    from quotelens.sources.trades import TRADE_FIELDS

    stored = spark.read.parquet(path)
    return stored.select("trade_report_id", *TRADE_FIELDS, "received_at")
