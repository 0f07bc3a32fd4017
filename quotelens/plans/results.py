"""Published results that later runs renew without touching earlier files.

Each run stores the results of all requests received within a span of time. A
request's result is the one of the last run whose span holds it, which a filter
on the arrival time tells: no rows are compared and no file is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.sources.parts import add_part, listed_parts, read_parts


def _micros(spark: SparkSession, time) -> int | None:
    return None if time is None else spark.range(1).select(F.unix_micros(F.lit(time).cast("timestamp"))).first()[0]


def received_within(since, until):
    """Whether ``received_at`` lies in a span; its end is not part of it, and None leaves a side open."""
    inside = F.lit(True)
    if since is not None:
        inside &= F.col("received_at") >= F.lit(since).cast("timestamp")
    if until is not None:
        inside &= F.col("received_at") < F.lit(until).cast("timestamp")
    return F.coalesce(inside, F.lit(False))


def publish_results(results: DataFrame, path: str, since=None, until=None) -> DataFrame:
    """Store results, with ``received_at``, in place of all earlier ones of requests received within the span."""
    spark = results.sparkSession
    return add_part(results, path, since=_micros(spark, since), until=_micros(spark, until))


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The newest result of every request."""
    runs = listed_parts(spark, path)
    replaced = F.lit(False)
    for run in runs[1:]:
        since, until = (None if run[side] is None else F.timestamp_micros(F.lit(run[side])) for side in ("since", "until"))
        earlier = F.col("part").isin([other["part"] for other in runs[: run["number"]]])
        replaced |= earlier & received_within(since, until)
    return read_parts(spark, path, runs).filter(~replaced).drop("part")
