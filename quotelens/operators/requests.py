"""Operators over the request log: side flags, id assignment, review lists, feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.text import exact_long, trim_ws, utc_date

def newest_first():
    """Reverse arrival order: (received_at, log_partition, log_offset) descending."""
    return (F.desc("received_at"), F.desc("log_partition"), F.desc("log_offset"))


def side_flags(requests: DataFrame) -> DataFrame:
    """``is_buy`` exactly when side is 1, ``is_sell`` exactly when 2; never null."""
    side = F.col("side")
    return requests.select(
        "log_partition",
        "log_offset",
        "side",
        F.coalesce(side == 1, F.lit(False)).alias("is_buy"),
        F.coalesce(side == 2, F.lit(False)).alias("is_sell"),
    )


# Assigned ids: salt * 2**60 + (log_partition << 44 | log_offset). Salts occupy
# disjoint ranges and the position part is injective, so assigned ids never
# repeat; a request takes the first salt whose id no existing request carries.
_POSITION_BITS = 44
_PARTITION_LIMIT = 1 << (60 - _POSITION_BITS)
_SALTS = (1, 2, 3, 4, 5, 6, 7)


def assign_request_ids(requests: DataFrame) -> DataFrame:
    """Give every request without an id a numeric id, stable across reruns.

    The id is a function of the request's stream position only, so rerunning
    the job on the same log gives the same ids. Ids already present in the log
    are avoided by trying up to seven disjoint id ranges. Should all be taken, the id
    is written with more digits than any id in the log has.
    """
    p, o = F.col("log_partition").cast("long"), F.col("log_offset")
    in_range = (p >= 0) & (p < _PARTITION_LIMIT) & (o >= 0) & (o < F.lit(1 << _POSITION_BITS))
    position = F.shiftleft(p, _POSITION_BITS).bitwiseOR(o)
    missing = requests.filter(F.col("request_id").isNull()).select(
        "log_partition",
        "log_offset",
        position.alias("_pos"),
        in_range.alias("_fits"),
    ).filter("_fits")
    candidates = missing.select(
        "log_partition",
        "log_offset",
        F.posexplode(F.array(*[F.lit(s << 60) + F.col("_pos") for s in _SALTS])).alias("_try", "_cand"),
    )
    taken = (
        requests.select(exact_long("request_id").alias("_cand"))
        .filter(F.col("_cand").isNotNull())
        .distinct()
    )
    free = candidates.join(taken, "_cand", "left_anti")
    chosen = free.groupBy("log_partition", "log_offset").agg(F.min_by("_cand", "_try").alias("_id"))
    longest = requests.agg(F.greatest(F.lit(20), F.coalesce(F.max(F.length("request_id")), F.lit(0)) + 1)).scalar()
    longer = F.concat(F.rpad(F.lit("1"), longest, "0"), F.lpad(p.cast("string"), 10, "0"), F.lpad(o.cast("string"), 19, "0"))
    out = requests.join(chosen, ["log_partition", "log_offset"], "left")
    return out.select(
        "log_partition",
        "log_offset",
        F.coalesce(F.col("request_id"), F.col("_id").cast("string"), longer).alias("request_id"),
        F.col("request_id").isNull().alias("id_assigned"),
    )


def latest_requests(requests: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest requests overall, rank 1 the newest (a bounded top-k)."""
    top = requests.orderBy(*newest_first()).limit(int(n))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))
    return ranked.select(
        F.col("rank").cast("int"),
        "log_partition",
        "log_offset",
        "received_at",
        "request_id",
        "trader_id",
        "instrument_id",
    )


def latest_requests_per_trader(requests: DataFrame, n: int = 5) -> DataFrame:
    """Each trader's ``n`` latest requests, rank 1 the newest.

    The ``row_number() <= n`` filter lets Spark cut every trader to ``n`` rows on
    the map side before the shuffle, so a very active trader is not sorted whole.
    """
    w = Window.partitionBy("trader_id").orderBy(*newest_first())
    ranked = requests.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= int(n))
    return ranked.select(
        "trader_id",
        F.col("rank").cast("int"),
        "log_partition",
        "log_offset",
        "received_at",
        "request_id",
        "instrument_id",
    )


def resent_requests(accepted_messages: DataFrame) -> DataFrame:
    """Request ids logged at two or more stream positions.

    ``accepted_messages`` holds accepted requests with their raw ``message``;
    a record delivered twice at one position counts once. Only digests of the
    texts are shuffled.
    """
    one_per_position = accepted_messages.filter(F.col("request_id").isNotNull()).select(
        "log_partition", "log_offset", "request_id", "received_at", F.unhex(F.md5(trim_ws("message"))).alias("_text")
    ).distinct()
    return (
        one_per_position.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("_text").alias("distinct_messages"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "request_id",
            F.col("copies").cast("long"),
            F.col("distinct_messages").cast("long"),
            "first_received_at",
            "last_received_at",
        )
    )


def reject_summary(validated: DataFrame) -> DataFrame:
    """Rejected messages per arrival day and reason, with their share of the day's rows."""
    per_reason = validated.groupBy(utc_date("received_at").alias("day"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    day_total = F.sum("rows").over(Window.partitionBy("day"))
    return (
        per_reason.withColumn("_total", day_total)
        .filter(F.col("reject_reason").isNotNull())
        .select(
            "day",
            "reject_reason",
            F.col("rows").cast("long"),
            (F.col("rows").cast("double") / F.col("_total").cast("double")).alias("share"),
        )
    )
