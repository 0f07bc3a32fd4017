"""Seeded synthetic trade history, its wire format and the matching request log.

For every pair of a counterparty row and an instrument row the generator makes
one to fourteen trades. Every random draw is a hash of (seed, trade index,
field name), so the same inputs and seed give the same rows however Spark
partitions the work. Ids are an invertible scramble of a unique trade index,
so order ids never repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens import schemas
from quotelens.functions.text import utc_date

MAX_TRADES_PER_PAIR = 14
SECONDS_PER_YEAR = 365 * 86_400
_MASK63 = (1 << 63) - 1
_INDEX_BUCKETS = 64


def dense_row_index(df: DataFrame, order_cols: list[str], buckets: int = _INDEX_BUCKETS) -> DataFrame:
    """Add ``row_idx``: a unique index 0..n-1 that depends only on the rows' content.

    Rows are hashed into buckets; a bucket's rows are numbered in order of their
    content and bucket offsets come from the running total of bucket sizes (a
    window over ``buckets`` rows), so no task ever holds the whole table.
    Identical rows get different indexes, but which one gets which is immaterial.
    """
    hashed = df.withColumn("_b", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    numbered = hashed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_b").orderBy(*order_cols)) - 1
    )
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off")
    )
    return (
        numbered.join(F.broadcast(offsets), "_b")
        .withColumn("row_idx", (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_b", "_rn", "_off")
    )


def scramble(x: Column, key: int) -> Column:
    """An invertible map of [0, 2**63) onto itself (xor with a key, then xorshifts)."""
    y = x.bitwiseXOR(F.lit(key & _MASK63))
    y = y.bitwiseXOR(F.shiftleft(y, 17)).bitwiseAND(F.lit(_MASK63))
    y = y.bitwiseXOR(F.shiftright(y, 29))
    y = y.bitwiseXOR(F.shiftleft(y, 11)).bitwiseAND(F.lit(_MASK63))
    return y.bitwiseXOR(F.shiftright(y, 31))


def _draw(seed: int, idx: Column, field: str, modulo: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(int(seed)), idx, F.lit(field)), F.lit(modulo))


def _fix_time(epoch_seconds: Column) -> Column:
    """UTC ``yyyyMMdd-HH:mm:ss`` of epoch seconds, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(epoch_seconds / 86_400).cast("int"))
    sod = F.pmod(epoch_seconds, F.lit(86_400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyyMMdd"),
        F.lit("-"),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def generate_trades(counterparties: DataFrame, instruments: DataFrame, as_of_time, seed: int) -> DataFrame:
    """Synthetic trade reports for every (counterparty row, instrument row) pair.

    ``counterparties`` has (trader_id, legal_entity_id), ``instruments`` (isin,
    price). Every pair is wanted, so this is a product of the two tables; the
    instrument side is the smaller one and is broadcast only when its measured
    size allows.
    """
    if isinstance(as_of_time, str):
        as_of_time = dt.datetime.fromisoformat(as_of_time)
    if as_of_time.tzinfo is None:
        as_of_time = as_of_time.replace(tzinfo=dt.timezone.utc)
    end = int(as_of_time.timestamp())

    cps = dense_row_index(counterparties.select("trader_id", "legal_entity_id"), ["trader_id", "legal_entity_id"])
    ins = dense_row_index(instruments.select("isin", "price"), ["isin", "price"])
    n_ins = ins.count()
    pairs = cps.withColumnRenamed("row_idx", "cp_idx").crossJoin(ins.withColumnRenamed("row_idx", "ins_idx"))
    pair_idx = F.col("cp_idx") * F.lit(n_ins) + F.col("ins_idx")
    per_pair = pairs.withColumn("pair_idx", pair_idx).withColumn(
        "n", F.lit(1) + _draw(seed, F.col("pair_idx"), "count", MAX_TRADES_PER_PAIR)
    )
    trades = per_pair.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).withColumn(
        "trade_idx", F.col("pair_idx") * F.lit(16) + F.col("k")
    )
    idx = F.col("trade_idx")
    offset_micro = _draw(seed, idx, "price", 1_000_001) - F.lit(500_000)
    raw_price = F.col("price").cast("decimal(24,6)") + (offset_micro.cast("decimal(24,6)") / F.lit(1_000_000))
    cut_price = F.when(raw_price >= 0, F.floor(raw_price, 3)).otherwise(F.ceil(raw_price, 3)).cast("double")
    executed = F.lit(end) - (F.lit(1) + _draw(seed, idx, "time", SECONDS_PER_YEAR - 1))
    out = trades.select(
        scramble(idx, seed * 2 + 1).alias("trade_report_id"),
        F.col("trader_id").cast("long"),
        F.col("legal_entity_id").cast("long").alias("entity_id"),
        F.lit(35).cast("int").alias("msg_type"),
        F.lit("N").alias("previously_reported"),
        F.col("isin").alias("security_id"),
        F.lit(4).cast("int").alias("security_id_source"),
        (F.lit(50_000) * (F.lit(1) + _draw(seed, idx, "qty", 10))).cast("long").alias("last_qty"),
        cut_price.alias("last_px"),
        utc_date(F.timestamp_seconds(executed)).alias("trade_date"),
        _fix_time(executed).alias("transact_time"),
        F.lit(1).cast("int").alias("no_sides"),
        (F.lit(1) + _draw(seed, idx, "side", 2)).cast("int").alias("side"),
        scramble(idx, seed * 2).alias("order_id"),
        F.lit("EUR").alias("currency"),
    )
    return out


def requests_from_trades(trades: DataFrame) -> DataFrame:
    """The request behind each trade: the order id as request id, same trader, entity,
    instrument, quantity, price and side. Several fills give several requests."""
    return trades.select(
        "trade_report_id",
        F.col("order_id").cast("string").alias("request_id"),
        F.col("trader_id").cast("long"),
        F.col("entity_id").cast("long"),
        F.col("security_id").alias("instrument_id"),
        F.col("last_qty").cast("long").alias("qty"),
        F.col("last_px").cast("double").alias("price"),
        F.col("side").cast("long").alias("side"),
    )


REQUEST_WIRE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("traderId", T.LongType()),
        T.StructField("entityId", T.LongType()),
        T.StructField("instrumentId", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("side", T.LongType()),
    ]
)


def write_request_json(requests: DataFrame, path: str) -> None:
    """Requests as JSON lines under their wire names (id, traderId, entityId, ...)."""
    requests.select(
        F.col("request_id").alias("id"),
        F.col("trader_id").alias("traderId"),
        F.col("entity_id").alias("entityId"),
        F.col("instrument_id").alias("instrumentId"),
        "qty",
        "price",
        "side",
    ).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


TRADE_REPORT_WIRE_SCHEMA = T.StructType(
    [
        T.StructField(wire, T.StringType() if ours == "trade_date" else schemas.TRADE_REPORTS[ours].dataType)
        for wire, ours in schemas.TRADE_REPORT_WIRE
    ]
)


def write_trade_reports(reports: DataFrame, path: str) -> None:
    """Trade reports as JSON lines under their wire names, ordered by
    (TransactTime, OrderID) across files: rows are range-partitioned into as many
    files as the session's shuffle partitions and sorted within each, and file
    names follow partition order."""
    wire = reports.select(
        *[
            (F.date_format(F.col(ours), "yyyy-MM-dd") if ours == "trade_date" else F.col(ours)).alias(wire_name)
            for wire_name, ours in schemas.TRADE_REPORT_WIRE
        ]
    )
    files = max(2, int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = wire.repartitionByRange(files, "TransactTime", "OrderID").sortWithinPartitions("TransactTime", "OrderID")
    ordered.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_trade_report_json(spark, path: str) -> DataFrame:
    """Trade reports written by ``write_trade_reports``, with the wire schema."""
    return spark.read.schema(TRADE_REPORT_WIRE_SCHEMA).json(path)
