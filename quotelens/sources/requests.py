"""Request messages: lenient parsing, validation, and the typed request log.

Messages arrive as JSON-like text in mixed styles: single- or double-quoted
strings, bare keys, numbers quoted or bare, extra keys, shuffled key order. The
parser reads every field as text with Spark's JSON reader (bare numbers keep
their digits) and then converts each value by its text, so a quoted ``'12'`` and
a bare ``12`` give the same request while ``'5e5'`` or ``'50,000'`` give null.

A record delivered twice (same partition and offset) is one request; the same
text sent again at a new offset is another request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens import schemas
from quotelens.functions.text import decimal_number, exact_long, trim_ws, utc_date
from quotelens.sources.report import LoadReport, report_load

_CORRUPT = "_corrupt_record"
_FIELDS = T.StructType([T.StructField(name, T.StringType()) for name in schemas.REQUEST_WIRE_FIELDS])
# Each text is parsed as the only element of a list that something else follows. Text with
# anything before, between or after complete objects then breaks the list or adds to it.
_JSON_SCHEMA = T.StructType(
    [T.StructField("all", T.ArrayType(_FIELDS)), T.StructField("end", T.StringType()), T.StructField(_CORRUPT, T.StringType())]
)
_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}

PARSED_COLUMNS = (
    "request_id",
    "trader_id",
    "entity_id",
    "instrument_id",
    "qty",
    "price",
    "side",
)

REJECT_REASONS = (
    "blank",
    "malformed",
    "missing_trader",
    "missing_entity",
    "missing_qty",
    "missing_price",
)


def parsed_fields(text: Column, raw: Column) -> Column:
    """A struct of the typed request fields from the trimmed text and its JSON struct.

    Fields: request_id, trader_id, entity_id, instrument_id, qty, price, side,
    is_blank, is_object. When the trimmed text is not one complete JSON object
    every typed field is null.
    """
    is_blank = F.coalesce(text == F.lit(""), F.lit(True))
    is_object = (
        ~is_blank
        & text.startswith("{")
        & text.endswith("}")
        & F.coalesce((F.size(raw["all"]) == 1) & (raw["end"] == "1") & raw[_CORRUPT].isNull(), F.lit(False))
    )
    raw = raw["all"][0]

    def field(value: Column) -> Column:
        return F.when(is_object, value)

    instrument = F.upper(trim_ws(raw["instrumentId"]))
    return F.struct(
        field(raw["id"]).alias("request_id"),
        field(exact_long(raw["traderId"])).alias("trader_id"),
        field(exact_long(raw["entityId"])).alias("entity_id"),
        field(F.when(instrument != F.lit(""), instrument)).alias("instrument_id"),
        field(exact_long(raw["qty"])).alias("qty"),
        field(decimal_number(raw["price"])).alias("price"),
        field(exact_long(raw["side"])).alias("side"),
        is_blank.alias("is_blank"),
        is_object.alias("is_object"),
    )


def spread_for_parsing(messages: DataFrame) -> DataFrame:
    """Spread a batch input that arrives in fewer splits than there are cores.

    Parsing is CPU-bound; a log delivered as one or two large files would
    otherwise be parsed by one or two tasks. Inputs that already have enough
    splits (any archive-sized log) are left as they are, and streaming inputs
    are never reshuffled.
    """
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() >= cores:
        return messages
    return messages.repartition(cores)


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with ``_p``, the parsed struct.

    The trimmed text and the JSON struct are each produced by a one-row
    ``explode``: later expressions then read them as columns, and the optimizer
    cannot copy the JSON parse into every filter and field that uses it, so each
    message is trimmed and parsed exactly once.
    """
    staged = spread_for_parsing(messages).select(
        "*", F.explode(F.array(trim_ws(F.col("message")))).alias("_text")
    )
    staged = staged.select(
        "*", F.explode(F.array(F.from_json(F.concat(F.lit('{"all":['), F.col("_text"), F.lit('],"end":"1"}')), _JSON_SCHEMA, _JSON_OPTIONS))).alias("_raw")
    )
    return staged.withColumn("_p", parsed_fields(F.col("_text"), F.col("_raw"))).drop("_text", "_raw")


def parse_requests(messages: DataFrame) -> DataFrame:
    """Typed requests, one row per message row (repeats kept); unreadable values are null."""
    return _parsed(messages).select(
        "log_partition",
        "log_offset",
        "received_at",
        *[F.col("_p." + c).alias(c) for c in PARSED_COLUMNS],
        utc_date("received_at").alias("request_date"),
    )


def reject_reason(p: Column) -> Column:
    """The first failing check of a parsed message, or null when it is usable."""
    return (
        F.when(p["is_blank"], F.lit("blank"))
        .when(~p["is_object"], F.lit("malformed"))
        .when(p["trader_id"].isNull(), F.lit("missing_trader"))
        .when(p["entity_id"].isNull(), F.lit("missing_entity"))
        .when(p["qty"].isNull(), F.lit("missing_qty"))
        .when(p["price"].isNull(), F.lit("missing_price"))
    )


def validate_requests(messages: DataFrame) -> DataFrame:
    """Every message row with its parsed fields and ``reject_reason`` (null when accepted)."""
    return _parsed(messages).select(
        "log_partition",
        "log_offset",
        "received_at",
        "message",
        *[F.col("_p." + c).alias(c) for c in PARSED_COLUMNS],
        utc_date("received_at").alias("request_date"),
        reject_reason(F.col("_p")).alias("reject_reason"),
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNotNull())


def request_log(messages: DataFrame) -> DataFrame:
    """Accepted requests, one per (log_partition, log_offset), typed and without raw text.

    Parsing happens before de-duplication so only the small typed columns are
    shuffled; copies at one position are identical and parse identically, so a
    plain ``distinct`` (a hash aggregate with map-side combine) removes them.
    """
    p = F.col("_p")
    typed = (
        _parsed(messages)
        .filter(reject_reason(p).isNull())
        .select(
            "log_partition",
            "log_offset",
            "received_at",
            *[F.col("_p." + c).alias(c) for c in PARSED_COLUMNS],
            utc_date("received_at").alias("request_date"),
        )
    )
    return typed.distinct().select(*[f.name for f in schemas.REQUESTS.fields])


def load_request_log(messages: DataFrame) -> tuple[DataFrame, LoadReport]:
    """The typed request log with its load report (fixed schema; row count once it is read)."""
    return report_load(request_log(messages), "request_log")


def read_request_lines(spark, path: str) -> DataFrame:
    """A request log kept as JSON-lines text files, as a raw message table.

    Each line becomes one message. The file's position in the sorted file list
    is its ``log_partition`` and the line's position within the file its
    ``log_offset``; a text file carries no arrival time, so ``received_at`` is
    the file's modification time. Parse the result with ``request_log``.

    Lines are numbered without sorting a whole file in one task: Spark's row id
    encodes (split, position in split), so a line's offset is the number of the
    file's lines in earlier splits plus its rank inside its own split.
    """
    row_id = F.monotonically_increasing_id()
    lines = spark.read.format("text").load(path).select(
        F.col("value").alias("message"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.shiftright(row_id, 33).alias("_split"),
        row_id.bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"),
    )
    per_split = lines.groupBy("_file", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = per_split.select(
        "_file", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    files = lines.select("_file").distinct()
    files = files.withColumn("log_partition", (F.dense_rank().over(Window.orderBy("_file")) - 1).cast("int"))
    numbered = lines.join(splits, ["_file", "_split"]).join(files, "_file")
    offset = F.col("_before") + F.col("_pos") - F.col("_first")
    return numbered.select("log_partition", offset.cast("long").alias("log_offset"), "received_at", "message")
