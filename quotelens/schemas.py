"""Fixed schemas of the raw tables and of the typed frames built from them.

Every reader applies one of these schemas; nothing is inferred from data, so a
malformed file can never silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, DB, TS, B = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.DateType(),
    T.DoubleType(),
    T.TimestampType(),
    T.BooleanType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Trade capture reports as the archive stores them (FIX field names, snake case).
TRADE_REPORTS = struct(
    ("trade_report_id", L),
    ("trader_id", L),
    ("entity_id", L),
    ("msg_type", I),
    ("previously_reported", S),
    ("security_id", S),
    ("security_id_source", I),
    ("last_qty", L),
    ("last_px", DB),
    ("trade_date", D),
    ("transact_time", S),
    ("no_sides", I),
    ("side", I),
    ("order_id", L),
    ("currency", S),
    ("received_at", TS),
)

# Raw request messages as read from the partitioned log.
RFQ_MESSAGES = struct(
    ("log_partition", I),
    ("log_offset", L),
    ("received_at", TS),
    ("message", S),
)

COUNTERPARTIES = struct(
    ("trader_id", L),
    ("trader_name", S),
    ("legal_entity_id", L),
    ("legal_entity_name", S),
)

INSTRUMENTS = struct(
    ("isin", S),
    ("short_name", S),
    ("issuer_name", S),
    ("cfi_code", S),
    ("currency", S),
    ("coupon_rate", DB),
    ("maturity_date", D),
    ("country_code", S),
    ("venue", S),
    ("ref_price", S),
    ("lot_size", L),
)

# The nine trade columns that every metric reads.
TRADES = struct(
    ("trader_id", L),
    ("entity_id", L),
    ("instrument_id", S),
    ("order_id", L),
    ("qty", L),
    ("price", DB),
    ("trade_date", D),
    ("currency", S),
    ("side", L),
)

# A typed request, one per accepted log record.
REQUESTS = struct(
    ("log_partition", I),
    ("log_offset", L),
    ("received_at", TS),
    ("request_id", S),
    ("trader_id", L),
    ("entity_id", L),
    ("instrument_id", S),
    ("qty", L),
    ("price", DB),
    ("side", L),
    ("request_date", D),
)

# Request fields as they appear in a message, in wire order.
REQUEST_WIRE_FIELDS = ("id", "traderId", "entityId", "instrumentId", "qty", "price", "side")

# Trade report fields under their wire (FIX) names, in the order they are written.
TRADE_REPORT_WIRE = (
    ("TraderId", "trader_id"),
    ("EntityId", "entity_id"),
    ("MsgType", "msg_type"),
    ("TradeReportId", "trade_report_id"),
    ("PreviouslyReported", "previously_reported"),
    ("SecurityID", "security_id"),
    ("SecurityIdSource", "security_id_source"),
    ("LastQty", "last_qty"),
    ("LastPx", "last_px"),
    ("TradeDate", "trade_date"),
    ("TransactTime", "transact_time"),
    ("NoSides", "no_sides"),
    ("Side", "side"),
    ("OrderID", "order_id"),
    ("Currency", "currency"),
)

# The fifteen quote metrics: our column name and the name they are published under.
METRIC_PUBLISHED_NAMES = (
    ("pair_trades_today", "tradesWithEntityToday"),
    ("pair_trades_week", "tradesWithEntityPastWeek"),
    ("pair_trades_year", "tradesWithEntityPastYear"),
    ("pair_volume_ytd", "volumeTradedYearToDate"),
    ("instrument_avg_price_week", "averageInstrumentPrice"),
    ("instrument_volume_month", "volumeTradedForInstrumentPastMonth"),
    ("entity_volume_week", "volumeTradedByEntityPastWeek"),
    ("entity_volume_month", "volumeTradedByEntityPastMonth"),
    ("entity_volume_year", "volumeTradedByEntityPastYear"),
    ("pair_volume_week", "volumeTradedOfInstrumentWithEntityPastWeek"),
    ("pair_volume_month", "volumeTradedOfInstrumentWithEntityPastMonth"),
    ("pair_volume_year", "volumeTradedOfInstrumentWithEntityPastYear"),
    ("buy_sell_ratio_week", "buySellRatioPastWeek"),
    ("buy_sell_ratio_month", "buySellRatioPastMonth"),
    ("strike_rate", "strikeRate"),
)

METRIC_COLUMNS = tuple(name for name, _ in METRIC_PUBLISHED_NAMES)
DATED_METRIC_COLUMNS = METRIC_COLUMNS[:-1]

# Value of each metric when its key has no trades in the window.
METRIC_EMPTY_VALUES = {
    **{name: 0 for name in DATED_METRIC_COLUMNS},
    "instrument_avg_price_week": 0.0,
    "buy_sell_ratio_week": "-1",
    "buy_sell_ratio_month": "-1",
}

METRIC_TYPES = {
    **{name: L for name in DATED_METRIC_COLUMNS},
    "instrument_avg_price_week": DB,
    "buy_sell_ratio_week": S,
    "buy_sell_ratio_month": S,
    "strike_rate": DB,
}
