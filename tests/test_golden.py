"""The eighteen golden cases of the original unit tests, plus the edge cases that pin
down the window, ratio, strike-rate and parsing rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelens.operators import enrich as E
from quotelens.operators import fills as FL
from quotelens.operators import metrics as M
from quotelens.sources import requests as RQ
from quotelens.sources.trades import read_trades_json, trade_history
from tests.builders import (
    E1, E2, I1, I2, I3, I4, O, SET_A, SET_B, SET_R, T1, T2, T5,
    messages_df, report, reports_df, request_message, set_df,
)

D = dt.date(2019, 7, 17)


def one(df, **key):
    rows = df.filter(F.lit(True) if not key else F.expr(" AND ".join(f"{k} = '{v}'" for k, v in key.items()))).collect()
    assert len(rows) == 1, rows
    return rows[0]


def requests_for(spark, rows, start=dt.datetime(2019, 7, 17, 9, 0)):
    texts = [request_message(*r) for r in rows]
    return RQ.request_log(messages_df(spark, texts, start))


@pytest.fixture(scope="module")
def set_a(spark):
    return trade_history(set_df(spark, SET_A))


@pytest.fixture(scope="module")
def set_b(spark):
    return trade_history(set_df(spark, SET_B))


def test_case_01_parse_message_fields_and_side_flags(spark):
    # A request made up for this test, with an id that isn't a number.
    text = f"{{'id': 'desk-7/q42', 'traderId': {T2}, 'entityId': {E2}, 'instrumentId': '{I3}', 'qty': 73000, 'price': 101.25, 'side': '1'}}"
    parsed = RQ.parse_requests(messages_df(spark, [text])).collect()[0]
    assert parsed.request_id == "desk-7/q42"
    assert (parsed.trader_id, parsed.entity_id, parsed.instrument_id) == (T2, E2, I3)
    assert (parsed.qty, parsed.price, parsed.side) == (73000, 101.25, 1)
    from quotelens.operators.requests import side_flags

    flags = side_flags(RQ.request_log(messages_df(spark, [text]))).collect()[0]
    assert flags.is_buy is True and flags.is_sell is False


def test_case_02_load_trades_from_json_lines(spark, scratch):
    lines = [
        "{'TraderId': %d, 'EntityId': %d, 'MsgType': 35, 'TradeReportId': %d, 'PreviouslyReported': 'N', "
        "'SecurityID': '%s', 'SecurityIdSource': 4, 'LastQty': %d, 'LastPx': %s, 'TradeDate': '%s', "
        "'TransactTime': '20180609-07:56:12', 'NoSides': 1, 'Side': %d, 'OrderID': %d, 'Currency': 'EUR'}"
        % (t, E1, 100 + i, ins, q, p, d, s, o)
        for i, ((t, o, _, q, p, d, s), ins) in enumerate(zip(SET_A, [I1, I2, I3, I1, I4]))
    ]
    path = f"{scratch}/trades.json"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    trades = read_trades_json(spark, path)
    assert trades.count() == 5
    first = trades.filter(F.col("order_id") == O[1]).collect()[0]
    assert first.trader_id == T1 and first.entity_id == E1 and first.instrument_id == I1
    assert (first.qty, first.price, first.trade_date, first.currency, first.side) == (
        500000, 139.648, dt.date(2018, 6, 9), "EUR", 1,
    )
    assert [f.name for f in trades.schema.fields] == [
        "trader_id", "entity_id", "instrument_id", "order_id", "qty", "price", "trade_date", "currency", "side",
    ]


@pytest.mark.parametrize("since,expected", [("2018-01-01", 1350000), ("2019-01-01", 0)])
def test_cases_03_04_pair_volume_since(set_a, since, expected):
    row = one(M.pair_volume_ytd(set_a, D, since=since))
    assert row.pair_volume_ytd == expected


@pytest.mark.parametrize("since,expected", [("2018-06-10", 125.977), ("2019-06-17", 0.0)])
def test_cases_05_06_average_price_since(set_a, since, expected):
    row = one(M.instrument_avg_price(set_a, D, since=since))
    assert row.instrument_avg_price_week == pytest.approx(expected, abs=1e-9)


def test_case_07_instrument_volume_since(set_b):
    assert one(M.instrument_volume(set_b, D, since="2019-06-17")).instrument_volume_month == 750000


def test_case_08_unknown_instrument_gives_zero(spark, set_b):
    out = E.enrich_requests(requests_for(spark, [(O[2], T2, I2, 50000, 114.905, 2)]), set_b, D).collect()[0]
    assert out.instrument_volume_month == 0 and out.instrument_avg_price_week == 0.0


def test_cases_09_to_11_entity_volume(set_b):
    row = one(M.entity_volume(set_b, D))
    assert (row.entity_volume_week, row.entity_volume_month, row.entity_volume_year) == (400000, 750000, 850000)


def test_case_12_entity_ids_compare_exactly(spark, set_b):
    # E2 differs from E1 only in its last digit; as doubles they would be equal.
    out = E.enrich_requests(requests_for(spark, [(O[1], T1, I1, 1, 1.0, 1, E2)]), set_b, D).collect()[0]
    assert out.entity_volume_year == 0


@pytest.mark.parametrize("as_of,expected", [(dt.date(2018, 6, 14), 1350000), (dt.date(2019, 8, 15), 0)])
def test_cases_13_14_pair_volume(set_a, as_of, expected):
    row = one(M.pair_volume(set_a, as_of))
    assert (row.pair_volume_week, row.pair_volume_month, row.pair_volume_year) == (expected,) * 3


@pytest.mark.parametrize(
    "which,as_of,expected",
    [("a", dt.date(2018, 6, 14), "1.7"), ("b", dt.date(2019, 7, 13), "Infinity"), ("a", dt.date(2019, 8, 15), "-1")],
)
def test_cases_15_to_17_buy_sell_ratio(set_a, set_b, which, as_of, expected):
    row = one(M.buy_sell_ratio(set_a if which == "a" else set_b, as_of))
    assert (row.buy_sell_ratio_week, row.buy_sell_ratio_month) == (expected, expected)


def test_case_18_strike_rate(spark, set_a):
    rates = FL.strike_rate(set_a, requests_for(spark, SET_R))
    assert one(rates, trader_id=T1).strike_rate == 50.0


# Edge cases


def _trades(spark, rows):
    return trade_history(reports_df(spark, rows))


def test_window_starts_open_and_closed(spark):
    as_of = dt.date(2019, 3, 31)  # month start clamps to 28 February
    rows = [report(T1, 1, I1, 1, 1.0, d, 1) for d in ("2019-02-27", "2019-02-28", "2019-03-01", "2019-03-24", "2019-03-25")]
    t = _trades(spark, rows)
    pv = one(M.pair_volume(t, as_of))
    ev = one(M.entity_volume(t, as_of))
    # exclusive: after 28 Feb; inclusive: from 28 Feb
    assert pv.pair_volume_month == 3 and ev.entity_volume_month == 4
    # week: exclusive after 24 March, inclusive from 24 March
    assert pv.pair_volume_week == 1 and ev.entity_volume_week == 2


def test_today_and_window_end_with_and_without_compat(spark):
    rows = [report(T1, 1, I1, 10, 1.0, "2019-07-17", 1), report(T1, 2, I1, 20, 1.0, "2019-07-18", 1)]
    t = _trades(spark, rows)
    req = requests_for(spark, [(5, T1, I1, 1, 1.0, 1)])
    plain = E.enrich_requests(req, t, D).collect()[0]
    compat = E.enrich_requests(req, t, D, compat=True).collect()[0]
    assert plain.pair_trades_today == 1 and plain.pair_volume_week == 10
    assert compat.pair_trades_today == 1 and compat.pair_volume_week == 30


@pytest.mark.parametrize(
    "as_of,first_in_year",
    [(dt.date(2024, 2, 29), dt.date(2023, 3, 1)), (dt.date(2020, 1, 1), dt.date(2019, 1, 2))],
)
def test_calendar_year_start(spark, as_of, first_in_year):
    days = [first_in_year - dt.timedelta(days=1), first_in_year]
    t = _trades(spark, [report(T1, i, I1, 1, 1.0, d, 1) for i, d in enumerate(days)])
    assert one(M.pair_trade_counts(t, as_of)).pair_trades_year == 1


def test_ratio_markers(spark):
    as_of = dt.date(2019, 7, 17)
    rows = [
        report(T1, 1, I1, 100, 1.0, "2019-07-16", 2),  # sells only
        report(T1, 2, I2, 0, 1.0, "2019-07-16", 1), report(T1, 3, I2, 50, 1.0, "2019-07-16", 2),  # 0 / x
        report(T1, 4, I3, 0, 1.0, "2019-07-16", 1), report(T1, 5, I3, 0, 1.0, "2019-07-16", 2),  # 0 / 0
        report(T1, 6, I4, 7, 1.0, "2019-07-16", 3), report(T1, 7, I4, 9, 1.0, "2019-07-16", None),  # no usable side
    ]
    r = {row.instrument_id: row.buy_sell_ratio_week for row in M.buy_sell_ratio(_trades(spark, rows), as_of).collect()}
    assert r == {I1: "0", I2: "0.0", I3: "NaN", I4: "-1"}


def test_strike_rate_counting_rules(spark):
    trades = _trades(
        spark,
        [
            report(T1, O[1], I1, 1, 1.0, "2019-07-01", 1),
            report(T1, O[1], I1, 1, 1.0, "2019-07-01", 1),  # second fill of the same request
            report(T2, O[2], I1, 1, 1.0, "2019-07-01", 1),  # fill by another trader than the requester
            report(T5, 12345, I1, 1, 1.0, "2019-07-01", 1),  # trader without requests
        ],
    )
    req = requests_for(spark, [(O[1], T1, I1, 1, 1.0, 1), (O[2], T1, I1, 1, 1.0, 1), ("not-a-number", T1, I1, 1, 1.0, 1)])
    rates = {r.trader_id: r for r in FL.strike_rate(trades, req).collect()}
    assert rates[T1].matches == 2 and rates[T1].requests == 3
    assert rates[T1].strike_rate == pytest.approx(200 / 3)
    assert rates[T2].matches == 1 and rates[T2].requests == 0 and rates[T2].strike_rate is None
    assert T5 not in rates


def test_average_price_with_negative_and_null_prices(spark):
    rows = [report(T1, 1, I1, 1, -10.0, "2019-07-16", 1), report(T1, 2, I1, 1, 30.0, "2019-07-16", 1), report(T1, 3, I1, 1, None, "2019-07-16", 1)]
    assert one(M.instrument_avg_price(_trades(spark, rows), D)).instrument_avg_price_week == 10.0


def test_no_trades_at_all(spark):
    empty = _trades(spark, [report(T1, 1, I1, 1, 1.0, "2001-01-01", 1)]).filter(F.lit(False))
    out = E.enrich_requests(requests_for(spark, [(1, T1, I1, 1, 1.0, 1)]), empty, D).collect()[0]
    assert out.pair_volume_year == 0 and out.buy_sell_ratio_month == "-1" and out.strike_rate == 0.0


def test_bad_messages_are_rejected_with_reason(spark):
    texts = [
        "",
        "   \t",
        "{'id': 1, 'traderId': 5",
        "{'id': 2, 'traderId': 5, 'entityId': 6, 'qty': 10}",
        "{id: '3', traderId: '5', entityId: '6', qty: '10', price: '1.5', side: '2'}",
        '{"id":"4","traderId":5,"entityId":6,"qty":"50,000","price":1.0}',
        "{'id': 5, 'traderId': 5, 'entityId': 6, 'qty': 10, 'price': 1.0, 'instrumentId': ' xs0000000001 '}",
        "{'traderId': 5, 'entityId': 6, 'qty': 10, 'price': 1.0, 'side': 'B'}",
        "{'id': 7, 'traderId': 5, 'traderId': 9, 'entityId': 6, 'qty': 10, 'price': 1.0}",
    ]
    v = RQ.validate_requests(messages_df(spark, texts)).orderBy("log_offset").collect()
    assert [r.reject_reason for r in v] == [
        "blank", "blank", "malformed", "missing_price", None, "missing_qty", None, None, None,
    ]
    assert (v[4].qty, v[4].price, v[4].side) == (10, 1.5, 2)
    assert v[6].instrument_id == "XS0000000001" and v[6].side is None
    assert v[7].request_id is None and v[7].side is None
    assert v[8].trader_id == 9


def test_isin_with_a_quote_matches_nothing(spark):
    t = _trades(spark, [report(T1, 1, I1, 5, 1.0, "2019-07-16", 1)])
    text = "{'id': 1, 'traderId': %d, 'entityId': %d, 'instrumentId': \"XS0000000001' OR '1'='1\", 'qty': 1, 'price': 1.0}" % (T1, E1)
    out = E.enrich_requests(RQ.request_log(messages_df(spark, [text])), t, D).collect()[0]
    assert out.pair_volume_week == 0 and out.instrument_avg_price_week == 0.0


@pytest.mark.parametrize("tail", ["{'id': 'x'}", " junk}", ", {}", ", 'all': {}"])
def test_text_beyond_one_object_is_malformed(spark, tail):
    # Corrupted on purpose for this test.
    whole = request_message(*SET_R[0])
    checked = RQ.validate_requests(messages_df(spark, [whole, whole + tail])).orderBy("log_offset").collect()
    assert [r.reject_reason for r in checked] == [None, "malformed"]
    assert checked[1].trader_id is None


def test_values_that_end_in_a_line_break_are_refused(spark):
    from quotelens.functions.isin import isin_status
    from quotelens.functions.text import decimal_number, exact_long

    row = spark.createDataFrame([("5\n", "12.5\n", "US0378331005\n")], "a string, b string, c string").select(
        exact_long("a").alias("a"), decimal_number("b").alias("b"), isin_status(F.col("c")).alias("c")
    ).first()
    assert (row.a, row.b, row.c) == (None, None, "bad_format")
