"""Randomised checks: enrichment equals a brute-force Python computation on small
made-up histories, laws between windows hold, and partitioning changes nothing."""

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelens.operators import enrich as E
from quotelens.operators import metrics as M
from quotelens.sources import requests as RQ
from quotelens.sources.trades import trade_history
from tests.builders import messages_df, report, reports_df, request_message
from tests.frames import assert_same_rows

ENTITIES = [11, 12]
INSTRUMENTS = ["XS0000000001", "XS0000000002"]
TRADERS = [21, 22, 23]
BASE = dt.date(2024, 1, 1)
AS_OF = dt.date(2024, 3, 31)

trade_rows = st.lists(
    st.tuples(
        st.sampled_from(TRADERS),
        st.sampled_from(ENTITIES),
        st.sampled_from(INSTRUMENTS),
        st.integers(0, 9).map(lambda q: q * 10),
        st.one_of(st.none(), st.integers(-5, 50).map(float)),
        st.integers(-400, 10),
        st.sampled_from([1, 2, 3, None]),
        st.integers(1, 6),
    ),
    min_size=0,
    max_size=25,
)


def months_back(d, n):
    y, m = divmod(d.year * 12 + d.month - 1 - n, 12)
    return dt.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))


def brute_force(trades, requests):
    """Plain Python statement of the fifteen metrics for each request."""
    week, month, year = AS_OF - dt.timedelta(days=7), months_back(AS_OF, 1), months_back(AS_OF, 12)
    jan1 = dt.date(AS_OF.year, 1, 1)
    out = []
    for rid, trader, entity, instrument in requests:
        pair = [t for t in trades if t["entity_id"] == entity and t["security_id"] == instrument]
        ins = [t for t in trades if t["security_id"] == instrument]
        ent = [t for t in trades if t["entity_id"] == entity]

        def s(ts, lo, closed, f=lambda t: t["last_qty"]):
            return sum(f(t) for t in ts if (t["trade_date"] >= lo if closed else t["trade_date"] > lo) and t["trade_date"] <= AS_OF)

        def ratio(lo):
            ts = [t for t in pair if lo < t["trade_date"] <= AS_OF]
            buys = [t["last_qty"] for t in ts if t["side"] == 1]
            sells = [t["last_qty"] for t in ts if t["side"] == 2]
            if not buys and not sells:
                return "-1"
            if not buys:
                return "0"
            if not sells:
                return "Infinity"
            b, sv = float(sum(buys)), float(sum(sells))
            if sv == 0:
                return "NaN" if b == 0 else "Infinity"
            return repr(b / sv)

        prices = [t["last_px"] for t in ins if week < t["trade_date"] <= AS_OF and t["last_px"] is not None]
        fills = sum(
            sum(1 for r in requests if r[0] == t["order_id"]) for t in trades if t["trader_id"] == trader
        )
        asked = sum(1 for r in requests if r[1] == trader)
        out.append(
            dict(
                pair_trades_today=sum(1 for t in pair if t["trade_date"] == AS_OF),
                pair_trades_week=s(pair, week, False, lambda t: 1),
                pair_trades_year=s(pair, year, False, lambda t: 1),
                pair_volume_ytd=s(pair, jan1, True),
                instrument_avg_price_week=(sum(prices) / len(prices)) if prices else 0.0,
                instrument_volume_month=s(ins, month, True),
                entity_volume_week=s(ent, week, True),
                entity_volume_month=s(ent, month, True),
                entity_volume_year=s(ent, year, True),
                pair_volume_week=s(pair, week, False),
                pair_volume_month=s(pair, month, False),
                pair_volume_year=s(pair, year, False),
                buy_sell_ratio_week=ratio(week),
                buy_sell_ratio_month=ratio(month),
                strike_rate=100.0 * fills / asked,
            )
        )
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=trade_rows)
def test_enrichment_equals_brute_force(spark, rows):
    trades = [
        report(trader, order, instrument, qty, px, AS_OF + dt.timedelta(days=day), side, entity=entity)
        for trader, entity, instrument, qty, px, day, side, order in rows
    ]
    requests = [(o, TRADERS[o % 3], ENTITIES[o % 2], INSTRUMENTS[(o // 2) % 2]) for o in range(1, 7)]
    texts = [request_message(o, t, i, 1, 1.0, 1, entity=e) for o, t, e, i in requests]
    req = RQ.request_log(messages_df(spark, texts))
    history = trade_history(reports_df(spark, trades)) if trades else trade_history(reports_df(spark, [report(1, 1, "X", 1, 1.0, "2001-01-01", 1)])).limit(0)
    got = E.enrich_requests(req, history, AS_OF).orderBy("log_offset").collect()
    expected = brute_force(trades, [(o, t, e, i) for o, t, e, i in requests])
    for g, e in zip(got, expected):
        for k, v in e.items():
            gv = getattr(g, k)
            if isinstance(v, float):
                assert abs(gv - v) <= 1e-9 * max(1.0, abs(v)), (k, gv, v)
            else:
                assert gv == v, (k, gv, v)
        assert g.pair_trades_today <= g.pair_trades_week <= g.pair_trades_year


def test_metrics_do_not_depend_on_partitioning(spark, data_root):
    from quotelens.sources import tables as TB

    reports = TB.read_trade_reports(spark, f"{data_root}/sf0.001")
    a = M.buy_sell_ratio(trade_history(reports), AS_OF.replace(year=2026, month=6, day=30)).toPandas()
    b = M.buy_sell_ratio(trade_history(reports.repartition(7, "trader_id")), dt.date(2026, 6, 30)).toPandas()
    assert_same_rows(b, a)
    p1 = E.metrics_snapshot(trade_history(reports), dt.date(2026, 6, 30)).toPandas()
    p2 = E.metrics_snapshot(trade_history(reports.repartition(3)), dt.date(2026, 6, 30)).toPandas()
    assert_same_rows(p2, p1, rel=1e-12, abs_tol=1e-9)
