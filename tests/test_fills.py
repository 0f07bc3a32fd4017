"""Fills per request, instrument and day against plain counting of the fill pairs."""

from collections import Counter, defaultdict

import pytest

from quotelens.operators import fills as FL
from quotelens.sources.requests import request_log
from quotelens.sources.trades import trade_history
from tests.builders import messages_df, report, reports_df, request_message

A, B, X, Y = 7001, 7002, "XS0000000101", "XS0000000102"


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up requests of 17 July 2019 (one sent twice, one without an instrument) and their fills."""
    asked = [(1, A, X, 10, 5.0, 1), (1, A, X, 10, 5.0, 1), (2, A, "", 10, 5.0, 2), (3, B, Y, 4, 5.0, 1), ("none", B, Y, 4, 5.0, 1)]
    trades = [
        report(A, 1, X, 4, 5.0, "2019-07-17", 1),
        report(A, 1, X, 6, None, "2019-07-19", 1),
        report(B, 2, X, 3, 6.0, "2019-07-18", 2, entity=99),
        report(B, 3, Y, 5, None, "2019-07-10", 2),
        report(B, 77, Y, 5, 1.0, "2019-07-17", 2),
    ]
    requests = request_log(messages_df(spark, [request_message(*a) for a in asked])).cache()
    return trade_history(reports_df(spark, trades)).cache(), requests


def test_requests_are_reconciled_with_their_fills(tables):
    rows = {r.log_offset: r for r in FL.reconcile_requests(*tables).collect()}
    assert [rows[n].fills for n in range(5)] == [2, 2, 1, 1, 0]
    assert [rows[n].filled_qty for n in range(5)] == [10, 10, 3, 5, 0]
    assert [rows[n].status for n in range(5)] == ["filled", "filled", "partial", "overfilled", "unfilled"]
    assert [rows[n].avg_fill_price for n in range(5)] == [5.0, 5.0, 6.0, None, None]
    breaks = [(r.trader_breaks, r.entity_breaks, r.instrument_breaks, r.side_breaks) for _, r in sorted(rows.items())]
    assert breaks == [(0, 0, 0, 0), (0, 0, 0, 0), (1, 1, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0)]
    assert sum(r.fills for r in rows.values()) == FL.match_fills(*tables).count()


def test_strike_rates_by_instrument_and_entity_count_every_pair(tables):
    trades, requests = tables
    expected = defaultdict(Counter)
    booked = {t.trade_report_id: t for t in trades.collect()}
    pairs = [("matches", booked[p.trade_report_id], "security_id") for p in FL.match_fills(trades, requests).collect()]
    for kind, row, instrument in pairs + [("requests", r, "instrument_id") for r in requests.collect()]:
        expected["trader_instrument", None, row.trader_id, row[instrument]][kind] += 1
        expected["entity", row.entity_id, None, None][kind] += 1
    found = FL.strike_rate_by_instrument(trades, requests).collect()
    assert len(found) == len(expected)
    for r in found:
        counts = expected[r.level, r.entity_id, r.trader_id, r.instrument_id]
        assert (r.matches, r.requests) == (counts["matches"], counts["requests"])
        assert r.strike_rate == (100 * r.matches / r.requests if r.requests else None)
