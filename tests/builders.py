"""Small input tables built inside tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools

from quotelens import schemas

E1, E2 = 9000000000000000001, 9000000000000000002
T1, T2, T3, T4, T5 = (8000000000000000000 + i for i in range(1, 6))
O = {i: 7000000000000000000 + i for i in range(1, 9)}
I1, I2, I3, I4 = (f"XS000000000{i}" for i in range(1, 5))

_ids = itertools.count(1)


def report(trader, order, instrument, qty, price, date, side, entity=E1, received=None, report_id=None, **extra):
    """One trade report row as a dict under the archive's field names."""
    d = dt.date.fromisoformat(date) if isinstance(date, str) else date
    row = {
        "trade_report_id": report_id if report_id is not None else next(_ids),
        "trader_id": trader,
        "entity_id": entity,
        "msg_type": 35,
        "previously_reported": "N",
        "security_id": instrument,
        "security_id_source": 4,
        "last_qty": qty,
        "last_px": price,
        "trade_date": d,
        "transact_time": d.strftime("%Y%m%d") + "-12:00:00",
        "no_sides": 1,
        "side": side,
        "order_id": order,
        "currency": "EUR",
        "received_at": received or dt.datetime.combine(d, dt.time(12, 30)),
    }
    row.update(extra)
    return row


def reports_df(spark, rows):
    names = [f.name for f in schemas.TRADE_REPORTS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schemas.TRADE_REPORTS)


# Set A and set B of the original unit tests (quantities, prices, dates, sides).
SET_A = [
    (T1, O[1], I1, 500000, 139.648, "2018-06-09", 1),
    (T2, O[2], I1, 50000, 114.905, "2018-06-09", 2),
    (T3, O[3], I1, 50000, 185.691, "2018-06-09", 2),
    (T4, O[4], I1, 350000, 140.066, "2018-06-10", 1),
    (T5, O[5], I1, 400000, 111.888, "2018-06-10", 2),
]
SET_B = [
    (T1, O[1], I1, 500000, 139.648, "2018-06-09", 1),
    (T2, O[2], I1, 50000, 114.905, "2018-09-09", 2),
    (T3, O[3], I1, 50000, 185.691, "2019-06-09", 2),
    (T4, O[4], I1, 350000, 140.066, "2019-06-20", 1),
    (T5, O[5], I1, 400000, 111.888, "2019-07-12", 1),
]

# Set R: the request log of the original tests (id, trader, instrument, qty, price, side).
SET_R = [
    (O[1], T1, I1, 500000, 139.648, 1),
    (O[2], T2, I2, 50000, 114.905, 2),
    (O[3], T3, I3, 50000, 185.691, 2),
    (O[4], T4, I1, 350000, 140.066, 1),
    (O[5], T5, I4, 400000, 111.888, 2),
    (O[6], T5, I4, 400000, 151.888, 2),
    (O[7], T4, I1, 350000, 145.066, 1),
    (O[8], T1, I1, 350000, 146.066, 1),
]


def set_df(spark, rows, entity=E1):
    return reports_df(spark, [report(*r, entity=entity) for r in rows])


def messages_df(spark, texts, start=dt.datetime(2019, 7, 17, 9, 0), partition=0):
    """Raw log rows for message texts, one second apart, offsets from 0."""
    rows = [(partition, i, start + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.RFQ_MESSAGES)


def request_message(rid, trader, instrument, qty, price, side, entity=E1):
    rid_text = f"'{rid}'" if isinstance(rid, str) else str(rid)
    return (
        f"{{'id': {rid_text}, 'traderId': {trader}, 'entityId': {entity}, "
        f"'instrumentId': '{instrument}', 'qty': {qty}, 'price': {price}, 'side': '{side}'}}"
    )
