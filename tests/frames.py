"""Comparing result frames with expected rows, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)), key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"columns {list(actual.columns)} != {cols}"
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} expected"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if math.isnan(x) and math.isnan(float(y)):
                    continue
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {x} != {y} in {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in row {ra} vs {re_}"
