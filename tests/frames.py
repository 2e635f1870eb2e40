"""Comparing a Spark result with an expected table, row by row."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd


def _norm_scalar(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_scalar(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a.date() if isinstance(a, dt.datetime) else a
            b = b.date() if isinstance(b, dt.datetime) else b
        return a == b
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row, skip=()):
    key = []
    for i, v in enumerate(row):
        if i in skip:
            continue
        if isinstance(v, float):
            key.append((v is None, f"{v:.3f}"))
        elif isinstance(v, dt.datetime) and v.time() == dt.time(0):
            key.append((v is None, str(v.date())))
        else:
            key.append((v is None, str(v)))
    return tuple(key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str],
                     json_columns: tuple[str, ...] = ()) -> None:
    """Equal as multisets of rows; floats within tolerance, JSON compared parsed."""
    a_rows = rows_of(actual, columns)
    e_rows = rows_of(expected, columns)
    idx = [columns.index(c) for c in json_columns if c in columns]

    def parse(rows):
        parsed = []
        for r in rows:
            r = list(r)
            for i in idx:
                r[i] = json.loads(r[i]) if r[i] is not None else None
            parsed.append(tuple(r))
        return parsed

    a_rows, e_rows = parse(a_rows), parse(e_rows)
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    a_sorted = sorted(a_rows, key=lambda r: _sort_key(r, idx))
    e_sorted = sorted(e_rows, key=lambda r: _sort_key(r, idx))
    for got, want in zip(a_sorted, e_sorted):
        assert all(_close(x, y) for x, y in zip(got, want)), f"row differs:\n got  {got}\n want {want}"
