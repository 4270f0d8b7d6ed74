"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter, defaultdict


def _norm(v):
    """(the exact part of a value, its floating-point numbers)"""
    if isinstance(v, float):
        return ("nan", []) if math.isnan(v) else ("float", [v])
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))), []
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(), []
    if isinstance(v, (bytes, bytearray)):
        return bytes(v), []
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        v = sorted(v.items())
    if isinstance(v, (list, tuple)):
        parts = [_norm(x) for x in v]
        return tuple(p[0] for p in parts), [f for p in parts for f in p[1]]
    return v, []


def _counted(rows):
    parts = [_norm(tuple(row)) for row in rows]
    return Counter((exact, tuple(float(f"{x:.9g}") for x in floats)) for exact, floats in parts)


def rows_of_spark(df):
    """Rows with their number; use it where both sides come from one engine or hold no floats."""
    return _counted(df.collect())


def rows_of_duck(con, sql):
    return _counted(con.execute(sql).fetchall())


def _grouped(rows):
    """The floats of all rows, in order, under what the rows hold besides."""
    groups = defaultdict(list)
    for row in rows:
        exact, floats = _norm(tuple(row))
        groups[exact].append(floats)
    return {exact: sorted(found) for exact, found in groups.items()}


def assert_same_rows(df, con, sql, digits=9):
    """Everything but floating-point numbers must be equal; those may differ in the last of ``digits`` digits."""
    got, want = _grouped(df.collect()), _grouped(con.execute(sql).fetchall())
    missing = [k for k in want if len(want[k]) > len(got.get(k, []))]
    extra = [k for k in got if len(got[k]) > len(want.get(k, []))]
    assert not missing and not extra, f"missing {missing[:3]} of {len(missing)}, unexpected {extra[:3]} of {len(extra)}"
    for key, rows in want.items():
        for a, b in zip(got[key], rows, strict=True):
            assert all(math.isclose(x, y, rel_tol=10.0 ** (1 - digits), abs_tol=1e-12) for x, y in zip(a, b, strict=True)), (key, a, b)
