"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math



def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (int, bool, str, dt.date)):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records):
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    def part(x):
        if x is None:
            return (0, "")
        if isinstance(x, (float, decimal.Decimal)):
            return (1, round(float(x), 6))
        return (1, x)
    return tuple(part(x) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, duck_rel, columns=None):
    """Same columns (names and order) and the same multiset of rows, floats to a relative 1e-9."""
    cols = columns or spark_df.columns
    got = _rows(tuple(r[c] for c in cols) for r in spark_df.collect())
    assert list(duck_rel.columns) == list(cols), (list(duck_rel.columns), list(cols))
    want = _rows(duck_rel.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for c, a, b in zip(cols, g, w):
            assert _close(a, b), f"column {c}: {a!r} != {b!r} in {g} vs {w}"


class _Relation:
    def __init__(self, df):
        self.columns, self._df = df.columns, df

    def fetchall(self):
        return [tuple(r) for r in self._df.collect()]


def assert_same_frames(got, want):
    """:func:`assert_same` for two Spark results."""
    assert_same(got, _Relation(want))
