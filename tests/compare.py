"""Row-set comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(rel):
    return [tuple(norm(x) for x in r) for r in rel.fetchall()]


def _key(r):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r)


def same_rows(a, b):
    return sorted(a, key=_key) == sorted(b, key=_key)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(map(repr, sa - sb))[:limit], "only_oracle": sorted(map(repr, sb - sa))[:limit]}
