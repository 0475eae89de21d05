"""Order-free comparison of result tables with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def same_rows(left, right, digits=9, abs_tol=1e-6):
    """True when the two row lists are equal as multisets, floats compared
    to ``digits`` significant digits or within ``abs_tol``."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v, digits) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in right), key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                if not math.isclose(u, float(v), rel_tol=10 ** (1 - digits), abs_tol=abs_tol):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
