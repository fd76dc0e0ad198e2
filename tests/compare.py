"""Order-insensitive comparison of result rows, with a relative tolerance for floating values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x) if not isinstance(x, (int, float)) else float), str(x)) for x in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """True when both row lists hold the same rows in any order; else a short description of a difference."""
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            return False, f"{ra} != {rb}"
    return True, ""
