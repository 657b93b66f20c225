"""Plain Python readings of log values, and a comparison of rows, for expected results worked out in tests."""

from __future__ import annotations

import datetime as dt
import math

START, END = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 9)


def log_time(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M%S") if text and len(text) == 14 and text.isdigit() else None
    except ValueError:
        return None


def whole(text):
    digits = (text or "").removeprefix("-")
    return int(text) if digits.isascii() and digits.isdigit() and -2**63 <= int(text) < 2**63 else None


def rounded(row):
    return tuple(tuple(v) if isinstance(v, list) else round(v, 9) if isinstance(v, float) else v for v in row)


def rows(df):
    found = [rounded(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def alike(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(alike, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_rows(df, want, keys=1):
    """The rows are exactly ``want``, told apart by their first ``keys`` columns, floats but for rounding."""
    found = df.collect()
    got, want = {tuple(r[:keys]): tuple(r) for r in found}, {tuple(r[:keys]): tuple(r) for r in want}
    assert len(got) == len(found) and got.keys() == want.keys() and want
    assert not [(got[k], want[k]) for k in want if not alike(got[k], want[k])][:3]
