"""Order-insensitive comparison of result tables."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat() if not hasattr(v, "hour") else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows(df: pd.DataFrame, columns) -> Counter:
    out = Counter()
    for rec in df[list(columns)].astype(object).itertuples(index=False):
        out[tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec)] += 1
    return out


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, columns=None):
    columns = list(columns or expected.columns)
    g, e = rows(got, columns), rows(expected, columns)
    missing, extra = e - g, g - e
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
