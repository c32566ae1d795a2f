"""Plain-Python restatements of the collection rules, used as test oracles.

They work row by row on pandas frames, with no Spark, so a bug in a Spark
expression cannot hide behind the same bug in its oracle.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pandas as pd

KST = timezone(timedelta(hours=9))
TAG = re.compile(r"<.*?>")
ZONES = {"GMT": 0, "UT": 0, "Z": 0, "EST": -5, "EDT": -4, "CST": -6, "CDT": -5, "MST": -7, "MDT": -6, "PST": -8, "PDT": -7}
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
RFC = re.compile(
    r"^(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+"
    r"(GMT|UT|Z|EST|EDT|CST|CDT|MST|MDT|PST|PDT|[+-]\d{4})$"
)
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})$")
PLAIN = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


def clean(x) -> str:
    if x is None or (isinstance(x, float) and pd.isna(x)):
        return ""
    return " ".join(TAG.sub("", x).split())


def _make(y, mo, d, h, mi, s, offset_minutes):
    try:
        local = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    return (local - timedelta(minutes=offset_minutes)).replace(tzinfo=timezone.utc)


def parse_published(s):
    if s is None:
        return None
    s = s.strip()
    m = RFC.match(s)
    if m:
        d, mon, y, h, mi, sec, z = m.groups()
        if mon.capitalize() not in MONTHS:
            return None
        mo = MONTHS.index(mon.capitalize()) + 1
        if z in ZONES:
            off = ZONES[z] * 60
        else:
            sign = 1 if z[0] == "+" else -1
            off = sign * (int(z[1:3]) * 60 + int(z[3:5]))
            if int(z[1:3]) > 18 or int(z[3:5]) > 59:
                return None
        return _make(y, mo, d, h, mi, sec, off)
    m = ISO.match(s)
    if m:
        y, mo, d, h, mi, sec, z = m.groups()
        if z == "Z":
            off = 0
        else:
            sign = 1 if z[0] == "+" else -1
            off = sign * (int(z[1:3]) * 60 + int(z[4:6]))
        return _make(y, mo, d, h, mi, sec, off)
    m = PLAIN.match(s)
    if m:
        return _make(*m.groups(), 9 * 60)
    return None


def to_utc(ts) -> datetime:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return ts.to_pydatetime().astimezone(timezone.utc)


def normalize(entries: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in entries.itertuples(index=False):
        fetched = to_utc(r.fetched_at)
        p = parse_published(r.published)
        imputed = p is None
        p = fetched if imputed else p
        k = p.astimezone(KST)
        rows.append(
            dict(
                entry_id=r.entry_id, fetched_at=fetched, feed_idx=r.feed_idx, entry_idx=r.entry_idx,
                feed_url=r.feed_url, title=clean(r.title), link=r.link if r.link is not None else "",
                summary=clean(r.summary), published_at=p, date_imputed=imputed,
                pub_date=k.strftime("%Y-%m-%d"), pub_time=k.strftime("%H:%M:%S"),
                collected_date=fetched.astimezone(KST).date(),
            )
        )
    return pd.DataFrame(rows)


def collect_daily(entries: pd.DataFrame, keywords: pd.DataFrame) -> pd.DataFrame:
    kws = [k.lower() for k in keywords["keyword"] if k is not None]
    n = normalize(entries)
    out = {}
    n = n.sort_values(["fetched_at", "feed_idx", "entry_idx", "entry_id"])
    for r in n.itertuples(index=False):
        if r.published_at < r.fetched_at - timedelta(hours=48):
            continue
        text = (r.title + " " + r.summary).lower()
        if not any(k in text for k in kws):
            continue
        key = (r.collected_date, r.title, r.link)
        if key not in out:
            out[key] = r._asdict()
    return pd.DataFrame(list(out.values()))
