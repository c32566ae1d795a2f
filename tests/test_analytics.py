"""The analytics jobs against plain Python over the same stored rows."""

import unicodedata
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from itertools import combinations
from statistics import mean, median

import pytest

import brute
from wirewatch import jobs
from wirewatch.sources.tables import read_table

HOUR = timedelta(hours=1)
HANGUL = [("ᄀ", "ᇿ"), ("㄰", "㆏"), ("가", "힣")]


def has_hangul(text, ranges=HANGUL):
    return any(a <= c <= b for c in text for a, b in ranges)


class Tables:
    """The stored rows of one scale, entries with their cleaned fields, dates and matched keywords."""

    def __init__(self, spark, base):
        self.get = cache(lambda name: read_table(spark, base, name).collect())
        entries = read_table(spark, base, "feed_entries").toPandas()
        self.words = [(k.keyword_id, k.keyword, k.keyword.lower()) for k in self.get("keywords") if k.keyword is not None]
        raw = {r.entry_id: r for r in self.get("feed_entries")}
        self.entries = brute.normalize(entries).sort_values(["fetched_at", "feed_idx", "entry_idx", "entry_id"]).to_dict("records")
        for e in self.entries:
            e["raw"], e["matches"] = raw[e["entry_id"]], self.matches(e)
            e["recent"] = e["published_at"] >= e["fetched_at"] - 48 * HOUR
            e["fetched_at"], e["published_at"] = (e[c].replace(tzinfo=None) for c in ("fetched_at", "published_at"))
        stored = brute.collect_daily(entries, read_table(spark, base, "keywords").toPandas()).to_dict("records")
        self.stored = [s | {"matches": self.matches(s)} for s in stored]

    def matches(self, row):
        text = f"{row['title']} {row['summary']}".lower()
        return [i for i, _, word in self.words if word in text]

    def groups(self, *keys, rows=None):
        found = defaultdict(list)
        for r in self.entries if rows is None else rows:
            found[tuple(k(r) if callable(k) else r[k] for k in keys)].append(r)
        return found.items()


def date_imputation_report(t):
    for (feed,), rows in t.groups("feed_idx"):
        blank = [r for r in rows if not (r["raw"].published or "").strip()]
        bad = [r["raw"].published for r in rows if r["date_imputed"] and (r["raw"].published or "").strip()]
        imputed = sum(r["date_imputed"] for r in rows)
        yield feed, len(rows), len(blank), imputed, imputed / len(rows), min(bad, default=None)


def future_dated_entries(t):
    for r in t.entries:
        if not r["date_imputed"] and r["published_at"] > r["fetched_at"]:
            yield r["entry_id"], r["feed_idx"], r["fetched_at"], r["raw"].published, r["published_at"], int((r["published_at"] - r["fetched_at"]).total_seconds())


def late_entry_report(t):
    for key, rows in t.groups("feed_idx", "collected_date"):
        late = [(r["fetched_at"] - r["published_at"]) / HOUR for r in rows if not r["recent"]]
        yield *key, len(rows), len(late), len(late) / len(rows), max(late, default=None)


def feed_freshness(t):
    for (feed,), rows in t.groups("feed_idx"):
        last = max(r["fetched_at"] for r in rows)
        newest = max((r["published_at"] for r in rows if not r["date_imputed"]), default=None)
        yield feed, last, newest, newest and (last - newest) / HOUR


def hourly_publication_profile(t):
    articles = {(r["feed_idx"], r["link"], r["published_at"]) for r in t.entries if not r["date_imputed"]}
    for key, rows in t.groups(lambda a: a[0], lambda a: (a[2] + 9 * HOUR).hour, rows=articles):
        yield *key, len(rows)


def feed_daily_volume(t):
    for key, rows in t.groups("feed_idx", "collected_date"):
        recent = [r for r in rows if r["recent"]]
        yield *key, len({r["fetched_at"] for r in rows}), len(rows), len({r["link"] for r in rows} - {""}), len(recent), sum(bool(r["matches"]) for r in recent)


def run_of(r):
    return "am" if (r["fetched_at"].replace(tzinfo=None) + 9 * HOUR).hour < 12 else "pm"


def run_stats(t):
    stored = {k: len(rows) for k, rows in t.groups("collected_date", run_of, rows=t.stored)}
    for key, rows in t.groups("collected_date", run_of):
        recent = [r for r in rows if r["recent"]]
        yield *key, len(rows), len(recent), sum(bool(r["matches"]) for r in recent), stored.get(key, 0), sum(r["date_imputed"] for r in rows)


def keyword_matches(t):
    keyword = {i: k for i, k, _ in t.words}
    return ((r["entry_id"], i, keyword[i]) for r in t.entries for i in r["matches"])


def matched(rows):
    return [r | {"keyword_id": i} for r in rows for i in r["matches"]]


def keyword_first_seen(t):
    for (i,), rows in t.groups("keyword_id", rows=matched(t.entries)):
        yield i, rows[0]["entry_id"], rows[0]["fetched_at"], len(rows), len({r["feed_idx"] for r in rows})


def feed_keyword_counts(t):
    for key, rows in t.groups("feed_idx", "keyword_id", rows=matched(t.entries)):
        yield *key, len(rows), len({r["link"] for r in rows} - {""})


def unmatched_keywords(t):
    seen = {i for r in t.entries for i in r["matches"]}
    return ((i, k) for i, k, _ in t.words if i not in seen)


def keyword_daily_counts(t):
    keyword = {i: k for i, k, _ in t.words}
    return ((day, i, keyword[i], len(rows)) for (day, i), rows in t.groups("collected_date", "keyword_id", rows=matched(t.stored)))


def keyword_weekly_trend(t):
    monday = lambda r: r["collected_date"] - timedelta(r["collected_date"].weekday())
    counts = {k: len(rows) for k, rows in t.groups("keyword_id", monday, rows=matched(t.stored))}
    for (i, week), n in counts.items():
        before = counts.get((i, week - timedelta(7)), 0)
        yield i, week, n, before, n - before


def keyword_cooccurrence(t):
    counts = defaultdict(int)
    for r in t.stored:
        for pair in combinations(sorted(r["matches"]), 2):
            counts[pair] += 1
    return ((*pair, n) for pair, n in counts.items())


def keyword_lang_share(t):
    classes = [[w for _, _, w in t.words if has_hangul(w) == hangul] for hangul in (True, False)]
    articles = defaultdict(lambda: [False, False])
    for r in t.get("daily_articles"):
        text = f"{r.title or ''} {r.summary or ''}".lower()
        found = articles[r.collected_date, r.title, r.link or ""]
        found[:] = [old or any(w in text for w in words) for old, words in zip(found, classes)]
    for (day,), rows in t.groups(lambda a: a[0][0], rows=articles.items()):
        hits = [tuple(found) for _, found in rows]
        yield day, len(hits), sum(h for h, _ in hits), sum(lat for _, lat in hits), hits.count((True, True)), hits.count((False, False))


def keyword_list_cleanup(t):
    keywords = [(i, k, unicodedata.normalize("NFKC", k).strip().lower()) for i, k, _ in t.words]
    for (norm,), rows in t.groups(lambda k: k[2], rows=keywords):
        if norm:
            yield norm, sorted(i for i, _, _ in rows), len({k for _, k, _ in rows}), any(k != k.strip() for _, k, _ in rows)


def summary_length_profile(t):
    bucket = lambda r: next(name for least, name in ((3000, "3000+"), (300, "300-2999"), (30, "30-299"), (1, "1-29"), (0, "0")) if len(r["summary"]) >= least)
    for key, rows in t.groups("feed_idx", bucket):
        yield *key, len(rows), max(len(r["summary"]) for r in rows)


def empty_field_report(t):
    for (feed,), rows in t.groups("feed_idx"):
        null = lambda c: sum(r["raw"][c] is None for r in rows)
        empty = lambda c: sum(r["raw"][c] is not None and not (r["raw"][c] if c == "link" else r[c]) for r in rows)
        yield feed, len(rows), null("title"), empty("title"), null("link"), empty("link"), null("summary"), empty("summary"), null("published")


def hangul_share_by_feed(t):
    for (feed,), rows in t.groups("feed_idx"):
        hangul = sum(has_hangul(r["title"] + r["summary"], HANGUL[2:]) for r in rows)
        yield feed, len(rows), hangul, hangul / len(rows)


def title_edit_history(t):
    for (link,), rows in t.groups("link", rows=[r for r in t.entries if r["link"] and r["title"]]):
        titles = [r["title"] for r in rows]
        if len(set(titles)) > 1:
            yield link, len(set(titles)), len(rows), titles[0], titles[-1]


def title_link_conflicts(t):
    for (link,), rows in t.groups(lambda r: r.link, rows=[r for r in t.get("daily_articles") if r.link]):
        titles = {r.title for r in rows}
        if len(titles) > 1:
            yield link, len(titles), len(rows), len({r.collected_date for r in rows}), sorted(titles, key=lambda v: (v is not None, v))


def publication_lag_stats(t):
    first = {}
    for r in sorted(t.entries, key=lambda r: (r["fetched_at"], r["entry_idx"], r["entry_id"])):
        if r["link"]:
            first.setdefault((r["feed_idx"], r["link"]), r)
    for (feed,), rows in t.groups("feed_idx", rows=[r for r in first.values() if not r["date_imputed"]]):
        lags = [(r["fetched_at"] - r["published_at"]) / HOUR for r in rows]
        yield feed, len(lags), mean(lags), median(lags), max(lags)


def publication_cadence(t):
    for (feed,), rows in t.groups("feed_idx"):
        times = sorted({r["published_at"] for r in rows if not r["date_imputed"]})
        yield feed, len(times), median([(b - a) / HOUR for a, b in zip(times, times[1:])]) if len(times) > 1 else None


def daily_store_validation(t):
    def fits(value, form, size):
        try:
            return value is not None and len(value) == size and value.isascii() and bool(datetime.strptime(value, form))
        except ValueError:
            return False

    for r in t.get("daily_articles"):
        checks = {
            "bad_date": fits(r.pub_date, "%Y-%m-%d", 10), "bad_time": fits(r.pub_time, "%H:%M:%S", 8), "no_link": r.link, "no_summary": r.summary,
            "no_title": (r.title or "").strip(),
        }
        if issues := [k for k, good in checks.items() if not good]:
            yield r.collected_date, r.title, r.link, r.fetched_at, r.feed_idx, r.entry_idx, issues


def insight_candidates(t):
    for r in t.get("weekly_reports"):
        if r.article_no <= 6 and len((r.summary or "").strip()) >= 30:
            yield r.report_id, r.article_no, (r.title or "").strip(), r.summary.strip(), r.link, r.source


def insight_prompts(t):
    ask = "Based on the news summary above, state the emerging cybersecurity trend in two concise sentences."
    return ((report, no, f"Title: {title}\n\nBody: {body}\n\n{ask}") for report, no, title, body, _, _ in insight_candidates(t))


def report_churn(t):
    arrived = defaultdict(set)
    for r in t.get("daily_articles"):
        arrived[r.collected_date].add((r.title, r.link or ""))
    report = lambda day: set().union(*[arrived.get(day - timedelta(i), set()) for i in range(8)])
    day, last = min(arrived), max(arrived)
    before = set()
    while day <= last:
        now = report(day)
        if now:
            yield day, len(now), len(now - before), len(before - now), len(now & before)
        before, day = now, day + timedelta(1)


def collect_and_report(t):
    last = max(r["collected_date"] for r in t.entries)
    window = sorted((r for r in t.stored if r["collected_date"] >= last - timedelta(7)), key=lambda r: (r["collected_date"], r["fetched_at"], r["feed_idx"], r["entry_idx"], r["entry_id"]))
    first = {}
    for r in window:
        first.setdefault((r["title"], r["link"]), r)
    newest = sorted(first.values(), key=lambda r: (r["pub_date"], r["pub_time"]), reverse=True)
    # Reversing a sort keeps the arrival order of ties.
    for i, r in enumerate(newest, 1):
        yield last, i, r["pub_date"], r["pub_time"], r["title"], r["link"], r["summary"], r["feed_url"]


JOBS = [
    collect_and_report, daily_store_validation, date_imputation_report, empty_field_report, feed_daily_volume, feed_freshness, feed_keyword_counts,
    future_dated_entries, hangul_share_by_feed, hourly_publication_profile, insight_candidates, insight_prompts, keyword_cooccurrence,
    keyword_daily_counts, keyword_first_seen, keyword_lang_share, keyword_list_cleanup, keyword_matches, keyword_weekly_trend, late_entry_report,
    publication_cadence, publication_lag_stats, report_churn, run_stats, summary_length_profile, title_edit_history, title_link_conflicts, unmatched_keywords,
]


def plain(value):
    if isinstance(value, float):
        return f"{value:.6f}"
    return str(value) if isinstance(value, (list, date)) else value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, Tables(spark, base)


@pytest.mark.parametrize("expected", JOBS, ids=lambda f: f.__name__)
def test_job_equals_plain_python(spark, tables, expected):
    base, rows = tables
    key = lambda row: [(v is not None, str(v)) for v in row]
    got = sorted((tuple(map(plain, r)) for r in getattr(jobs, expected.__name__)(spark, base).collect()), key=key)
    want = sorted((tuple(map(plain, r)) for r in expected(rows)), key=key)
    assert len(got) == len(want)
    assert [(g, w) for g, w in zip(got, want) if g != w][:3] == []
