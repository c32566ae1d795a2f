"""Alerts, word suggestions, indicators and language drift against plain Python."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from brute import clean
from wirewatch import jobs
from wirewatch.plans import feed_analytics
from wirewatch.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_equal_a_direct_count(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    keywords = [r.keyword.lower() for r in read_table(spark, base, "keywords").collect() if r.keyword and r.keyword.strip()]
    entries = read_table(spark, base, "feed_entries").collect()
    day = {r.entry_id: (r.fetched_at + dt.timedelta(hours=9)).date() for r in entries}
    last = max(day.values())
    held = {True: defaultdict(set), False: defaultdict(set)}
    for r in entries:
        age = (last - day[r.entry_id]).days
        if age <= 34:
            title = clean(r.title)
            for word in re.findall(r"[^\W_]+", f"{title} {clean(r.summary)}".lower()):
                if any(c.isalpha() for c in word):
                    held[age < 7][word].add((title, r.link or ""))
    expected = {}
    for word, articles in held[True].items():
        if not any(k in word for k in keywords):
            n, before = len(articles), len(held[False].get(word, ()))
            expected[word] = (n, before, (n + 1) / (before / 4 + 1))
    got = {r.word: (r.recent_articles, r.prior_articles, r.growth) for r in jobs.keyword_suggestions(spark, base).collect()}
    assert got == expected


def test_language_drift(spark):
    weekly = [(1, "2026-09-07", "en", 3), (1, "2026-09-07", "ko", 1), (1, "2026-09-14", "ko", 4), (2, "2026-09-07", "de", 2)]
    counts = spark.createDataFrame(weekly, "feed_idx bigint, week_start string, lang string, entries bigint")
    total = defaultdict(Counter)
    for feed, _, lang, n in weekly:
        total[feed][lang] += n
    for r in feed_analytics.language_drift(counts, 0.3).collect():
        usual = {k: v / total[r.feed_idx].total() for k, v in total[r.feed_idx].items()}
        expected = sum(abs(r.mix.get(k, 0) - u) for k, u in usual.items()) / 2
        assert r.drift == pytest.approx(expected) and r.drifted == (expected > 0.3) and sum(r.mix.values()) == pytest.approx(1)
