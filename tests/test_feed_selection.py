"""Feed ranking against a greedy choice over plain sets."""

import random

from wirewatch import jobs
from wirewatch.plans.collection import normalize_entries, relevant_recent
from wirewatch.plans.feed_selection import rank_feeds
from wirewatch.sources.tables import read_table


def greedy(feeds, delivered):
    held = {f: {(t, k) for g, t, k in delivered if g == f} for f in feeds}
    every, seen, out = set().union(*held.values()), set(), []
    while len(out) < len(held):
        done = {row[1] for row in out}
        best = min((f for f in held if f not in done), key=lambda f: (-len(held[f] - seen), f))
        added = len(held[best] - seen)
        seen |= held[best]
        out.append((len(out) + 1, best, len(held[best]), added, len(seen) / len(every) if every else None))
    return out


def test_stored_entries(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = f"{data_dir}/{folder}"
        entries = read_table(spark, base, "feed_entries")
        kept = relevant_recent(normalize_entries(entries), read_table(spark, base, "keywords")).select("feed_idx", "title", "link")
        feeds = {r[0] for r in entries.select("feed_idx").collect()} - {None}
        got = sorted(map(tuple, jobs.feed_selection(spark, base).collect()))
        assert got and got == greedy(feeds, [tuple(r) for r in kept.collect()])


def test_feeds_that_share_many_articles(spark):
    """Made-up deliveries in which most articles come from several feeds."""
    for seed in range(4):
        pick = random.Random(seed)
        delivered = [(f, f"t{a}", "k") for a in range(60) for f in pick.sample(range(12), pick.choice([1, 2, 3, 6]))]
        rows = spark.createDataFrame(delivered + delivered[:9], "feed_idx long, title string, link string")
        feeds = spark.createDataFrame([(f,) for f in [*range(14), 3, None]], "feed_idx long")
        assert sorted(map(tuple, rank_feeds(feeds, rows).collect())) == greedy(range(14), delivered)
    nothing = rank_feeds(feeds, rows.limit(0)).collect()
    assert [(r.feed_idx, r.added, r.covered_share) for r in nothing] == [(f, 0, None) for f in range(14)]
    assert rank_feeds(feeds.limit(0), rows.limit(0)).count() == 0
