"""Which feeds a collection needs: feeds ranked by the articles that each adds to those before it.

Articles are first counted by the set of feeds that deliver them. Spark then sums, for
every feed and pair of feeds, the articles that no ranked feed delivers. These sums, one
per overlapping pair of registered feeds, settle many ranks at once: a feed that shares
articles with at most one feed ranked since has a known count left. The next sums are
taken when a feed whose count is uncertain might come first.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirewatch.plans.collection import normalize_entries, relevant_recent
from wirewatch.session import store_table

RANKED_FEEDS = "rank long, feed_idx long, articles long, added long, covered_share double"


def feed_selection(entries: DataFrame, keywords: DataFrame) -> DataFrame:
    """Rank every feed of the entries by its recent, relevant articles."""
    kept = relevant_recent(normalize_entries(entries), keywords)
    return rank_feeds(entries.select("feed_idx"), kept.select("feed_idx", "title", "link"))


def rank_feeds(feeds: DataFrame, delivered: DataFrame) -> DataFrame:
    """(rank, feed_idx, articles, added, covered_share) for every feed_idx of ``feeds``.

    ``delivered``: feed_idx, title, link; repeated rows change nothing. Equal counts go to
    the smallest feed_idx. Rows without a feed are left out."""
    spark = feeds.sparkSession
    sets = delivered.where("feed_idx IS NOT NULL").groupBy("title", "link").agg(F.array_sort(F.collect_set("feed_idx")).alias("feeds"))
    sets = store_table(sets.groupBy("feeds").agg(F.count(F.lit(1)).alias("n")), "feed-sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    left = {r[0] for r in feeds.where("feed_idx IS NOT NULL").distinct().collect()}
    order: list[tuple[int, int]] = []
    articles: dict[int, int] = {}
    while left:
        alone, shared = _uncovered(sets, [f for f, _ in order])
        articles = articles or alone
        settled = _settled(left, alone, shared)
        order += settled
        left -= {f for f, _ in settled}
    rows, covered = [], 0
    for rank, (feed, added) in enumerate(order, 1):
        covered += added
        rows.append((rank, feed, articles.get(feed, 0), added, covered / total if total else None))
    return spark.createDataFrame(rows, RANKED_FEEDS)


def _uncovered(sets: DataFrame, ranked: list[int]) -> tuple[dict, dict]:
    """The articles that no ranked feed delivers: per feed, and per feed and other feed."""
    rest = sets.where(~F.arrays_overlap("feeds", F.lit(ranked).cast("array<bigint>"))) if ranked else sets
    pairs = rest.select("n", "feeds", F.explode("feeds").alias("a")).select("n", "a", F.explode("feeds").alias("b"))
    alone, shared = {}, defaultdict(dict)
    for a, b, n in pairs.groupBy("a", "b").agg(F.sum("n")).collect():
        if a == b:
            alone[a] = n
        else:
            shared[a][b] = n
    return alone, shared


def _settled(left: set[int], alone: dict, shared: dict) -> list[tuple[int, int]]:
    """The next feeds and what they add, as far as these counts decide; one at least."""
    most = {f: alone.get(f, 0) for f in left}
    sharing = dict.fromkeys(left, 0)
    found = []
    while most:
        # At most this many articles are left to a feed; exactly so if it shares with one ranked feed or none.
        first = min(most, key=lambda f: (-most[f], f))
        doubtful = [f for f in most if sharing[f] > 1 and most[f] == most[first] > 0]
        if doubtful:
            break
        found.append((first, most.pop(first)))
        for other, n in shared.get(first, {}).items():
            if other in most:
                sharing[other] += 1
                most[other] = min(most[other], alone[other] - n)
    return found
