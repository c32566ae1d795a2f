"""Per-feed monitoring over the raw entry history.

All of these are aggregations keyed by feed (and sometimes day or link).
They start from ``normalize_entries`` so every report uses the collector's
own definitions of clean text, publication instant and recency. Aggregates
are plain ``groupBy`` so Spark combines partially on the map side; exact
order statistics go through ``operators.stats`` so the hot feed is not
pinned to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirewatch.functions import dates, text, urls
from wirewatch.operators.graph import connected_components
from wirewatch.operators.keywords import any_keyword
from wirewatch.operators.similarity import similar_pairs
from wirewatch.operators.ordering import first_per_key
from wirewatch.operators.stats import consecutive_gaps, exact_median
from wirewatch.plans.collection import RECENT_HOURS, collect_daily, is_recent, normalize_entries, with_match_text
from wirewatch.session import store_table

ARRIVAL = ["fetched_at", "feed_idx", "entry_idx", "entry_id"]


def _non_empty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def feed_overlap(entries: DataFrame) -> DataFrame:
    """Pairs of feeds sharing article links, with Jaccard similarity.

    Links are first reduced to their set of listing feeds, and identical feed
    sets are counted together, so pair expansion happens once per distinct
    feed set rather than once per link.
    """
    fl = entries.where(_non_empty("link")).select("feed_idx", "link").distinct()
    sizes = fl.groupBy("feed_idx").agg(F.count(F.lit(1)).alias("n"))
    sets = (
        fl.groupBy("link").agg(F.array_sort(F.collect_set("feed_idx")).alias("fs"))
        .where(F.size("fs") >= 2)
        .groupBy("fs").agg(F.count(F.lit(1)).alias("links"))
    )
    pairs = sets.select(
        F.explode(
            F.expr("flatten(transform(fs, (a, i) -> transform(slice(fs, i + 2, size(fs)), b -> named_struct('a', a, 'b', b))))")
        ).alias("p"),
        "links",
    ).groupBy(F.col("p.a").alias("feed_a"), F.col("p.b").alias("feed_b")).agg(F.sum("links").alias("shared_links"))
    sa = sizes.select(F.col("feed_idx").alias("feed_a"), F.col("n").alias("links_a"))
    sb = sizes.select(F.col("feed_idx").alias("feed_b"), F.col("n").alias("links_b"))
    out = pairs.join(sa, "feed_a").join(sb, "feed_b")
    return out.select(
        "feed_a", "feed_b", F.col("shared_links").cast("long").alias("shared_links"), "links_a", "links_b",
        (F.col("shared_links") / (F.col("links_a") + F.col("links_b") - F.col("shared_links"))).alias("jaccard"),
    )


def syndicated_links(entries: DataFrame) -> DataFrame:
    """Per feed and foreign link host: entries and distinct links."""
    h = entries.select("feed_idx", "link", urls.url_host("link").alias("link_host"), urls.url_host("feed_url").alias("fh"))
    h = h.where(F.col("link_host").isNotNull() & F.col("fh").isNotNull() & (F.col("link_host") != F.col("fh")))
    return h.groupBy("feed_idx", "link_host").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("link").alias("distinct_links")
    )


def title_edit_history(entries: DataFrame) -> DataFrame:
    """Links whose cleaned title changed between fetches."""
    n = normalize_entries(entries).where((F.col("link") != "") & (F.col("title") != ""))
    arrival = F.struct(*ARRIVAL)
    return (
        n.groupBy("link")
        .agg(
            F.countDistinct("title").alias("n_titles"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min_by("title", arrival).alias("first_title"),
            F.max_by("title", arrival).alias("last_title"),
        )
        .where(F.col("n_titles") >= 2)
    )


def late_entry_report(entries: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Per feed and KST fetch day: entries dropped by the recency cutoff."""
    n = normalize_entries(entries)
    late = ~F.col("date_imputed") & ~is_recent(hours)
    agg = n.groupBy("feed_idx", F.col("collected_date").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, dates.hours_between("fetched_at", "published_at"))).alias("max_late_hours"),
    )
    return agg.select(
        "feed_idx", "fetch_date", "entries", "late", (F.col("late") / F.col("entries")).alias("late_share"), "max_late_hours"
    )


def future_dated_entries(entries: DataFrame) -> DataFrame:
    """Entries whose stated publication time is after their fetch."""
    published_at, imputed = dates.resolve_published(F.col("published"), F.col("fetched_at"))
    e = entries.select("entry_id", "feed_idx", "fetched_at", "published", published_at.alias("published_at"), imputed.alias("imp"))
    e = e.where(~F.col("imp") & (F.col("published_at") > F.col("fetched_at")))
    ahead = F.floor((F.unix_micros("published_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("long")
    return e.select("entry_id", "feed_idx", "fetched_at", "published", "published_at", ahead.alias("ahead_seconds"))


def date_imputation_report(entries: DataFrame) -> DataFrame:
    """Per feed: how often the fetch time stood in for the publication time."""
    published_at, imputed = dates.resolve_published(F.col("published"), F.col("fetched_at"))
    e = entries.select("feed_idx", "published", imputed.alias("imp"), text.is_blank("published").alias("blank"))
    agg = e.groupBy("feed_idx").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if("blank").alias("null_published"),
        F.count_if("imp").alias("imputed"),
        F.min(F.when(F.col("imp") & ~F.col("blank"), F.col("published"))).alias("sample_bad"),
    )
    return agg.select(
        "feed_idx", "entries", "null_published", "imputed", (F.col("imputed") / F.col("entries")).alias("imputed_share"),
        "sample_bad",
    )


def feed_daily_volume(entries: DataFrame, keywords: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Per feed and KST fetch day: fetches, entries, links, recent and relevant."""
    n = normalize_entries(entries)
    key = ["feed_idx", "collected_date"]
    base = n.groupBy(*key).agg(
        F.countDistinct("fetched_at").alias("fetches"),
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct(F.when(F.col("link") != "", F.col("link"))).alias("links"),
        F.count_if(is_recent(hours)).alias("recent"),
    )
    relevant = (
        any_keyword(with_match_text(n.where(is_recent(hours))), "match_text", keywords)
        .groupBy(*key).agg(F.count(F.lit(1)).alias("relevant"))
    )
    out = base.join(relevant, key, "left")
    return out.select(
        "feed_idx", F.col("collected_date").alias("fetch_date"), "fetches", "entries", "links", "recent",
        F.coalesce("relevant", F.lit(0)).cast("long").alias("relevant"),
    )


def feed_freshness(entries: DataFrame) -> DataFrame:
    """Per feed: how stale the newest dated entry was at the latest fetch."""
    n = normalize_entries(entries)
    agg = n.groupBy("feed_idx").agg(
        F.max("fetched_at").alias("last_fetch_at"),
        F.max(F.when(~F.col("date_imputed"), F.col("published_at"))).alias("newest_published"),
    )
    return agg.select("*", dates.hours_between("last_fetch_at", "newest_published").alias("staleness_hours"))


def publication_cadence(entries: DataFrame) -> DataFrame:
    """Per feed: count of distinct publication times and the median gap."""
    n = normalize_entries(entries).where(~F.col("date_imputed")).select("feed_idx", "published_at")
    counts = n.groupBy("feed_idx").agg(F.countDistinct("published_at").alias("n_times"))
    gaps = consecutive_gaps(n, "published_at", ["feed_idx"]).select(
        "feed_idx", dates.hours_between("value", "prev").alias("gap")
    )
    med = exact_median(gaps, "gap", ["feed_idx"], "median_gap_hours")
    feeds = entries.select("feed_idx").distinct()
    return feeds.join(counts, "feed_idx", "left").join(med, "feed_idx", "left").select(
        "feed_idx", F.coalesce("n_times", F.lit(0)).alias("n_times"), "median_gap_hours"
    )


def first_listings(entries: DataFrame) -> DataFrame:
    """First row per (feed, non-empty link) by (fetched_at, entry_idx, entry_id)
    with its publication lag in hours; imputed dates are skipped."""
    n = normalize_entries(entries).where(F.col("link") != "")
    first = first_per_key(n, ["feed_idx", "link"], [F.col("fetched_at"), F.col("entry_idx"), F.col("entry_id")])
    return first.where(~F.col("date_imputed")).select(
        "feed_idx", "link", dates.hours_between("fetched_at", "published_at").alias("lag")
    )


def publication_lag_stats(entries: DataFrame) -> DataFrame:
    """Per feed: exact count, mean, median and max of the first-listing lag."""
    lags = first_listings(entries)
    agg = lags.groupBy("feed_idx").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag")
    )
    med = exact_median(lags, "lag", ["feed_idx"], "median_lag")
    return agg.join(med, "feed_idx").select("feed_idx", "n", "mean_lag", "median_lag", "max_lag")


def approx_lag_percentiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed: approximate median and 90th percentile of the first-listing lag
    (rank error about 1/accuracy, from a mergeable sketch)."""
    lags = first_listings(entries)
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return lags.groupBy("feed_idx").agg(q.alias("q")).select(
        "feed_idx", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def hourly_publication_profile(entries: DataFrame) -> DataFrame:
    """Per feed and KST hour of day: distinct dated articles published."""
    n = normalize_entries(entries).where(~F.col("date_imputed"))
    arts = n.select("feed_idx", "link", "published_at").distinct()
    return arts.groupBy("feed_idx", dates.kst_hour("published_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("articles")
    )


def summary_length_profile(entries: DataFrame) -> DataFrame:
    """Per feed: histogram of cleaned summary lengths."""
    ln = F.length(text.clean_text("summary"))
    bucket = (
        F.when(ln == 0, "0").when(ln < 30, "1-29").when(ln < 300, "30-299").when(ln < 3000, "300-2999").otherwise("3000+")
    )
    e = entries.select("feed_idx", ln.cast("long").alias("len"), bucket.alias("bucket"))
    return e.groupBy("feed_idx", "bucket").agg(F.count(F.lit(1)).alias("entries"), F.max("len").alias("max_len"))


def empty_field_report(entries: DataFrame) -> DataFrame:
    """Per feed: missing or empty title, link, summary and publication date."""
    return entries.groupBy("feed_idx").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("title").isNull()).alias("title_null"),
        F.count_if(F.col("title").isNotNull() & (text.clean_text("title") == "")).alias("title_empty"),
        F.count_if(F.col("link").isNull()).alias("link_null"),
        F.count_if(F.col("link") == "").alias("link_empty"),
        F.count_if(F.col("summary").isNull()).alias("summary_null"),
        F.count_if(F.col("summary").isNotNull() & (text.clean_text("summary") == "")).alias("summary_empty"),
        F.count_if(F.col("published").isNull()).alias("published_null"),
    )


def hangul_share_by_feed(entries: DataFrame) -> DataFrame:
    """Per feed: share of entries whose cleaned text holds Hangul syllables."""
    has = text.has_hangul_syllable(text.clean_text("title")) | text.has_hangul_syllable(text.clean_text("summary"))
    agg = entries.groupBy("feed_idx").agg(F.count(F.lit(1)).alias("entries"), F.count_if(has).alias("hangul"))
    return agg.select("*", (F.col("hangul") / F.col("entries")).alias("hangul_share"))


def cross_feed_duplicates(entries: DataFrame) -> DataFrame:
    """Links listed by two or more feeds: who had it first and how long the
    others took. Pre-aggregated per (link, feed) before the per-link step."""
    e = entries.where(_non_empty("link"))
    per_feed = e.groupBy("link", "feed_idx").agg(
        F.min(F.struct(*ARRIVAL)).alias("first"), F.min("fetched_at").alias("feed_first")
    )
    per_link = per_feed.groupBy("link").agg(
        F.count(F.lit(1)).alias("feeds"), F.min("first").alias("first"), F.max("feed_first").alias("latest_first")
    ).where(F.col("feeds") >= 2)
    return per_link.select(
        "link", "feeds", F.col("first.feed_idx").alias("first_feed_idx"), F.col("first.fetched_at").alias("first_fetched_at"),
        dates.hours_between("latest_first", "first.fetched_at").alias("spread_hours"),
    )


def listing_lifetime(entries: DataFrame) -> DataFrame:
    """Per (feed, link): how long and how often the article stayed listed."""
    e = entries.where(_non_empty("link"))
    agg = e.groupBy("feed_idx", "link").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.countDistinct("fetched_at").alias("fetches"), F.countDistinct("entry_idx").alias("positions"),
    )
    return agg.select("*", dates.hours_between("last_seen", "first_seen").alias("hours_listed"))


def approx_distinct_links(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed and KST fetch day: HyperLogLog++ estimate of distinct links."""
    link = F.when(_non_empty("link"), F.col("link"))
    return entries.groupBy("feed_idx", dates.kst_date("fetched_at").alias("fetch_date")).agg(
        F.approx_count_distinct(link, rsd).alias("est_links")
    )


def feed_registry_check(feeds: DataFrame) -> DataFrame:
    """Feeds registered more than once under trivially different URLs."""
    f = feeds.select("feed_idx", urls.normalize_feed_url("feed_url").alias("norm_url"))
    groups = f.groupBy("norm_url").agg(F.count(F.lit(1)).alias("group_size"), F.min("feed_idx").alias("keeper"))
    return f.join(groups.where(F.col("group_size") >= 2), "norm_url").select("feed_idx", "norm_url", "group_size", "keeper")


def story_clusters(entries: DataFrame) -> DataFrame:
    """Entries grouped into stories: rows sharing a non-empty link or a
    non-empty lower-cased cleaned title are joined, transitively."""
    n = entries.select(
        "entry_id", text.null_as_empty("link").alias("link"), F.lower(text.clean_text("title")).alias("t")
    )
    edges = n.where(F.col("link") != "").select("entry_id", F.concat(F.lit("L:"), "link").alias("key")).unionByName(
        n.where(F.col("t") != "").select("entry_id", F.concat(F.lit("T:"), "t").alias("key"))
    )
    comp = connected_components(n.select("entry_id"), edges, node="entry_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select("entry_id", F.col("component").alias("cluster_id"), "cluster_size")


def near_duplicate_titles(entries: DataFrame, min_similarity: float = 0.7, min_words: int = 4) -> DataFrame:
    """Pairs of distinct links whose first titles have nearly the same words.

    Equal word sets are compared once and their links joined afterwards, so a title
    that many links share meets every other title once."""
    n = normalize_entries(entries).where(F.col("link") != "")
    first = first_per_key(n, ["link"], [F.col(c) for c in ARRIVAL])
    words = first.select("link", F.split(F.lower("title"), " ").alias("w")).where(
        (F.col("w")[0] != "") & (F.size("w") >= min_words)
    ).select("link", F.array_sort(F.array_distinct("w")).alias("w"))
    links = store_table(words.withColumn("set_key", F.sha2(F.to_json("w"), 256)), "title-words")
    sets = links.groupBy("set_key").agg(F.first("w").alias("w"), F.count(F.lit(1)).alias("links"))
    near = similar_pairs(sets, "set_key", "w", min_similarity)
    shared = sets.where("links > 1")
    same = shared.select(F.col("set_key").alias("a"), F.col("set_key").alias("b"), F.lit(1.0).alias("similarity"))
    either_way = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity")).unionByName(same)
    # Stored, so that Spark knows its size: where few titles are alike, the links need no shuffle.
    either_way = store_table(either_way, "similar-titles")
    left = links.select(F.col("set_key").alias("a"), F.col("link").alias("link_a"))
    right = links.select(F.col("set_key").alias("b"), F.col("link").alias("link_b"))
    pairs = either_way.join(left, "a").join(right, "b").where(F.col("link_a") < F.col("link_b"))
    return pairs.select("link_a", "link_b", "similarity")


def language_drift(weekly: DataFrame, threshold: float) -> DataFrame:
    """Per feed and week, half the summed difference between the week's language shares
    and the feed's usual ones, from counts (feed_idx, week_start, lang, entries)."""
    week, feed, lang = (Window.partitionBy("feed_idx", *c) for c in (["week_start"], [], ["lang"]))
    shares = store_table(weekly, "weekly-languages").select(
        "*", (F.col("entries") / F.sum("entries").over(week)).alias("share"),
        (F.sum("entries").over(lang) / F.sum("entries").over(feed)).alias("usual"),
    )
    # Languages missing from a week differ by their whole usual share.
    missing = F.lit(1.0) - F.sum("usual")
    drift = (F.sum(F.abs(F.col("share") - F.col("usual"))) + F.greatest(missing, F.lit(0.0))) / 2
    return shares.groupBy("feed_idx", "week_start").agg(
        F.sum("entries").alias("entries"), F.map_from_entries(F.collect_list(F.struct("lang", "share"))).alias("mix"),
        drift.alias("drift"),
    ).withColumn("drifted", F.col("drift") > threshold)


def run_stats(entries: DataFrame, keywords: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Per collection run (KST date, am/pm): the collection funnel."""
    n = normalize_entries(entries)
    slot = F.when(F.hour(dates.kst_wall("fetched_at")) < 12, "am").otherwise("pm")
    n = n.withColumn("run_date", F.col("collected_date")).withColumn("run_slot", slot)
    key = ["run_date", "run_slot"]
    base = n.groupBy(*key).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(is_recent(hours)).alias("recent"),
        F.count_if("date_imputed").alias("imputed"),
    )
    relevant = any_keyword(with_match_text(n.where(is_recent(hours))), "match_text", keywords).groupBy(*key).agg(
        F.count(F.lit(1)).alias("relevant")
    )
    stored = collect_daily(entries, keywords).select(
        F.col("collected_date").alias("run_date"),
        F.when(F.hour(dates.kst_wall("fetched_at")) < 12, "am").otherwise("pm").alias("run_slot"),
    ).groupBy(*key).agg(F.count(F.lit(1)).alias("stored"))
    out = base.join(relevant, key, "left").join(stored, key, "left")
    return out.select(
        *key, "entries", "recent", F.coalesce("relevant", F.lit(0)).cast("long").alias("relevant"),
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"), "imputed",
    )


# SQL restatements (DuckDB dialect, tables registered as views) used to test
# the jobs above.

DOMESTIC_FEED_FLAGS_SQL = """
SELECT feed_idx, feed_url,
       coalesce(contains(feed_url, 'secu-daily.example.kr') OR contains(feed_url, 'boan-ilbo.example.kr')
                OR contains(feed_url, 'cert-notice.example.or.kr') OR contains(feed_url, 'hanbit-secu.example.co.kr')
                OR contains(feed_url, 'jeongbo-news.example.kr'), false) AS is_domestic
FROM feeds
"""

LISTING_LIFETIME_SQL = """
SELECT feed_idx, link, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT fetched_at) AS fetches, count(DISTINCT entry_idx) AS positions,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 3600000000.0 AS hours_listed
FROM feed_entries WHERE link IS NOT NULL AND link <> '' GROUP BY feed_idx, link
"""

FEED_OVERLAP_SQL = """
WITH fl AS (SELECT DISTINCT feed_idx, link FROM feed_entries WHERE link IS NOT NULL AND link <> ''),
n AS (SELECT feed_idx, count(*) AS n FROM fl GROUP BY 1),
p AS (SELECT a.feed_idx AS feed_a, b.feed_idx AS feed_b, count(*) AS shared_links
      FROM fl a JOIN fl b ON a.link = b.link AND a.feed_idx < b.feed_idx GROUP BY 1, 2)
SELECT feed_a, feed_b, shared_links, na.n AS links_a, nb.n AS links_b,
       shared_links / (na.n + nb.n - shared_links) AS jaccard
FROM p JOIN n na ON na.feed_idx = feed_a JOIN n nb ON nb.feed_idx = feed_b
"""

CROSS_FEED_DUPLICATES_SQL = """
WITH e AS (SELECT * FROM feed_entries WHERE link IS NOT NULL AND link <> ''),
f AS (SELECT link, feed_idx, fetched_at FROM (SELECT *, row_number() OVER (PARTITION BY link
        ORDER BY fetched_at, feed_idx, entry_idx, entry_id) AS rn FROM e) WHERE rn = 1),
pf AS (SELECT link, feed_idx, min(fetched_at) AS ff FROM e GROUP BY 1, 2),
g AS (SELECT link, count(*) AS feeds, max(ff) AS lf FROM pf GROUP BY 1 HAVING count(*) >= 2)
SELECT g.link, feeds, f.feed_idx AS first_feed_idx, f.fetched_at AS first_fetched_at,
       (epoch_us(lf) - epoch_us(f.fetched_at)) / 3600000000.0 AS spread_hours
FROM g JOIN f USING (link)
"""

SYNDICATED_LINKS_SQL = """
WITH h AS (SELECT feed_idx, link,
             CASE WHEN strpos(link, '://') > 0 THEN lower(trim(regexp_extract(substr(link, strpos(link, '://') + 3), '^([^/?#:]*)', 1))) END AS link_host,
             CASE WHEN strpos(feed_url, '://') > 0 THEN lower(trim(regexp_extract(substr(feed_url, strpos(feed_url, '://') + 3), '^([^/?#:]*)', 1))) END AS fh
           FROM feed_entries)
SELECT feed_idx, link_host, count(*) AS entries, count(DISTINCT link) AS distinct_links
FROM h WHERE link_host IS NOT NULL AND fh IS NOT NULL AND link_host <> fh GROUP BY 1, 2
"""
