"""Ready-to-run jobs over a folder of stored tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``<base_dir>/<table>.parquet`` with declared schemas, and returns the job's
result as a DataFrame. Jobs that store their result take the folder of the
store, by default a new one under the shared work folder. The building blocks live in ``wirewatch.plans``
and ``wirewatch.operators``; these functions only wire inputs to them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch import schemas
from wirewatch.functions import dates, text, urls
from wirewatch.operators import glossary, language, models, translation
from wirewatch.plans import (
    archive, briefs, chapters, collection, feed_analytics, feed_health, feed_selection as selection, insights, keyword_analytics, reports, search,
    store_analytics, trends,
)
from wirewatch.session import store_table, work_dir
from wirewatch.sinks import files, tables
from wirewatch.sources import feeds
from wirewatch.sources.tables import latest_day, read_days, read_table, table_path
from wirewatch.streaming import jobs as stream_jobs


# ---------------------------------------------------------------- collection


def entry_normalization(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staging table: one normalized row per feed entry, stored by collection day.

    Entries arrive in time order, so each task holds few days and writes few files."""
    rows = collection.normalize_entries(read_table(spark, base_dir, "feed_entries"))
    return tables.replace_table(rows, out_dir or work_dir(spark, "entries"), "collected_date")


def daily_collection(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Collect every fetched entry into the daily article store and return the store."""
    run = collection.collect_daily(_entries(spark, base_dir), _keywords(spark, base_dir))
    store = store_dir or work_dir(spark, "daily_store")
    tables.upsert_daily(run, store, schemas.COLLECTED_ARTICLES)
    return tables.read_table_version(spark, store, schemas.COLLECTED_ARTICLES)


def domestic_feed_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registered feed flagged domestic (Korean outlet) or not."""
    feeds = read_table(spark, base_dir, "feeds")
    return feeds.select("feed_idx", "feed_url", urls.is_domestic("feed_url").alias("is_domestic"))


# ------------------------------------------------------------------- reports


def daily_window_read(spark: SparkSession, base_dir: str, as_of=None, days: int = reports.REPORT_DAYS,
                      skipped_dir: str | None = None) -> DataFrame:
    """Stored daily rows of collection days as_of - days .. as_of; unreadable days are skipped and listed."""
    rows, skipped = read_days(spark, table_path(base_dir, "daily_articles"), schemas.DAILY_ARTICLES, as_of, days)
    if skipped_dir or not skipped.isEmpty():
        tables.replace_table(skipped, skipped_dir or work_dir(spark, "skipped_days"))
    return rows


def weekly_report(spark: SparkSession, base_dir: str, as_of=None, days: int = reports.REPORT_DAYS,
                  out_dir: str | None = None, skipped_dir: str | None = None) -> DataFrame:
    """Consolidate the stored daily articles into a weekly report and store it; unreadable days are skipped and listed."""
    as_of = as_of or latest_day(spark, table_path(base_dir, "daily_articles"), schemas.DAILY_ARTICLES)
    daily = daily_window_read(spark, base_dir, as_of, days, skipped_dir)
    return tables.write_reports(reports.weekly_report(daily, as_of, days), out_dir or work_dir(spark, "reports"))


def collect_and_report(spark: SparkSession, base_dir: str, as_of=None, days: int = reports.REPORT_DAYS) -> DataFrame:
    """Collection chained into the weekly report, straight from feed entries."""
    entries = read_table(spark, base_dir, "feed_entries")
    collected = collection.collect_daily(entries, read_table(spark, base_dir, "keywords"))
    if as_of is None:
        as_of = entries.agg(F.max(dates.kst_date("fetched_at"))).first()[0]
    arrival = ["collected_date", "fetched_at", "feed_idx", "entry_idx", "entry_id"]
    return reports.weekly_report(collected, as_of, days, arrival)


def report_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the weekly reports for every date of the stored history."""
    rows = reports.report_backfill(read_table(spark, base_dir, "daily_articles"))
    return tables.write_reports(rows, out_dir or work_dir(spark, "reports"))


def report_diff_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write what entered and left each weekly report as weekly_security_report_<date>_diff.csv."""
    every = store_table(reports.report_backfill(_daily(spark, base_dir)), "reports")
    diffs = store_table(reports.report_diffs(every), "report-diffs")
    dates_written = [r[0] for r in every.select("report_date").distinct().collect()]  # one a day
    names = {str(d): f"weekly_security_report_{d}_diff.csv" for d in dates_written}
    headers = {"change": "Change"} | dict(zip(REPORT_FIELDS, EXPORT_COLUMNS))
    files.export_each(diffs, "report_date", headers, names, out_dir or work_dir(spark, "report_diffs"))
    return diffs


def latest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of the most recently modified weekly report file."""
    return reports.latest_report(read_table(spark, base_dir, "weekly_reports"))


def top_articles(spark: SparkSession, base_dir: str, n: int = reports.TOP_N) -> DataFrame:
    """First n rows of every stored weekly report."""
    rep = read_table(spark, base_dir, "weekly_reports")
    return reports.top_articles(rep, n).select("report_id", "article_no", "title", "link", "summary", "source")


def insight_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows that reach the summarizer before language detection."""
    return reports.insight_candidates(read_table(spark, base_dir, "weekly_reports"))


def insight_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarizer input text for every insight candidate."""
    return reports.insight_prompts(read_table(spark, base_dir, "weekly_reports"))


def digest_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the latest report that reach the digest stage."""
    return reports.digest_candidates(reports.latest_report(read_table(spark, base_dir, "weekly_reports")))


# ------------------------------------------------------------ feed analytics


def _entries(spark, base_dir):
    return read_table(spark, base_dir, "feed_entries")


def _keywords(spark, base_dir):
    return read_table(spark, base_dir, "keywords")


def _daily(spark, base_dir):
    return read_table(spark, base_dir, "daily_articles")


def _reports(spark, base_dir):
    return read_table(spark, base_dir, "weekly_reports")


def feed_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeds ranked by the relevant articles that each adds to those before it."""
    return selection.feed_selection(_entries(spark, base_dir), _keywords(spark, base_dir))


def feed_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of feeds listing the same links, with Jaccard similarity."""
    return feed_analytics.feed_overlap(_entries(spark, base_dir))


def syndicated_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, entries whose link points to another host."""
    return feed_analytics.syndicated_links(_entries(spark, base_dir))


def title_edit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links whose title changed between fetches."""
    return feed_analytics.title_edit_history(_entries(spark, base_dir))


def late_entry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and fetch day, entries dropped as older than 48 hours."""
    return feed_analytics.late_entry_report(_entries(spark, base_dir))


def future_dated_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries dated after the moment they were fetched."""
    return feed_analytics.future_dated_entries(_entries(spark, base_dir))


def date_imputation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, how often the fetch time stood in for the publication time."""
    return feed_analytics.date_imputation_report(_entries(spark, base_dir))


def feed_registry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeds registered more than once under trivially different URLs."""
    return feed_analytics.feed_registry_check(read_table(spark, base_dir, "feeds"))


def feed_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and fetch day: fetches, entries, links, recent, relevant."""
    return feed_analytics.feed_daily_volume(_entries(spark, base_dir), _keywords(spark, base_dir))


def feed_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, staleness of the newest dated entry at the latest fetch."""
    return feed_analytics.feed_freshness(_entries(spark, base_dir))


def publication_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, median gap between consecutive publication times."""
    return feed_analytics.publication_cadence(_entries(spark, base_dir))


def publication_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, exact statistics of the first-listing delay."""
    return feed_analytics.publication_lag_stats(_entries(spark, base_dir))


def approx_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, approximate median and p90 of the first-listing delay."""
    return feed_analytics.approx_lag_percentiles(_entries(spark, base_dir))


def hourly_publication_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and KST hour, distinct articles published."""
    return feed_analytics.hourly_publication_profile(_entries(spark, base_dir))


def summary_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, histogram of cleaned summary lengths."""
    return feed_analytics.summary_length_profile(_entries(spark, base_dir))


def empty_field_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, missing or empty fields."""
    return feed_analytics.empty_field_report(_entries(spark, base_dir))


def hangul_share_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, share of entries with Korean script."""
    return feed_analytics.hangul_share_by_feed(_entries(spark, base_dir))


def cross_feed_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links listed by several feeds, who was first and the spread."""
    return feed_analytics.cross_feed_duplicates(_entries(spark, base_dir))


def listing_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each article stays listed in its feed."""
    return feed_analytics.listing_lifetime(_entries(spark, base_dir))


def approx_distinct_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct links per feed and fetch day."""
    return feed_analytics.approx_distinct_links(_entries(spark, base_dir))


# --------------------------------------------------------- keyword analytics


def keyword_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyword each feed entry matches."""
    return keyword_analytics.keyword_matches(_entries(spark, base_dir), _keywords(spark, base_dir))


def keyword_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection day and keyword, matched stored articles."""
    return keyword_analytics.keyword_daily_counts(_entries(spark, base_dir), _keywords(spark, base_dir))


def keyword_weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyword and week, matched articles and the weekly change."""
    return keyword_analytics.keyword_weekly_trend(_entries(spark, base_dir), _keywords(spark, base_dir))


def keyword_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword pairs matched by the same stored article."""
    return keyword_analytics.keyword_cooccurrence(_entries(spark, base_dir), _keywords(spark, base_dir))


def unmatched_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords that match no feed entry at all."""
    return keyword_analytics.unmatched_keywords(_entries(spark, base_dir), _keywords(spark, base_dir))


def keyword_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First matching entry and total matches per keyword."""
    return keyword_analytics.keyword_first_seen(_entries(spark, base_dir), _keywords(spark, base_dir))


def feed_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed by keyword match counts."""
    return keyword_analytics.feed_keyword_counts(_entries(spark, base_dir), _keywords(spark, base_dir))


def keyword_list_cleanup(spark: SparkSession, base_dir: str, unusable_dir: str | None = None) -> DataFrame:
    """Keyword entries grouped by width-, case- and space-folded form; blank ones are stored apart."""
    keywords = _keywords(spark, base_dir)
    tables.replace_table(keyword_analytics.blank_keywords(keywords), unusable_dir or work_dir(spark, "blank_keywords"))
    return keyword_analytics.keyword_list_cleanup(keywords)


def keyword_alerts(spark: SparkSession, base_dir: str, alert_dir: str | None = None) -> DataFrame:
    """Store an alert for every hour in which a keyword is far above its trailing week."""
    counts = streaming_keyword_counts(spark, base_dir)
    alerts = keyword_analytics.keyword_alerts(counts, _keywords(spark, base_dir))
    return tables.replace_table(alerts, alert_dir or work_dir(spark, "keyword_alerts"))


def keyword_suggestions(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Words of the latest week's entries that no keyword covers, with their growth."""
    return keyword_analytics.keyword_suggestions(_entries(spark, base_dir), _keywords(spark, base_dir), as_of)


def approx_top_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten keywords by matched stored articles."""
    return keyword_analytics.approx_top_keywords(_entries(spark, base_dir), _keywords(spark, base_dir))


def keyword_lang_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection day, articles matching Hangul, Latin, both or no keywords."""
    return keyword_analytics.keyword_lang_share(_daily(spark, base_dir), _keywords(spark, base_dir))


# ----------------------------------------------------------- store analytics


def domestic_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection day, distinct articles from domestic feeds."""
    return store_analytics.domestic_share_daily(_daily(spark, base_dir))


def daily_store_validation(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Store the rows that break the daily store's format rules in a quarantine table."""
    bad = store_analytics.daily_store_validation(_daily(spark, base_dir))
    return tables.replace_table(bad, quarantine_dir or work_dir(spark, "bad_articles"))


def indicator_tracker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vulnerability ids, addresses and file hashes named by the stored articles."""
    return store_analytics.indicator_tracker(_daily(spark, base_dir))


def report_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named trends of the stored articles, followed from week to week."""
    return trends.report_trends(_daily(spark, base_dir))


def daily_store_compaction(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rewrite the store with one row per day, title and link; readers switch to it at once."""
    compacted = store_analytics.daily_store_compaction(_daily(spark, base_dir))
    return tables.replace_table(compacted, store_dir or work_dir(spark, "daily_store"), "collected_date", gather=True)


def dedup_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: exact repeats, key duplicates and keys seen before."""
    return store_analytics.dedup_savings(_daily(spark, base_dir))


def title_link_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links stored under several titles."""
    return store_analytics.title_link_conflicts(_daily(spark, base_dir))


def story_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last collection of every stored article key."""
    return store_analytics.story_first_seen(_daily(spark, base_dir))


def report_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles entering and leaving the rolling weekly report."""
    return store_analytics.report_churn(_daily(spark, base_dir))


def report_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored report, articles and share by source feed."""
    return store_analytics.report_source_mix(_reports(spark, base_dir))


def weekly_report_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures per stored weekly report file."""
    return store_analytics.weekly_report_stats(_reports(spark, base_dir))


# ------------------------------------------------------------ feed documents


def _docs(spark, base_dir):
    return read_table(spark, base_dir, "feed_docs")


def parse_feed_docs(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Entries of every fetched feed document; documents without any are stored apart."""
    return feeds.document_entries(_read_docs(spark, base_dir, quarantine_dir))


def _read_docs(spark, base_dir, quarantine_dir):
    """The fetched documents, each parsed once; those without entries are stored in the quarantine table."""
    read = store_table(feeds.read_documents(_docs(spark, base_dir)), "read-docs")
    tables.replace_table(feeds.unread_documents(read), quarantine_dir or work_dir(spark, "bad_docs"))
    return read


def feed_docs_validation(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Store the documents that yield no entries in a quarantine table, with one reason each."""
    bad = feeds.quarantine_docs(_docs(spark, base_dir))
    return tables.replace_table(bad, quarantine_dir or work_dir(spark, "bad_docs"))


def fetch_error_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, fetches by outcome class."""
    return feed_health.fetch_error_classes(_docs(spark, base_dir))


def entries_per_doc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetched document, entries and entries lacking fields."""
    return feed_health.entries_per_doc(_docs(spark, base_dir))


def feed_fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, fetch success and failure figures."""
    return feed_health.feed_fetch_health(_docs(spark, base_dir))


def fetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which feeds the next collection fetches at the same time, one per host."""
    return feed_health.fetch_plan(read_table(spark, base_dir, "feeds"), stream_jobs.batch_health(_docs(spark, base_dir)))


def feed_failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of two or more consecutive failed fetches per feed."""
    return feed_health.feed_failure_streaks(_docs(spark, base_dir))


def collect_daily_from_docs(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Collect raw fetched documents into the daily store; unparsable ones are stored apart."""
    entries = feeds.document_entries(_read_docs(spark, base_dir, quarantine_dir))
    run = feed_health.collect_daily_from_docs(entries, _keywords(spark, base_dir))
    store = store_dir or work_dir(spark, "daily_store")
    tables.upsert_daily(run, store, run.schema)
    return tables.read_table_version(spark, store, run.schema)


def csv_archive_import(spark: SparkSession, base_dir: str, store_dir: str | None = None, report_dir: str | None = None,
                       skipped_dir: str | None = None) -> DataFrame:
    """Import a folder of daily and weekly CSV files into the daily and the report store."""
    rows = store_table(archive.read_archive(read_table(spark, base_dir, "news_files")), "archive-rows")
    tables.replace_table(archive.skipped_files(rows), skipped_dir or work_dir(spark, "skipped_files"))
    tables.upsert_daily(archive.daily_rows(rows), store_dir or work_dir(spark, "daily_store"))
    tables.write_reports(archive.report_rows(rows), report_dir or work_dir(spark, "reports"))
    return archive.archive_records(rows)


def insight_fact_check(spark: SparkSession, base_dir: str, skipped_dir: str | None = None) -> DataFrame:
    """Figures in archived insights that their articles don't contain; skipped files are stored apart."""
    rows = store_table(archive.read_insights(read_table(spark, base_dir, "news_files")), "insight-rows")
    tables.replace_table(archive.skipped_files(rows), skipped_dir or work_dir(spark, "skipped_files"))
    return archive.check_insights(rows)


def feed_fetch(spark: SparkSession, base_dir: str, fetched_at=None, known_dir: str | None = None, fetcher=feeds.http_fetcher) -> DataFrame:
    """Fetch every registered feed once; one row per feed with body or error.

    ``known_dir`` keeps what servers said about each document's version, so that the next
    run doesn't download unchanged feeds."""
    known_dir = known_dir or work_dir(spark, "feed_versions")
    known = tables.read_table_version(spark, known_dir, schemas.FEED_VERSIONS)
    when = fetched_at or datetime.now(timezone.utc)
    fetched = store_table(feeds.fetch_feeds(read_table(spark, base_dir, "feeds"), when, fetcher, known=known), "fetched-feeds")
    told = fetched.where("etag IS NOT NULL OR last_modified IS NOT NULL").select(*schemas.FEED_VERSIONS.names).dropDuplicates(["feed_url"])
    tables.replace_table(told.unionByName(known.join(told, "feed_url", "left_anti")), known_dir)
    return fetched


# ------------------------------------------------------------ language, models


def language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language model learned from these tables' labelled entries with even ids.

    It is trained on first use and stored in the shared work folder; it is trained
    again once the labels or the entries have changed."""

    def train() -> DataFrame:
        labels = read_table(spark, base_dir, "entry_langs")
        return language.train_language_model(language.labelled_entries(_entries(spark, base_dir), labels))

    return tables.stored_model(spark, "language", [table_path(base_dir, t) for t in ("entry_langs", "feed_entries")], train)


def detect_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every feed entry's cleaned summary."""
    e = _entries(spark, base_dir).select("entry_id", text.clean_text("summary").alias("summary"))
    return language.language_of(e, "summary", language_model(spark, base_dir), ["entry_id"])


def _weekly_languages(spark, base_dir, min_chars=0):
    """Entries per feed, Monday-start week and detected language."""
    e = _entries(spark, base_dir).select(
        "entry_id", "feed_idx", F.date_trunc("week", dates.kst_date("fetched_at")).cast("date").alias("week_start"),
        text.clean_text("summary").alias("summary"),
    ).where(F.length("summary") >= min_chars)
    found = language.language_of(e, "summary", language_model(spark, base_dir), ["entry_id", "feed_idx", "week_start"])
    return found.groupBy("feed_idx", "week_start", "lang").agg(F.count(F.lit(1)).alias("entries"))


def language_mix_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and week: share of entries in each detected language."""
    week = Window.partitionBy("feed_idx", "week_start")
    return _weekly_languages(spark, base_dir).withColumn("share", F.col("entries") / F.sum("entries").over(week))


def feed_language_drift(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Per feed and week: how far the language mix is from the feed's usual one."""
    return feed_analytics.language_drift(_weekly_languages(spark, base_dir, language.MIN_CHARS), threshold)


def _latest(spark, base_dir):
    return reports.latest_report(_reports(spark, base_dir))


def article_insights(spark: SparkSession, base_dir: str, summarizer=None) -> DataFrame:
    """Two-sentence trend insights for the English top rows of the latest report."""
    return insights.article_insights(
        _latest(spark, base_dir), language_model(spark, base_dir), summarizer or briefs.CentralSentenceSummarizer()
    )


def analysis_audit(spark: SparkSession, base_dir: str, summarizer=None, counts_dir: str | None = None) -> DataFrame:
    """What the insight analysis did with every report row; counts per report are stored."""
    audit = store_table(
        insights.analysis_audit(
            _reports(spark, base_dir), language_model(spark, base_dir), summarizer or briefs.CentralSentenceSummarizer()
        ),
        "analysis-audit",
    )
    tables.replace_table(insights.audit_counts(audit), counts_dir or work_dir(spark, "analysis_counts"))
    return audit


def korean_translator(spark: SparkSession, base_dir: str) -> DataFrame:
    """English for the stored Korean texts with odd pair ids, by the translator learned from the others."""
    pairs = read_table(spark, base_dir, "translations").where("pair_id % 2 = 1 AND ko IS NOT NULL")
    out = models.apply_backend(pairs.select("pair_id", "ko"), "ko", "translation", _translator(spark, base_dir))
    return out.select("pair_id", "translation")


def _translator(spark, base_dir):
    """The translator learned from these tables' pairs with even ids, trained on first use."""

    def train() -> DataFrame:
        pairs = read_table(spark, base_dir, "translations").where("pair_id % 2 = 0")
        return translation.train_translator(pairs)

    return translation.PhraseTranslator(tables.stored_model(spark, "phrases", [table_path(base_dir, "translations")], train))


def term_glossary(spark: SparkSession, base_dir: str, glossary_dir: str | None = None) -> DataFrame:
    """A Korean-English glossary learned from the stored pairs with even ids, stored for editors and translators."""
    pairs = read_table(spark, base_dir, "translations").where("pair_id % 2 = 0")
    return tables.replace_table(glossary.learn_glossary(pairs), glossary_dir or work_dir(spark, "glossary"))


def article_briefs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most central sentences of every report article."""
    return briefs.article_briefs(_reports(spark, base_dir))


def summarize_articles(spark: SparkSession, base_dir: str, summarizer=None) -> DataFrame:
    """Insight for every insight prompt of every stored report; failures kept."""
    prompts = reports.insight_prompts(_reports(spark, base_dir))
    return models.summarize_articles(prompts, summarizer or briefs.CentralSentenceSummarizer())


def _digest_candidates(spark, base_dir, latest_only=True):
    rep = _latest(spark, base_dir) if latest_only else _reports(spark, base_dir)
    rows = rep.select(
        "report_id", "article_no", text.strip_text("title").alias("title"), text.strip_text("summary").alias("body"), "source"
    )
    return rep.select("report_id").distinct(), rows.where(F.length("body") >= reports.MIN_BODY_CHARS)


def translate_korean(spark: SparkSession, base_dir: str, translator=None) -> DataFrame:
    """Digest candidates of the latest report in English: English passed
    through, Korean translated (dropped when the translation fails)."""
    _, cand = _digest_candidates(spark, base_dir)
    translator = translator or _translator(spark, base_dir)
    return insights.translated_candidates(cand, language_model(spark, base_dir), translator).select(
        "report_id", "article_no", "title", "body", "lang", "body_en", "translated"
    )


def _digests(spark, base_dir, latest_only, translator, generator, budget=insights.DIGEST_BUDGET_CHARS):
    keys, cand = _digest_candidates(spark, base_dir, latest_only)
    tr = insights.translated_candidates(cand, language_model(spark, base_dir), translator or _translator(spark, base_dir))
    return insights.write_digests(keys, tr, generator or models.OutlineDigest(), budget)


def trend_digest(spark: SparkSession, base_dir: str, translator=None, generator=None) -> DataFrame:
    """One digest of the latest report from its English and translated rows."""
    return _digests(spark, base_dir, True, translator, generator)


def synthesize_digest(spark: SparkSession, base_dir: str, translator=None, generator=None) -> DataFrame:
    """One digest per stored report."""
    return _digests(spark, base_dir, False, translator, generator)


def digest_chunked(spark: SparkSession, base_dir: str, translator=None, generator=None, budget: int = 20_000) -> DataFrame:
    """One digest per stored report for a generator that takes short prompts."""
    return _digests(spark, base_dir, False, translator, generator, budget)


def digest_chapters(spark: SparkSession, base_dir: str, chapters_most: int = chapters.MAX_CHAPTERS, out_dir: str | None = None) -> DataFrame:
    """The English and Korean articles of every report by topic, each report also written as a text."""
    rows = _reports(spark, base_dir).select("report_id", "article_no", "title", "summary", text.strip_text("summary").alias("body"))
    known = language.detect_languages(rows, "body", language_model(spark, base_dir), ["report_id", "article_no"])
    found = store_table(chapters.digest_chapters(known.where(F.col("lang").isin("en", "ko")), chapters_most), "digest-chapters")
    files.export_texts(chapters.chapter_texts(found), "report_id", "text", _digest_names(spark, base_dir, found), out_dir or work_dir(spark, "digests"))
    return found


def _digest_names(spark, base_dir, digests):
    """File names for the digests of reports, by report_id; one per report file."""
    stems = _reports(spark, base_dir).join(digests.select("report_id"), "report_id", "left_semi").select("report_id", F.regexp_replace("file_name", "\\.csv$", ""))
    return {str(report): f"{report}/ai_overall_insights_{stem}.txt" for report, stem in stems.distinct().collect()}


# ------------------------------------------------------------------- exports

REPORT_FIELDS = ["pub_date", "pub_time", "title", "link", "summary", "source"]
EXPORT_COLUMNS = ["Date", "Time", "Title", "Link", "Summary", "Source"]


def weekly_report_export(spark: SparkSession, base_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write the weekly report as weekly_security_report_<date>.csv and read it back."""
    daily = _daily(spark, base_dir)
    as_of = as_of or reports.latest_collected_date(daily)
    rep = reports.weekly_report(daily, as_of)
    out = rep.select(
        "article_no", *[F.col(s).alias(d) for s, d in zip(REPORT_FIELDS, EXPORT_COLUMNS)]
    )
    folder = out_dir or work_dir(spark, "weekly_reports")
    path = files.export_csv_ordered(out, "article_no", EXPORT_COLUMNS, folder, f"weekly_security_report_{as_of}.csv")
    return files.read_export_csv(spark, path, EXPORT_COLUMNS)


def insights_export(spark: SparkSession, base_dir: str, summarizer=None, out_dir: str | None = None) -> DataFrame:
    """Write the insights of the latest report as a named CSV and read it back."""
    latest = _latest(spark, base_dir)
    stem = latest.select(F.regexp_replace("file_name", "\\.csv$", "")).first()[0]
    ins = insights.article_insights(latest, language_model(spark, base_dir), summarizer or briefs.CentralSentenceSummarizer())
    cols = ["title", "summary", "ai_insight", "url", "source"]
    folder = out_dir or work_dir(spark, "insights")
    path = files.export_csv_ordered(ins, "article_no", cols, folder, f"ai_insight_summary_{stem}_en_only.csv")
    return files.read_export_csv(spark, path, cols)


def digest_export(spark: SparkSession, base_dir: str, translator=None, generator=None, out_dir: str | None = None) -> DataFrame:
    """Write each stored report's digest as <report_id>/ai_overall_insights_<report>.txt."""
    digests = store_table(
        synthesize_digest(spark, base_dir, translator, generator).select("report_id", insights.digest_text(F.col("digest")).alias("text")),
        "digest-texts",
    )
    files.export_texts(digests, "report_id", "text", _digest_names(spark, base_dir, digests), out_dir or work_dir(spark, "digests"))
    return digests


# ------------------------------------------------------------------- storage


def daily_store_upsert(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the collection over all feed entries into the stored daily table.

    The stored table is copied to ``store_dir`` unless that holds a store already."""
    store = store_dir or work_dir(spark, "daily_store")
    if not tables.table_exists(spark, store):
        tables.replace_table(_daily(spark, base_dir), store, "collected_date")
    tables.upsert_daily(collection.collect_daily(_entries(spark, base_dir), _keywords(spark, base_dir)), store)
    return tables.read_table_version(spark, store, schemas.DAILY_ARTICLES)


def unified_store(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge stored, newly collected and archived articles into one daily store, a writer for each at the same time.

    For a key that several sources hold, the stored row wins, then the collected one."""
    imported = archive.archive_records(archive.read_archive(read_table(spark, base_dir, "news_files"))).where("kind = 'daily'")
    sources = {
        "stored": store_analytics.daily_store_compaction(_daily(spark, base_dir)),
        "collected": collection.collect_daily(_entries(spark, base_dir), _keywords(spark, base_dir)),
        "imported": imported.withColumnRenamed("file_date", "collected_date"),
    }
    store = store_dir or work_dir(spark, "unified_store")

    def merge(rank: int, origin: str) -> None:
        known = {"link": text.null_as_empty("link"), "origin": F.lit(origin), "rank": F.lit(rank)}
        rows = sources[origin]
        values = [known.get(f.name, F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.MERGED_ARTICLES]
        tables.merge_rows(rows.select(*values), store, origin, "collected_date")

    with ThreadPoolExecutor(len(sources)) as writers:
        list(writers.map(merge, range(len(sources)), sources))
    merged = tables.read_merges(spark, store, schemas.MERGED_ARTICLES, ["collected_date", "title", "link"], ["rank", "file_id", "row_no"])
    return merged.drop("rank", "file_id", "row_no")


def archive_search(spark: SparkSession, base_dir: str, most: int = 10, index_dir: str | None = None) -> DataFrame:
    """Add the stored articles to the search index and return the best matches for every keyword."""
    index = index_dir or work_dir(spark, "search_index")
    search.add_articles(_daily(spark, base_dir), index)
    return search.search(spark, index, _keywords(spark, base_dir), "keyword_id", "keyword", most)


def story_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries grouped into stories by shared link or title, transitively."""
    return feed_analytics.story_clusters(_entries(spark, base_dir))


def near_duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of links whose titles are nearly the same."""
    return feed_analytics.near_duplicate_titles(_entries(spark, base_dir))


def run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection run: entries, recent, relevant, stored, imputed."""
    return feed_analytics.run_stats(_entries(spark, base_dir), _keywords(spark, base_dir))


# ----------------------------------------------------------------- streaming


def streaming_daily_collection(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """The daily collection run as a stream over the entry table."""
    w = work or work_dir(spark, "streaming_daily_collection")
    return stream_jobs.streaming_daily_collection(
        spark, f"{base_dir}/feed_entries.parquet", _keywords(spark, base_dir), f"{w}/store", f"{w}/checkpoint"
    )


def streaming_keyword_counts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Hourly keyword counts as a stream, each delivered entry counted once."""
    w = work or work_dir(spark, "streaming_keyword_counts")
    return stream_jobs.streaming_keyword_counts(
        spark, f"{base_dir}/feed_entries.parquet", _keywords(spark, base_dir), f"{w}/counts", f"{w}/checkpoint"
    )


def streaming_feed_health(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Per-feed fetch health as a stateful stream over fetched documents."""
    w = work or work_dir(spark, "streaming_feed_health")
    return stream_jobs.streaming_feed_health(spark, f"{base_dir}/feed_docs.parquet", f"{w}/health", f"{w}/checkpoint")


def daily_store_backfill(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """The daily store rebuilt run by run from the entry history."""
    w = work or work_dir(spark, "daily_store_backfill")
    return stream_jobs.daily_store_backfill(spark, _entries(spark, base_dir), _keywords(spark, base_dir), f"{w}/store")
