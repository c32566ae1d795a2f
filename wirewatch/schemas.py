"""Declared schemas of the stored tables.

Readers pass these explicitly so a drifting file never changes a column type
silently, and so Parquet scans prune to the columns a job asks for.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FEEDS = _schema(
    ("feed_idx", LongType()), ("feed_url", StringType()), ("feed_name", StringType()),
    ("format", StringType()), ("added_at", TimestampType()), ("active", BooleanType()),
)

KEYWORDS = _schema(
    ("keyword_id", LongType()), ("keyword", StringType()), ("lang", StringType()),
    ("added_at", TimestampType()),
)

FEED_DOCS = _schema(
    ("doc_id", LongType()), ("feed_idx", LongType()), ("feed_url", StringType()),
    ("fetched_at", TimestampType()), ("http_status", IntegerType()),
    ("content_type", StringType()), ("body", StringType()), ("error", StringType()),
)

FEED_ENTRIES = _schema(
    ("entry_id", LongType()), ("fetched_at", TimestampType()), ("feed_idx", LongType()),
    ("entry_idx", LongType()), ("feed_url", StringType()), ("title", StringType()),
    ("link", StringType()), ("summary", StringType()), ("published", StringType()),
)

ENTRY_LANGS = _schema(("entry_id", LongType()), ("lang", StringType()))

DAILY_ARTICLES = _schema(
    ("collected_date", DateType()), ("pub_date", StringType()), ("pub_time", StringType()),
    ("title", StringType()), ("link", StringType()), ("summary", StringType()),
    ("source", StringType()), ("fetched_at", TimestampType()), ("feed_idx", LongType()),
    ("entry_idx", LongType()), ("date_imputed", BooleanType()),
)

WEEKLY_REPORTS = _schema(
    ("report_id", LongType()), ("report_date", DateType()), ("file_name", StringType()),
    ("modified_at", TimestampType()), ("article_no", LongType()), ("pub_date", StringType()),
    ("pub_time", StringType()), ("title", StringType()), ("link", StringType()),
    ("summary", StringType()), ("source", StringType()),
)

NEWS_FILES = _schema(
    ("file_id", LongType()), ("file_name", StringType()), ("modified_at", TimestampType()), ("body", StringType()),
)

REPORT_LANGS = _schema(("report_id", LongType()), ("article_no", LongType()), ("lang", StringType()))

TRANSLATIONS = _schema(("pair_id", LongType()), ("ko", StringType()), ("en", StringType()))

# The daily store as collection writes it, with the entry each row came from.
COLLECTED_ARTICLES = _schema(
    ("collected_date", DateType()), ("title", StringType()), ("link", StringType()), ("pub_date", StringType()),
    ("pub_time", StringType()), ("summary", StringType()), ("source", StringType()), ("fetched_at", TimestampType()),
    ("feed_idx", LongType()), ("entry_idx", LongType()), ("entry_id", LongType()), ("date_imputed", BooleanType()),
)

# The daily store that several sources are merged into. Of rows with one key the smallest rank wins.
MERGED_ARTICLES = _schema(
    ("collected_date", DateType()), ("title", StringType()), ("link", StringType()), ("pub_date", StringType()),
    ("pub_time", StringType()), ("summary", StringType()), ("source", StringType()), ("origin", StringType()),
    ("rank", IntegerType()), ("file_id", LongType()), ("row_no", LongType()),
)

# Weekly reports as the report job stores them.
STORED_REPORTS = _schema(
    ("report_date", DateType()), ("article_no", LongType()), ("pub_date", StringType()), ("pub_time", StringType()),
    ("title", StringType()), ("link", StringType()), ("summary", StringType()), ("source", StringType()),
)

# What a server said about the version of a feed's document that was downloaded last.
FEED_VERSIONS = _schema(("feed_url", StringType()), ("etag", StringType()), ("last_modified", StringType()))

# What the streaming jobs store per batch.
HOURLY_COUNTS = _schema(("keyword_id", LongType()), ("hour_start", TimestampType()), ("entries", LongType()))
BATCH_HEALTH = _schema(
    ("batch_id", LongType()), ("feed_idx", LongType()), ("fetches", LongType()), ("failed", LongType()),
    ("trailing", LongType()), ("last_ok_at", TimestampType()),
)

TABLES = {
    "feeds": FEEDS,
    "keywords": KEYWORDS,
    "feed_docs": FEED_DOCS,
    "feed_entries": FEED_ENTRIES,
    "entry_langs": ENTRY_LANGS,
    "daily_articles": DAILY_ARTICLES,
    "weekly_reports": WEEKLY_REPORTS,
    "news_files": NEWS_FILES,
    "report_langs": REPORT_LANGS,
    "translations": TRANSLATIONS,
}

# The word index over articles: a row per document and word, and one without a word per document.
SEARCH_INDEX = _schema(
    ("word", StringType()), ("doc", BinaryType()), ("times", LongType()), ("length", LongType()),
    ("title", StringType()), ("link", StringType()), ("folder", IntegerType()),
)
