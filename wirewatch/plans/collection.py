"""Daily collection: from feed entries to the deduplicated daily article store.

The chain is narrow (projections and filters that stay in one codegen stage)
up to the per-day first-arrival dedup, which is the only shuffle; the keyword
test is a broadcast semi join against the small keyword table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirewatch.functions import dates, text
from wirewatch.operators.keywords import any_keyword
from wirewatch.operators.ordering import first_per_key

RECENT_HOURS = 48

DAILY_OUTPUT = [
    "collected_date", "title", "link", "pub_date", "pub_time", "summary", "source",
    "fetched_at", "feed_idx", "entry_idx", "entry_id", "date_imputed",
]


def normalize_entries(entries: DataFrame, id_col: str = "entry_id") -> DataFrame:
    """One normalized row per entry, none dropped.

    Adds cleaned ``title``/``summary``, ``link`` with NULL as '', the resolved
    ``published_at`` (falling back to ``fetched_at``), ``date_imputed``, the
    KST ``pub_date``/``pub_time`` strings and the KST ``collected_date``.
    """
    published_at, imputed = dates.resolve_published(F.col("published"), F.col("fetched_at"))
    return entries.select(
        id_col,
        "fetched_at",
        "feed_idx",
        "entry_idx",
        "feed_url",
        text.clean_text("title").alias("title"),
        text.null_as_empty("link").alias("link"),
        text.clean_text("summary").alias("summary"),
        published_at.alias("published_at"),
        imputed.alias("date_imputed"),
    ).select(
        "*",
        dates.kst_date_str("published_at").alias("pub_date"),
        dates.kst_time_str("published_at").alias("pub_time"),
        dates.kst_date("fetched_at").alias("collected_date"),
    )


def is_recent(hours: int = RECENT_HOURS):
    """Published no earlier than ``hours`` before the fetch (inclusive, no upper
    bound, so future and imputed dates pass)."""
    return F.col("published_at") >= F.col("fetched_at") - F.expr(f"INTERVAL {int(hours)} HOURS")


def with_match_text(df: DataFrame) -> DataFrame:
    """Adds ``match_text`` = lower(title ' ' summary) of already-cleaned text."""
    return df.withColumn("match_text", text.match_text("title", "summary"))


def relevant_recent(normalized: DataFrame, keywords: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Recent rows whose cleaned text holds at least one keyword."""
    recent = with_match_text(normalized.where(is_recent(hours)))
    return any_keyword(recent, "match_text", keywords).drop("match_text")


def collect_daily(entries: DataFrame, keywords: DataFrame, id_col: str = "entry_id", hours: int = RECENT_HOURS) -> DataFrame:
    """The daily article store built from feed entries.

    Recent, relevant rows; per (collected_date, cleaned title, link) the first
    row in arrival order (fetched_at, feed_idx, entry_idx, id) survives.
    Titles compare exactly: case and inner spaces matter.
    """
    return first_arrivals(relevant_recent(normalize_entries(entries, id_col), keywords, hours), id_col)


def first_arrivals(kept: DataFrame, id_col: str = "entry_id") -> DataFrame:
    """The first of ``kept`` per day, title and link, with the columns of the daily store."""
    first = first_per_key(
        kept,
        ["collected_date", "title", "link"],
        [F.col("fetched_at"), F.col("feed_idx"), F.col("entry_idx"), F.col(id_col)],
    )
    cols = [c if c != "entry_id" else id_col for c in DAILY_OUTPUT]
    return first.select(*[F.col("feed_url").alias("source") if c == "source" else F.col(c) for c in cols])
