"""Weekly report consolidation and the report-side views.

A report for date D is built from collection days D-7..D (eight days, both
ends included). Duplicate (title, link) pairs keep the first *collected* copy,
even when a later copy is newer; then rows run newest first by the stored
publication date and time, with unreadable dates last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirewatch.functions import dates, text
from wirewatch.operators.ordering import first_per_key, number_rows

REPORT_DAYS = 7
TOP_N = 6
MIN_BODY_CHARS = 30

INSIGHT_INSTRUCTION = (
    "Based on the news summary above, state the emerging cybersecurity trend in two concise sentences."
)

# Arrival order of stored daily rows; NULLs sort first.
STORE_ARRIVAL = ["collected_date", "fetched_at", "feed_idx", "entry_idx", "pub_date", "pub_time", "summary", "source"]


def latest_collected_date(daily: DataFrame):
    return daily.agg(F.max("collected_date")).first()[0]


def in_window(daily: DataFrame, as_of, days: int = REPORT_DAYS) -> DataFrame:
    """Rows collected on as_of - days .. as_of. The bounds are literals, so the
    filter reaches the scan (and prunes partitions of a partitioned store)."""
    return daily.where(F.col("collected_date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))


def consolidate(rows: DataFrame, arrival: list[str] | None = None) -> DataFrame:
    """First-collected copy per (title, link with NULL as '')."""
    arrival = arrival or STORE_ARRIVAL
    keyed = rows.withColumn("link", text.null_as_empty("link"))
    return first_per_key(keyed, ["title", "link"], [F.col(c).asc_nulls_first() for c in arrival])


def newest_first_order(arrival: list[str] | None = None) -> list[Column]:
    """Report order: publication time descending with NULL last, then arrival,
    then title and link so the order is total."""
    arrival = arrival or STORE_ARRIVAL
    return (
        [F.col("_ts").desc_nulls_last()]
        + [F.col(c).asc_nulls_first() for c in arrival]
        + [F.col("title").asc_nulls_first(), F.col("link").asc_nulls_first()]
    )


def weekly_report(daily: DataFrame, as_of, days: int = REPORT_DAYS, arrival: list[str] | None = None) -> DataFrame:
    """The consolidated weekly report for ``as_of``; empty when the window is."""
    kept = consolidate(in_window(daily, as_of, days), arrival)
    kept = kept.withColumn("_ts", dates.article_time("pub_date", "pub_time")).withColumn(
        "report_date", F.lit(as_of).cast("date")
    )
    numbered = number_rows(kept, newest_first_order(arrival), by=["report_date"])
    return numbered.select(
        "report_date", "article_no", "pub_date", "pub_time", "title", "link", "summary", "source"
    )


def report_articles(daily: DataFrame, days: int = REPORT_DAYS, arrival: list[str] | None = None) -> DataFrame:
    """The articles of the weekly report of every date from the first to the last
    collection day.

    Each stored row is fanned out to the (at most days + 1) report dates whose
    window holds it, which turns every report into an independent group of
    one shuffle instead of one job per date.
    """
    hi = latest_collected_date(daily)
    fanned = (
        daily.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .withColumn("report_date", F.date_add("collected_date", F.col("_k")))
        .where(F.col("report_date") <= F.lit(hi).cast("date"))
        .drop("_k")
        .withColumn("link", text.null_as_empty("link"))
    )
    return first_per_key(fanned, ["report_date", "title", "link"], [F.col(c).asc_nulls_first() for c in arrival or STORE_ARRIVAL])


def report_backfill(daily: DataFrame, days: int = REPORT_DAYS, arrival: list[str] | None = None) -> DataFrame:
    """The weekly report of every date of the history, as a daily scheduler would have written them."""
    kept = report_articles(daily, days, arrival).withColumn("_ts", dates.article_time("pub_date", "pub_time"))
    numbered = number_rows(kept, newest_first_order(arrival), by=["report_date"])
    return numbered.select(
        "report_date", "article_no", "pub_date", "pub_time", "title", "link", "summary", "source"
    )


def report_diffs(reports: DataFrame) -> DataFrame:
    """Per report date, the articles that entered since the report before it, and those that left.

    Articles are the same if title and link are equal. In the first report all entered."""
    days = reports.select("report_date").distinct()
    # One row per report: this window is as long as there are days.
    following = days.withColumn("next_date", F.lead("report_date").over(Window.orderBy("report_date")))
    fields = ["pub_date", "pub_time", "title", "link", "summary", "source"]
    old = reports.join(F.broadcast(following.where("next_date IS NOT NULL")), "report_date").select(
        F.col("next_date").alias("report_date"), F.lit("left").alias("change"), *fields
    )
    both = reports.select("report_date", F.lit("entered").alias("change"), *fields).unionByName(old)
    once = both.groupBy("report_date", "title", "link").agg(
        F.count(F.lit(1)).alias("n"), F.first(F.struct("change", "pub_date", "pub_time", "summary", "source")).alias("r")
    ).where("n = 1")
    return once.select("report_date", "r.change", "r.pub_date", "r.pub_time", "title", "link", "r.summary", "r.source")


def top_articles(reports: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` rows of every report, before any filter."""
    return reports.where(F.col("article_no") <= n)


def insight_candidates(reports: DataFrame, n: int = TOP_N, min_chars: int = MIN_BODY_CHARS) -> DataFrame:
    """Rows that reach the summarizer before language detection: the first
    ``n`` rows of each report whose stripped body has ``min_chars`` or more."""
    top = top_articles(reports, n).select(
        "report_id",
        "article_no",
        text.strip_text("title").alias("title"),
        text.strip_text("summary").alias("summary"),
        F.col("link").alias("url"),
        "source",
    )
    return top.where(F.length("summary") >= min_chars)


def insight_prompt(title, body, instruction: str = INSIGHT_INSTRUCTION) -> Column:
    """Labelled title, labelled body and the trend request, separated by blank lines."""
    return F.concat(
        F.lit("Title: "), text.null_as_empty(title), F.lit("\n\nBody: "), text.null_as_empty(body),
        F.lit("\n\n" + instruction),
    )


def insight_prompts(reports: DataFrame, instruction: str = INSIGHT_INSTRUCTION) -> DataFrame:
    cand = insight_candidates(reports)
    return cand.select("report_id", "article_no", insight_prompt("title", "summary", instruction).alias("prompt"))


def latest_report_id(reports: DataFrame, exclude_prefix: str = "ai_insight_summary_") -> DataFrame:
    """One-row frame naming the most recently modified report file.

    Ties go to the greatest file name, then the greatest report_id. The pick is
    an aggregate (max_by over a struct), so it never gathers file rows."""
    files = reports.where(~F.col("file_name").startswith(exclude_prefix)).select(
        "report_id", "file_name", "modified_at"
    )
    return files.agg(
        F.max_by("report_id", F.struct("modified_at", "file_name", "report_id")).alias("report_id")
    ).where(F.col("report_id").isNotNull())


def latest_report(reports: DataFrame, exclude_prefix: str = "ai_insight_summary_") -> DataFrame:
    """All rows of the latest report file; raises when no file qualifies."""
    pick = latest_report_id(reports, exclude_prefix)
    chosen = pick.first()
    if chosen is None:
        raise FileNotFoundError("no weekly report file found (only insight outputs or nothing)")
    return reports.where(F.col("report_id") == F.lit(chosen["report_id"]))


def digest_candidates(latest: DataFrame, min_chars: int = MIN_BODY_CHARS) -> DataFrame:
    """Rows of a report that reach the digest stage, keeping original numbers."""
    rows = latest.select(
        "article_no",
        text.strip_text("title").alias("title"),
        text.strip_text("summary").alias("body"),
        "source",
    )
    return rows.where(F.length("body") >= min_chars)


# SQL restatements (DuckDB dialect, tables registered as views) used to test
# the jobs above.

DAILY_WINDOW_SQL = """
SELECT a.* FROM daily_articles a, (SELECT max(collected_date) AS m FROM daily_articles) d
WHERE a.collected_date BETWEEN d.m - 7 AND d.m
"""

WEEKLY_REPORT_SQL = """
WITH d AS (SELECT max(collected_date) AS m FROM daily_articles),
w AS (SELECT a.*, coalesce(a.link, '') AS lk FROM daily_articles a, d WHERE collected_date BETWEEN d.m - 7 AND d.m),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, lk ORDER BY collected_date NULLS FIRST,
             fetched_at NULLS FIRST, feed_idx NULLS FIRST, entry_idx NULLS FIRST, pub_date NULLS FIRST,
             pub_time NULLS FIRST, summary NULLS FIRST, source NULLS FIRST) AS rn FROM w) WHERE rn = 1),
t AS (SELECT *, CASE WHEN regexp_full_match(pub_date || ' ' || pub_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                     THEN try_strptime(pub_date || ' ' || pub_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM k)
SELECT (SELECT m FROM d) AS report_date,
       row_number() OVER (ORDER BY ts DESC NULLS LAST, collected_date NULLS FIRST, fetched_at NULLS FIRST,
                          feed_idx NULLS FIRST, entry_idx NULLS FIRST, pub_date NULLS FIRST, pub_time NULLS FIRST,
                          summary NULLS FIRST, source NULLS FIRST, title NULLS FIRST, lk NULLS FIRST) AS article_no,
       pub_date, pub_time, title, lk AS link, summary, source
FROM t
"""

TOP_ARTICLES_SQL = """
SELECT report_id, article_no, title, link, summary, source FROM weekly_reports WHERE article_no <= 6
"""

LATEST_REPORT_SQL = """
SELECT * FROM weekly_reports WHERE report_id = (
  SELECT report_id FROM (SELECT DISTINCT report_id, file_name, modified_at FROM weekly_reports
                         WHERE NOT starts_with(file_name, 'ai_insight_summary_'))
  ORDER BY modified_at DESC, file_name DESC, report_id DESC LIMIT 1)
"""
