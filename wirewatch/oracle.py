"""SQL restatements of the jobs whose result is exactly defined.

Each statement runs in DuckDB over the stored tables registered as views
under their own names; tests compare it with the Spark job. The statements
live beside the plans they restate.
"""

from __future__ import annotations

from wirewatch.plans import feed_analytics, reports


def oracle_queries() -> dict[str, str]:
    return {
        "domestic_feed_flags": feed_analytics.DOMESTIC_FEED_FLAGS_SQL,
        "listing_lifetime": feed_analytics.LISTING_LIFETIME_SQL,
        "feed_overlap": feed_analytics.FEED_OVERLAP_SQL,
        "cross_feed_duplicates": feed_analytics.CROSS_FEED_DUPLICATES_SQL,
        "syndicated_links": feed_analytics.SYNDICATED_LINKS_SQL,
        "daily_window_read": reports.DAILY_WINDOW_SQL,
        "weekly_report": reports.WEEKLY_REPORT_SQL,
        "top_articles": reports.TOP_ARTICLES_SQL,
        "latest_report": reports.LATEST_REPORT_SQL,
    }
