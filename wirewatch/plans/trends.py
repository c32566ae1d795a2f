"""Trends of the weekly news: what the articles of a week are about, and how that moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirewatch.functions import text

WORD_RE = r"[\p{L}][\p{L}\p{Nd}]+"


def report_trends(daily: DataFrame, min_articles: int = 3) -> DataFrame:
    """Per Monday-start week and trend: its articles, those of the week before, and its state.

    An article joins the trend named by the one word of its title that stands out most
    in its week: the word's articles there, weighted by how rare it is in the whole
    store. Trends under ``min_articles`` are no trends. The state is 'new', 'growing',
    'steady' or 'fading'; a trend that ends has a last row with no articles."""
    week = F.date_trunc("week", "collected_date").cast("date").alias("week_start")
    articles = daily.select(week, F.coalesce("title", F.lit("")).alias("title"), text.null_as_empty("link").alias("link")).distinct()
    words = articles.select("*", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD_RE), 0))).alias("trend"))
    weekly = words.groupBy("week_start", "trend").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_articles)
    overall = words.groupBy("trend").agg(F.count(F.lit(1)).alias("n_all"))
    total = articles.count()
    weight = F.col("n") * F.log(F.lit(total + 1) / F.col("n_all"))
    weighted = weekly.join(overall, "trend").select("week_start", "trend", weight.alias("weight"))
    named = words.join(weighted, ["week_start", "trend"]).groupBy("week_start", "title", "link").agg(
        F.max_by("trend", F.struct("weight", "trend")).alias("trend")
    )
    counts = named.groupBy("week_start", "trend").agg(F.count(F.lit(1)).alias("articles")).where(F.col("articles") >= min_articles)
    last_week = articles.agg(F.max("week_start")).first()[0]
    # Each week's count also shows up in the next week, as the one before.
    later = counts.select(F.date_add("week_start", 7).alias("week_start"), "trend", F.lit(0).cast("long").alias("articles"), F.col("articles").alias("before"))
    both = counts.withColumn("before", F.lit(0).cast("long")).unionByName(later.where(F.col("week_start") <= F.lit(last_week)))
    moves = both.groupBy("week_start", "trend").agg(F.sum("articles").alias("articles"), F.sum("before").alias("articles_before"))
    first = F.min("week_start").over(Window.partitionBy("trend"))
    change = F.col("articles") - F.col("articles_before")
    state = F.when(F.col("week_start") == first, "new").when(change > 0, "growing").when(change < 0, "fading").otherwise("steady")
    return moves.select("week_start", "trend", "articles", "articles_before", state.alias("state"))
