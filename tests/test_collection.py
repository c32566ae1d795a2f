"""Collection rules against the plain-Python restatement in brute.py."""

import datetime as dt

import pandas as pd
import pytest

import brute
from compare import assert_same
from wirewatch import jobs
from wirewatch.functions import dates, text
from pyspark.sql import functions as F


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalization_matches_brute(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    exp = brute.normalize(pd.read_parquet(f"{base}/feed_entries.parquet"))
    got = jobs.entry_normalization(spark, base).toPandas()
    cols = ["entry_id", "title", "link", "summary", "published_at", "date_imputed", "pub_date", "pub_time", "collected_date"]
    assert_same(got, exp, cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_collection_matches_brute(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    exp = brute.collect_daily(pd.read_parquet(f"{base}/feed_entries.parquet"), pd.read_parquet(f"{base}/keywords.parquet"))
    got = jobs.daily_collection(spark, base).toPandas()
    assert_same(got, exp, ["collected_date", "title", "link", "entry_id", "pub_date", "pub_time", "summary"])


def test_clean_text_edge_cases(spark):
    # Odd inputs made up for the test: markup, prose with angle brackets,
    # a tag broken by a line feed, NBSP and ideographic space.
    cases = [
        ("<p>x</p><p>y</p> &amp;", "xy &amp;"),
        ("1 < 2 and 3 > 2", "1 2"),
        ("a<b\nc>d", "a<b c>d"),
        ("a<b\rc>d", "ad"),
        ("a 　b", "a b"),
        (None, ""),
        ("  lots \t of\n\nspace  ", "lots of space"),
    ]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(cases)], "i int, s string")
    got = dict(df.select("i", text.clean_text("s").alias("c")).collect())
    assert [got[i] for i in range(len(cases))] == [e for _, e in cases]


def test_published_instant_forms(spark):
    utc = dt.timezone.utc
    cases = [
        ("Wed, 25 Jun 2025 00:30:00 GMT", dt.datetime(2025, 6, 25, 0, 30, tzinfo=utc)),
        ("25 Jun 2025 09:30:00 EST", dt.datetime(2025, 6, 25, 14, 30, tzinfo=utc)),
        ("Mon, 7 Sep 2026 15:16:42 EDT", dt.datetime(2026, 9, 7, 19, 16, 42, tzinfo=utc)),
        ("Tue, 13 Oct 2026 16:39:48 +0900", dt.datetime(2026, 10, 13, 7, 39, 48, tzinfo=utc)),
        ("2025-06-24T15:00:00Z", dt.datetime(2025, 6, 24, 15, 0, tzinfo=utc)),
        ("2026-11-07T14:30:31+09:00", dt.datetime(2026, 11, 7, 5, 30, 31, tzinfo=utc)),
        ("2025-06-25 09:30:00", dt.datetime(2025, 6, 25, 0, 30, tzinfo=utc)),
        ("2026-02-30 10:00:00", None),
        ("not a date", None),
        ("0000-00-00", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(cases)], "i int, s string")
    got = {r["i"]: r["p"] for r in df.select("i", dates.published_instant("s").alias("p")).collect()}
    for i, (_, expected) in enumerate(cases):
        value = got[i]
        if value is not None:
            value = value.astimezone(utc) if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        assert value == expected, cases[i]


def test_kst_calendar_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 6, 24, 15, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        r = df.select(dates.kst_date_str("t").alias("d"), dates.kst_time_str("t").alias("h"), dates.kst_date("t").alias("k")).first()
        assert (r["d"], r["h"], r["k"]) == ("2025-06-25", "00:00:00", dt.date(2025, 6, 25))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekly_report_numbering_is_dense(spark, data_dir):
    rep = jobs.weekly_report(spark, f"{data_dir}/sf0.01").toPandas()
    assert sorted(rep.article_no) == list(range(1, len(rep) + 1))
    assert not rep.duplicated(["title", "link"]).any()


def test_report_backfill_matches_single_reports(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    backfill = jobs.report_backfill(spark, base)
    last = backfill.agg(F.max("report_date")).first()[0]
    for day in [last, last - dt.timedelta(days=10)]:
        one = jobs.weekly_report(spark, base, as_of=day).toPandas()
        many = backfill.where(F.col("report_date") == F.lit(day)).toPandas()
        assert_same(many, one)
