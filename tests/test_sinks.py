"""File round trips and store merges."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same
from wirewatch import jobs, schemas
from wirewatch.sinks import files, tables


def test_named_csv_round_trip(spark):
    # Rows made up for the test: commas, quotes, line breaks, Hangul,
    # surrounding spaces, NULL and empty values.
    rows = [(2, "b,c", 'say "hi"', "line1\nline2\r\nline3"), (1, "랜섬웨어", None, ""), (3, "  padded  ", "x", "y")]
    df = spark.createDataFrame(rows, "n int, A string, B string, C string")
    out = tempfile.mkdtemp(prefix="wirewatch-test-")
    path = files.export_csv_ordered(df, "n", ["A", "B", "C"], out, "report.csv")
    raw = open(path, "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfA,B,C\n")
    back = files.read_export_csv(spark, path, ["A", "B", "C"]).orderBy("row_no").collect()
    assert [(r.row_no, r.A, r.B, r.C) for r in back] == [
        (1, "랜섬웨어", "", ""), (2, "b,c", 'say "hi"', "line1\nline2\r\nline3"), (3, "  padded  ", "x", "y")
    ]
    # Writing again replaces the file.
    files.export_csv_ordered(df.where("n = 1"), "n", ["A", "B", "C"], out, "report.csv")
    assert files.read_export_csv(spark, path, ["A", "B", "C"]).count() == 1


def test_empty_export_keeps_header(spark):
    df = spark.createDataFrame([], "n int, title string, url string")
    out = tempfile.mkdtemp(prefix="wirewatch-test-")
    path = files.export_csv_ordered(df, "n", ["title", "url"], out, "empty.csv")
    assert open(path, "rb").read().startswith(b"\xef\xbb\xbftitle,url")


def test_upsert_is_idempotent_and_stored_rows_win(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    store = os.path.join(tempfile.mkdtemp(prefix="wirewatch-test-"), "store")
    run = jobs.daily_collection(spark, base).drop("entry_id")
    first = tables.upsert_daily(run, store)
    assert first == {r["collected_date"]: r["count"] for r in run.groupBy("collected_date").count().collect()}
    assert tables.upsert_daily(run, store) == {}
    edited = run.withColumn("summary", F.lit("changed"))
    assert tables.upsert_daily(edited, store) == {}
    stored = tables.read_table_version(spark, store, schemas.DAILY_ARTICLES)
    assert stored.where(F.col("summary") == "changed").count() == 0
    assert tables.upsert_daily(run.limit(0), store) == {}


def test_collection_into_a_kept_store_adds_nothing_twice(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    store = os.path.join(tempfile.mkdtemp(prefix="wirewatch-test-"), "store")
    first = jobs.daily_collection(spark, base, store).toPandas()
    assert_same(jobs.daily_collection(spark, base, store).toPandas(), first)


def test_stopped_rewrite_leaves_the_store_as_it_was(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="wirewatch-test-"), "store")
    old = spark.createDataFrame([(1, "a"), (2, "b")], "day int, v string")
    tables.replace_table(old, store, "day")
    tables.replace_table(old.where("day = 1"), store, "day")
    # A write that stopped halfway has files, but no success marker.
    os.remove(os.path.join(store, "version=2", "_SUCCESS"))
    assert tables.read_table_version(spark, store, old.schema).count() == 2
    assert tables.replace_table(old.where("day = 2"), store, "day").collect() == [(2, "b")]


def test_report_replaces_the_earlier_one_of_its_date(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="wirewatch-test-"), "reports")
    # Reports made up for the test.
    rows = [("2026-09-01", 1, "old"), ("2026-09-01", 2, "old"), ("2026-09-02", 1, "kept")]
    columns = "CAST(d AS date) AS report_date, CAST(n AS bigint) AS article_no, '' AS pub_date, '' AS pub_time, t AS title, '' AS link, '' AS summary, '' AS source"
    reports = spark.createDataFrame(rows, "d string, n int, t string").selectExpr(*columns.split(", "))
    tables.write_reports(reports, store)
    tables.write_reports(reports.where("title = 'old' AND article_no = 1").withColumn("title", F.lit("new")), store)
    tables.write_reports(reports.limit(0), store)
    assert sorted(r.title for r in tables.read_reports(spark, store).collect()) == ["kept", "new"]


def test_diff_files_hold_what_entered_and_left(spark, data_dir):
    out = tempfile.mkdtemp(prefix="wirewatch-test-")
    diffs = jobs.report_diff_export(spark, f"{data_dir}/sf0.001", out)
    reports = jobs.report_backfill(spark, f"{data_dir}/sf0.001").toPandas()
    held = {d: set(zip(g.title.fillna("\0"), g.link)) for d, g in reports.groupby("report_date")}
    expected, before = set(), set()
    for day in sorted(held):
        expected |= {(day, "entered", *k) for k in held[day] - before} | {(day, "left", *k) for k in before - held[day]}
        before = held[day]
    got = [(r.report_date, r.change, "\0" if r.title is None else r.title, r.link) for r in diffs.collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    headings = ["Change", "Date", "Time", "Title", "Link", "Summary", "Source"]
    for day in held:
        path = f"{out}/weekly_security_report_{day}_diff.csv"
        assert open(path, "rb").read().startswith(b"\xef\xbb\xbfChange,Date,Time,Title,Link,Summary,Source\n")
        assert files.read_export_csv(spark, path, headings).count() == sum(g[0] == day for g in got)


def test_weekly_export_round_trips_report(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rep = jobs.weekly_report(spark, base).orderBy("article_no").collect()
    back = jobs.weekly_report_export(spark, base, out_dir=tempfile.mkdtemp(prefix="wirewatch-test-")).orderBy("row_no").collect()
    assert len(back) == len(rep)
    for r, b in zip(rep, back):
        assert (b.Date, b.Time, b.Title, b.Link, b.Summary, b.Source) == tuple(
            "" if v is None else v for v in (r.pub_date, r.pub_time, r.title, r.link, r.summary, r.source)
        )
