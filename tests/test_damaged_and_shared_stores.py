"""Stores with damaged days, several writers at once, changed training texts. All rows are made up for these tests."""

import datetime as dt
import os
import random
import re
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from wirewatch import jobs, schemas
from wirewatch.plans import  reports
from wirewatch.sinks import tables
from wirewatch.sources.tables import read_table

DAYS = [dt.date(2026, 11, d) for d in range(1, 13)]


@pytest.fixture
def day_folders(spark, tmp_path):
    """A daily table of 12 days, two files each, with one file of a day cut off, one overwritten and one day without rows."""
    rows = [(d, "2026-11-01", "10:00:00", f"title {d} {i}", f"l{i}", "s" * 50, "src", None, i, i, False) for d in DAYS for i in range(400)]
    path = str(tmp_path / "daily_articles.parquet")
    daily = spark.createDataFrame(rows, schemas.DAILY_ARTICLES)
    daily.repartition(2, "entry_idx").write.partitionBy("collected_date").parquet(path)
    files = lambda day: sorted(os.path.join(f"{path}/collected_date={day}", f) for f in os.listdir(f"{path}/collected_date={day}") if f.endswith(".parquet"))
    with open(files(DAYS[7])[0], "r+b") as f:
        f.truncate(os.path.getsize(f.name) // 2)
    with open(files(DAYS[9])[1], "r+b") as f:  # its footer is whole
        f.seek(4)
        f.write(b"\xff" * 2_000)
    daily.where("false").drop("collected_date").coalesce(1).write.parquet(f"{path}/collected_date={DAYS[10]}/more")
    (empty,) = [f for f in os.listdir(f"{path}/collected_date={DAYS[10]}/more") if f.endswith(".parquet")]
    shutil.copy(f"{path}/collected_date={DAYS[10]}/more/{empty}", f"{path}/collected_date={DAYS[10]}/{empty}")
    shutil.rmtree(f"{path}/collected_date={DAYS[10]}/more")
    with open(files(DAYS[0])[0], "wb") as f:  # before the window
        f.write(b"no table")
    return str(tmp_path)


def test_unreadable_days_are_skipped_and_listed(spark, day_folders):
    skipped = f"{day_folders}/skipped"
    got = jobs.daily_window_read(spark, day_folders, DAYS[11], skipped_dir=skipped).groupBy("collected_date").count().collect()
    sound = [d for i, d in enumerate(DAYS) if i >= 4 and i not in (7, 9)]
    assert {r.collected_date: r["count"] for r in got} == dict.fromkeys(sound, 400)
    listed = tables.read_table_version(spark, skipped, spark.createDataFrame([], "collected_date date, file string").schema).collect()
    assert sorted(r.collected_date for r in listed) == [DAYS[7], DAYS[9]]
    report = jobs.weekly_report(spark, day_folders, out_dir=f"{day_folders}/reports")
    assert report.count() == 400 * len(sound)


def test_a_sound_table_is_read_as_it_is(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/sf0.01", "daily_articles")
    expected = reports.in_window(daily, reports.latest_collected_date(daily)).toPandas()
    assert_same(jobs.daily_window_read(spark, f"{data_dir}/sf0.01").toPandas(), expected)


def test_writers_at_once_lose_and_repeat_nothing(spark, tmp_path):
    store, draw = str(tmp_path / "store"), random.Random(3)
    day, keys = DAYS[0], range(300)
    row = lambda key, rank: (day, f"t{key}", f"l{key}", None, None, f"from {rank}", None, str(rank), rank, None, key)
    shares = {rank: [k for k in keys if draw.random() < 0.6] for rank in range(4)}

    def merge(rank):
        tables.merge_rows(spark.createDataFrame([row(k, rank) for k in shares[rank]], schemas.MERGED_ARTICLES), store, str(rank), "collected_date")

    def read():
        rows = tables.read_merges(spark, store, schemas.MERGED_ARTICLES, ["collected_date", "title", "link"], ["rank"]).collect()
        assert len(rows) == len({r.title for r in rows})
        return {r.row_no: r.rank for r in rows}

    with ThreadPoolExecutor(6) as writers:  # two of the merges are under way twice
        list(writers.map(merge, [3, 1, 0, 2, 1, 3]))
    expected = {k: min(r for r in shares if k in shares[r]) for k in keys if any(k in s for s in shares.values())}
    assert read() == expected
    # A merge that stopped halfway has no marker yet.
    (version,) = os.listdir(f"{store}/merge=0")[:1]
    os.rename(f"{store}/merge=0/{version}/_SUCCESS", f"{store}/merge=0/{version}/_temporary")
    assert read() == {k: min(r for r in shares if r and k in shares[r]) for k in keys if any(k in shares[r] for r in (1, 2, 3))}
    merge(0)
    merge(2)
    assert read() == expected


def test_unified_store_keeps_the_first_source_per_key(spark, data_dir, tmp_path):
    for scale in ("sf0.01", "odd"):
        base = f"{data_dir}/{scale}"
        expected = {}
        for r in jobs.daily_store_compaction(spark, base).collect():
            expected[r.collected_date, r.title, r.link or ""] = ("stored", r.pub_date, r.pub_time, r.summary, r.source)
        for r in jobs.daily_collection(spark, base).collect():
            expected.setdefault((r.collected_date, r.title, r.link or ""), ("collected", r.pub_date, r.pub_time, r.summary, r.source))
        for r in sorted(jobs.csv_archive_import(spark, base).where("kind = 'daily'").collect(), key=lambda r: (r.file_id, r.row_no)):
            expected.setdefault((r.file_date, r.title, r.link or ""), ("imported", r.pub_date, r.pub_time, r.summary, r.source))
        store = str(tmp_path / scale)
        for _ in range(2):
            got = jobs.unified_store(spark, base, store).collect()
            assert len(got) == len(expected)
            assert {(r.collected_date, r.title, r.link): (r.origin, r.pub_date, r.pub_time, r.summary, r.source) for r in got} == expected
        assert len({v[0] for v in expected.values()}) == 3


def test_new_texts_lead_to_a_new_language_model(spark, tmp_path):
    def write(word):
        texts = [(i, None, 0, i, "u", "t", f"l{i}", f"{word} " * 12, None) for i in range(20)]
        spark.createDataFrame(texts, schemas.FEED_ENTRIES).write.mode("overwrite").parquet(f"{tmp_path}/feed_entries.parquet")

    spark.createDataFrame([(i, "en") for i in range(20)], schemas.ENTRY_LANGS).write.parquet(f"{tmp_path}/entry_langs.parquet")
    for word in ("harbour", "station"):
        write(word)
        assert jobs.language_model(spark, str(tmp_path)).where(F.col("token") == word).count() == 1
