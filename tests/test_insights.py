"""Insight and digest jobs with backends that count their calls or fail."""

import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle

from wirewatch import jobs
from wirewatch.sources.tables import read_table


# Workers cannot import the test folder.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture
def rows(spark):
    """Reports made up for the test: 1 is small, 2 large, 3 empty."""
    body = "x" * 150
    articles = [(1, 1, "one", body)] + [(2, n, f"art{n}", body) for n in range(1, 21)]
    keys = spark.createDataFrame([(1,), (2,), (3,)], "report_id bigint")
    return keys, spark.createDataFrame(articles, "report_id bigint, article_no bigint, title string, body_en string")


def test_audit_says_what_became_of_every_row(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    stored = {(r.report_id, r.article_no): (r.summary or "").strip() for r in read_table(spark, base, "weekly_reports").collect()}
    got = {(r.report_id, r.article_no): r for r in jobs.analysis_audit(spark, base).collect()}
    assert set(got) == set(stored)
    for key, row in got.items():
        short = len(stored[key]) < 30
        expected = "not reviewed" if key[1] > 6 else "too short" if short else "summarized" if row.lang == "en" else "other language"
        assert row.outcome == expected and (not short or row.lang == "unknown")
    labels = [r for r in read_table(spark, base, "report_langs").where("article_no % 2 = 1").collect()]
    right = [got[r.report_id, r.article_no].lang == r.lang for r in labels]
    assert sum(right) >= 0.95 * len(right)
