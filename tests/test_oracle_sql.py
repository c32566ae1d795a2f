"""Spark jobs against their SQL restatements, run in DuckDB over the same tables."""

import duckdb
import pytest

from compare import assert_same
from wirewatch import jobs
from wirewatch.oracle import oracle_queries

TABLES = ["feeds", "keywords", "feed_docs", "feed_entries", "entry_langs", "daily_articles", "weekly_reports"]


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, data_dir, scale, name):
    base = f"{data_dir}/{scale}"
    expected = duck(base).sql(oracle_queries()[name]).df()
    got = getattr(jobs, name)(spark, base).toPandas()
    assert_same(got, expected, list(expected.columns))
