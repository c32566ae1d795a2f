"""Import of CSV files into the stores."""

import csv
import io
import tempfile

from wirewatch import jobs
from wirewatch.sinks import tables
from wirewatch.sources.tables import read_table


def test_import_fills_both_stores_once(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    work = tempfile.mkdtemp(prefix="wirewatch-test-")
    folders = dict(store_dir=f"{work}/store", report_dir=f"{work}/reports", skipped_dir=f"{work}/skipped")
    records = jobs.csv_archive_import(spark, base, **folders)
    stored = tables.read_table_version(spark, f"{work}/store", read_table(spark, base, "daily_articles").schema).count()
    assert stored == records.where("kind = 'daily'").count() > 0
    jobs.csv_archive_import(spark, base, **folders)
    assert tables.read_table_version(spark, f"{work}/store", read_table(spark, base, "daily_articles").schema).count() == stored
    assert tables.read_reports(spark, f"{work}/reports").groupBy("report_date", "article_no").count().where("count > 1").count() == 0
