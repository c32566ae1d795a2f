"""The check of archived insights against plain Python. The insights in the second test are made up for it."""

import csv
import io
import re

from wirewatch import jobs
from wirewatch.sources.tables import read_table


def figures(text):
    return {f.lower().strip(".,-") for f in re.findall("[A-Za-z0-9.,-]+", text) if re.search("[0-9]", f)}


def test_archived_insights(spark, data_dir):
    for scale in ("sf0.01", "sf0.1", "odd"):
        base = f"{data_dir}/{scale}"
        expected = {}
        for f in read_table(spark, base, "news_files").collect():
            if f.file_name.startswith("ai_insight_summary_") and f.body:
                for i, r in enumerate(csv.DictReader(io.StringIO(f.body.removeprefix("﻿"), newline="")), 1):
                    said = r["ai_insight"]
                    new = sorted(figures(said) - figures(r["title"]) - figures(r["summary"]))
                    status = "failed" if said.startswith("(Insight extraction failed:") else "missing" if not said.strip() else "unsupported" if new else "ok"
                    expected[f.file_id, i] = (r["title"], r["url"], status, new if status == "unsupported" else [])
        got = {(r.file_id, r.row_no): tuple(r[2:]) for r in jobs.insight_fact_check(spark, base).collect()}
        assert got == expected
