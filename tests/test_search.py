"""Article search against a plain Python ranking."""

import math
import re
from collections import Counter

from wirewatch import jobs, schemas
from wirewatch.plans import search
from wirewatch.sources.tables import read_table

ARRIVAL = ["collected_date", "fetched_at", "feed_idx", "entry_idx", "pub_date", "pub_time", "summary", "source"]


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def ranked(articles, keywords, most=10):
    first = {}
    for r in sorted(articles, key=lambda r: [(r[c] is not None, r[c]) for c in ARRIVAL]):
        first.setdefault((r["title"] or "", r["link"] or ""), words(f"{r['title'] or ''} {r['summary'] or ''}"))
    counts = {key: Counter(w) for key, w in first.items()}
    mean = sum(map(len, first.values())) / max(len(first), 1)
    holding = Counter(w for c in counts.values() for w in c)
    out = {}
    for k in keywords:
        asked = set(words(k["keyword"]))
        hits = []
        for key, c in counts.items():
            if asked & set(c):
                score = sum(
                    math.log(1 + (len(first) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * c.total() / mean)
                    for w in asked if c[w]
                )
                hits.append((-round(score, 9), *key))
        for rank, (score, title, link) in enumerate(sorted(hits)[:most], 1):
            out[k["keyword_id"], rank] = (title, link, round(-score, 6))
    return out


def result(rows):
    return {(r["keyword_id"], r["rank"]): (r.title, r.link, round(r.score, 6)) for r in rows.collect()}


def test_best_matches_of_the_stored_articles(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = f"{data_dir}/{folder}"
        got = jobs.archive_search(spark, base)
        assert got.columns == ["keyword_id", "rank", "title", "link", "score"]
        expected = ranked(read_table(spark, base, "daily_articles").collect(), read_table(spark, base, "keywords").collect())
        assert expected and result(got) == expected
        assert got.count() == len(expected)


def article(day, title, link, summary):
    return (f"2026-09-{day:02d}", title, link, summary)


def test_later_articles_join_the_index(spark, tmp_path):
    def table(rows):
        few = spark.createDataFrame(rows, "day string, title string, link string, summary string")
        known = {"collected_date": "to_date(day)", "title": "title", "link": "link", "summary": "summary"}
        return few.selectExpr(*[f"cast({known.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.DAILY_ARTICLES])

    old = [article(1, "Bank breach", "a", "breach of a bank"), article(1, "Bank breach", "a", "breach of a bank"), article(2, None, None, None)]
    new = [article(3, "Bank breach", "a", "changed later"), article(3, "은행 breach", None, "x" * 50_000), article(4, "B", "b", "bank"), article(4, "A", "b", "bank")]
    keywords = spark.createDataFrame([(1, "BREACH bank, breach"), (2, None), (3, "absent"), (4, "은행"), (5, "")], "keyword_id long, keyword string")
    index = str(tmp_path / "index")
    assert result(search.search(spark, index, keywords, "keyword_id", "keyword")) == {}
    search.add_articles(table(old), index)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "index").rglob("*.parquet")}
    for batch in (new, new, []):
        search.add_articles(table(batch), index)
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    for most in (10, 2):
        got = result(search.search(spark, index, keywords, "keyword_id", "keyword", most))
        assert got == ranked(table(old + new).collect(), keywords.collect(), most)
