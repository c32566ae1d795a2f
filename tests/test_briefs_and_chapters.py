"""Briefs, digest chapters and the glossary. All articles below are made up for these tests."""

import os
import re
import tempfile
from itertools import combinations

from wirewatch import jobs
from wirewatch.functions.text import TAG_PATTERN
from wirewatch.operators import glossary
from wirewatch.plans import briefs
from wirewatch.sources.tables import read_table

REPORT = "report_id bigint, article_no bigint, title string, link string, summary string, source string"


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def clean(text):
    return " ".join(re.sub(TAG_PATTERN, "", text or "").split())


def expected_briefs(rows):
    """Briefs by comparing every pair of sentences."""
    said = {}
    for r in rows:
        body = clean(r.summary)
        if len(body) >= 30:
            said[r.report_id, r.article_no] = r, [s.strip() for s in re.split(r"(?<=[.!?])(?= )|(?<=。)", body) if s.strip()]
    links = {}
    for r, sentences in said.values():
        for s in sentences:
            links.setdefault((r.source, s), set()).add(r.link or "")
    out = {}
    for key, (r, sentences) in said.items():
        own = [s for s in sentences if len(links[r.source, s]) < 3]
        sets = [set(words(s)) for s in own]
        mean = [round(sum(len(a & b) / max(len(a | b), 1) for j, b in enumerate(sets) if i != j) / max(len(own) - 1, 1), 9) for i, a in enumerate(sets)]
        order = sorted(range(len(own)), key=lambda i: (-mean[i], i))
        picked, total = [], 0
        for i in order:
            if total < 20 and total + len(words(own[i])) <= 60:
                picked.append(i)
                total += len(words(own[i]))
        out[key] = own[order[0]] if own else None, " ".join(own[i] for i in sorted(picked))
    return out


def test_briefs_equal_comparing_all_sentences(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        rows = read_table(spark, f"{data_dir}/{scale}", "weekly_reports").distinct().collect()
        got = {(r.report_id, r.article_no): (r.central, r.brief) for r in jobs.article_briefs(spark, f"{data_dir}/{scale}").collect()}
        assert got == expected_briefs(rows)


def test_boilerplate_is_never_central(spark):
    note = "Subscribe to our letter and read all news of the day first."
    rows = [(1, i, "t", f"http://a.example/{i}", f"{note} The gang of city {i} attacked a bank. The bank of city {i} was attacked by a gang.", "s") for i in range(3)]
    rows += [(1, 3, "t", "http://a.example/3", note, "s"), (1, 4, "t", None, None, "s")]
    got = {r.article_no: r for r in briefs.article_briefs(spark.createDataFrame(rows, REPORT)).collect()}
    assert set(got) == {0, 1, 2, 3} and "gang" in got[1].central and note not in got[1].brief
    assert (got[3].central, got[3].brief) == (None, "")
    body = f"{note} A gang attacked a large bank. The large bank says a gang attacked it. Police look for the gang that attacked the bank."
    assert not briefs.CentralSentenceSummarizer(min_words=5).summarize(f"Title: x\n\nBody: {body}\n\nSay more.").startswith("Subscribe")
    assert briefs.CentralSentenceSummarizer().summarize("") == ""


def test_glossary_fits_pairs_that_it_did_not_learn_from(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    pairs = [(r.pair_id, words(r.ko or ""), words(r.en or "")) for r in read_table(spark, base, "translations").collect()]
    got = {r.term: r for r in jobs.term_glossary(spark, base).collect()}
    hold = lambda phrase, text: f" {phrase} " in f" {' '.join(text)} "
    even = [ko for i, ko, _ in pairs if i % 2 == 0]
    frequent = {w for w in {w for ko in even for w in ko} if re.search("[가-힣]", w) and sum(w in ko for ko in even) >= 10}
    assert frequent == {w for t in got for w in t.split()}
    scores = []
    odd = [(ko, en) for i, ko, en in pairs if i % 2 and ko and en]
    for term, r in got.items():
        assert r.pairs == sum(hold(term, ko) for ko in even)
        k, e = sum(hold(term, ko) for ko, _ in odd), sum(hold(r.english, en) for _, en in odd)
        if k >= 10:
            scores.append(2 * sum(hold(term, ko) and hold(r.english, en) for ko, en in odd) / (k + e))
    assert len(scores) >= 50 and sum(scores) / len(scores) >= 0.95


def test_words_that_occur_side_by_side_are_one_term(spark):
    does = lambda i: ("attack" if i % 2 else "check") + f" {i}"
    rows = [(i, "가상 자산 거래소 " + ("공격" if i % 2 else "점검") + f" {i}", f"{does(i)} crypto exchange" if i % 3 else f"crypto exchange {does(i)}") for i in range(12)] + [(20, None, "x"), (21, "공격", None)]
    got = {r.term: (r.english, r.pairs) for r in glossary.learn_glossary(spark.createDataFrame(rows, "pair_id long, ko string, en string"), 5).collect()}
    assert got == {"가상 자산 거래소": ("crypto exchange", 12), "공격": ("attack", 7), "점검": ("check", 6)}
