"""The phrase translator, graded on pairs that it did not learn from and on a few invented ones."""

import re
from collections import Counter

import pytest

from wirewatch import jobs
from wirewatch.sources.tables import read_table


def words(text):
    return Counter(re.findall(r"[^\W_]+", (text or "").lower()))


def test_translation_of_unseen_pairs(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = dict(jobs.korean_translator(spark, base).collect())
    pairs = [r for r in read_table(spark, base, "translations").where("pair_id % 2 = 1 AND ko IS NOT NULL").collect()]
    assert set(got) == {r.pair_id for r in pairs}
    scores = []
    by_text = {}
    for r in pairs:
        translated = got[r.pair_id]
        assert translated is not None
        assert by_text.setdefault(" ".join(r.ko.split()), translated) == translated
        for kept in re.findall(r"CVE-\d+-\d+|\d+(?:\.\d+)+", r.ko):
            assert kept in translated
        a, b = words(translated), words(r.en)
        if words(r.ko) and b:
            scores.append(2 * (a & b).total() / (a.total() + b.total()))
    assert sum(scores) / len(scores) >= 0.94  # word by word it is 0.935


@pytest.fixture(scope="module")
def invented_pairs(spark):
    """Made up for the test: three-word sentences in which two words always form the name of an office."""
    verbs = {"조사했다": "investigated", "발표했다": "announced", "경고했다": "warned", "확인했다": "confirmed"}
    things = {"은행": "bank", "병원": "hospital", "대학": "university", "기업": "company", "정보": "data"}
    pairs = [
        (f"{k} 정보 보호원 {v}", f"{things[k]} Data Office {verbs[v]}")
        for k in things for v in verbs
    ] + [(f"{k} {v}", f"{things[k]} {verbs[v]}") for k in things for v in verbs] * 3 + [("은행", None), (None, "bank"), ("", "")]
    return spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "pair_id long, ko string, en string")


def nearest_above(plan, node, kinds):
    """The first operator of these kinds that takes the rows of ``node``."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if node in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    inner = depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < inner:
            inner = depth(line)
            found = [k for k in kinds if k in line]
            if found:
                return found[0]
