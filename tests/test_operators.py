"""Operators against brute-force versions on small tables built here."""

import itertools
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from compare import assert_same
from wirewatch.operators.graph import connected_components
from wirewatch.operators.keywords import any_keyword, match_keywords
from wirewatch.operators.ordering import number_rows
from wirewatch.operators.similarity import similar_pairs
from wirewatch.operators.stats import exact_median


def test_number_rows_dense_per_group(spark):
    rnd = random.Random(1)
    # One hot group holding most rows, plus small groups and tied values.
    data = [(0 if i % 3 else rnd.randint(1, 5), rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(data, "g int, v int, id int")
    got = number_rows(df, [F.col("v").desc(), F.col("id")], by=["g"], name="n", num_partitions=7).toPandas()
    exp = pd.DataFrame(data, columns=["g", "v", "id"]).sort_values(["g", "v", "id"], ascending=[True, False, True])
    exp["n"] = exp.groupby("g").cumcount() + 1
    assert_same(got, exp, ["g", "id", "n"])


def test_exact_median_even_and_odd(spark):
    data = [(1, 5.0), (1, 1.0), (1, 3.0), (2, 4.0), (2, 1.0), (2, 2.0), (2, 10.0), (3, None)]
    df = spark.createDataFrame(data, "g int, v double")
    got = {r["g"]: r["m"] for r in exact_median(df, "v", ["g"], "m").collect()}
    assert got == {1: 3.0, 2: 3.0}


def test_keyword_index_equals_broadcast(spark):
    # Texts and keywords made up for the test, with one- and two-letter
    # keywords, Hangul, an empty keyword and a padded one.
    texts = spark.createDataFrame(
        [(1, "a laptop with ransomware"), (2, "랜섬웨어 경보 발령"), (3, "quiet day"), (4, ""), (5, "separate pirate")],
        "id int, t string",
    )
    kws = spark.createDataFrame(
        [(1, "APT"), (2, "랜섬웨어"), (3, "rat"), (4, "y"), (5, " day"), (6, None), (7, "zz"), (8, "")],
        "keyword_id bigint, keyword string",
    )
    a = match_keywords(texts, "t", kws).select("id", "keyword_id").toPandas()
    b = match_keywords(texts, "t", kws, force_index=True).select("id", "keyword_id").toPandas()
    assert_same(a, b)
    exp = [(i, k) for i, t in [(1, "a laptop with ransomware"), (2, "랜섬웨어 경보 발령"), (3, "quiet day"), (4, ""), (5, "separate pirate")]
           for k, w in [(1, "apt"), (2, "랜섬웨어"), (3, "rat"), (4, "y"), (5, " day"), (7, "zz"), (8, "")] if w in t]
    assert_same(a, pd.DataFrame(exp, columns=["id", "keyword_id"]))
    semi_a = sorted(r.id for r in any_keyword(texts, "t", kws).collect())
    semi_b = sorted(r.id for r in any_keyword(texts, "t", kws, force_index=True).collect())
    assert semi_a == semi_b == [1, 2, 3, 4, 5]


def test_connected_components_against_union_find(spark):
    rnd = random.Random(7)
    edges = [(rnd.randint(0, 199), f"k{rnd.randint(0, 120)}") for _ in range(260)]
    nodes = spark.createDataFrame([(i,) for i in range(200)], "id int")
    got = connected_components(nodes, spark.createDataFrame(edges, "id int, key string")).toPandas()
    parent = list(range(200))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comp = {}
    for i in range(200):
        comp.setdefault(find(i), []).append(i)
    exp = pd.DataFrame([(i, min(c)) for c in comp.values() for i in c], columns=["id", "component"])
    assert_same(got, exp)


def test_similar_pairs_exact_and_complete(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(40)]
    sets = []
    for i in range(120):
        base = rnd.sample(vocab, 8)
        if i % 4 == 0 and sets:
            base = list(sets[-1][1])[:7] + [rnd.choice(vocab)]
        sets.append((f"s{i:03d}", sorted(set(base))))
    df = spark.createDataFrame(sets, "id string, w array<string>")
    got = similar_pairs(df, "id", "w", 0.7).toPandas()
    truth = []
    for (a, sa), (b, sb) in itertools.combinations(sets, 2):
        j = len(set(sa) & set(sb)) / len(set(sa) | set(sb))
        if j >= 0.7:
            truth.append((min(a, b), max(a, b), j))
    assert (got.similarity >= 0.7).all()
    strong = {(a, b) for a, b, j in truth if j >= 0.8}
    found = set(zip(got.a, got.b))
    assert len(strong & found) >= 0.95 * len(strong)
    for a, b, s in got.itertuples(index=False):
        assert np.isclose(s, len(set(dict(sets)[a]) & set(dict(sets)[b])) / len(set(dict(sets)[a]) | set(dict(sets)[b])))


def test_similar_pairs_finds_sets_that_differ_in_a_word(spark):
    rnd = random.Random(5)
    vocab = [f"w{i}" for i in range(400)]
    sets, expected = [], set()
    for i in range(300):
        words = rnd.sample(vocab, 11)
        sets += [(2 * i, sorted(words[:10])), (2 * i + 1, sorted(words[1:]))]
        expected.add((2 * i, 2 * i + 1))
    df = spark.createDataFrame(sets, "id int, w array<string>")
    found = [(r.a, r.b) for r in similar_pairs(df, "id", "w", 0.7).collect()]
    assert len(found) == len(set(found)) and set(found) <= expected
    assert len(found) >= 0.95 * len(expected)


def test_url_host_takes_first_scheme_separator(spark):
    from wirewatch.functions.urls import url_host

    # URLs made up for the test, one carrying a second URL in its query.
    df = spark.createDataFrame(
        [("https://A.example.com:8443/x?u=https://b.example.org/",), ("no scheme",), (None,), ("http:// spaced.kr /p",)],
        "u string",
    )
    assert [r.h for r in df.select(url_host("u").alias("h")).collect()] == ["a.example.com", None, None, "spaced.kr"]


def test_number_rows_with_columns_outside_the_order(spark):
    df = spark.range(20_000).selectExpr("id", "hash(id) as v", "repeat(cast(id as string), 20) as body")
    numbered = number_rows(df, [F.col("v"), F.col("id")], name="n", num_partitions=9)
    got = numbered.select("n", "v").orderBy("n").toPandas()
    assert got.n.tolist() == list(range(1, 20_001)) and got.v.is_monotonic_increasing


def test_components_of_a_long_chain(spark):
    nodes = spark.range(1000).selectExpr("cast(id as int) as id")
    keys = nodes.selectExpr("id", "explode(array(cast(id as string), cast(id + 1 as string))) as key")
    assert {r.component for r in connected_components(nodes, keys).collect()} == {0}
