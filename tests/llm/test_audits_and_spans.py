"""Personal data, filter audit and spelling variants against brute force.

All texts, addresses, card and phone numbers below are made up for these tests."""

import hashlib
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from wirewatch.llm import filter_audit, personal_data, spelling

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, part int"


def table(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i * 3, t, "en", sources[i % len(sources)], 1, "x", 2) for i, t in enumerate(texts)], DOCS).repartition(4)


def luhn(digits):
    values = [int(d) * (i % 2 + 1) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def strict_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, name, m.end()) for k, (name, p, holds) in enumerate(rules) for m in re.finditer(p, text or "") if holds(m)]
    return [f"{name}:{start}:{end}" for start, _, name, end in sorted(found)]


@pytest.fixture(scope="module")
def contact_texts():
    draw = random.Random(4)
    alphabet = ["a", "b.c", "@", "x@y.de", ".", "-", " ", "1", "23", "255", "256", "0", "10.0.0.1", "4111 1111 1111 1111", "+", "+49 (30) 1234-567", "😀", "\n", "_"]
    texts = ["".join(draw.choice(alphabet) for _ in range(draw.randint(1, 40))) for _ in range(300)]
    phones = ["(%03d) 555-%04d" % (draw.randrange(1000), draw.randrange(10_000)) for _ in range(300)]
    texts += [f"word {draw.choice(['call ', 'call +1 '])}{p} word {draw.randrange(10**6, 10**7)} end" if i % 10 else f"call {p}" for i, p in enumerate(phones)]
    return texts + [None, "", "a" * 50_000, "1" * 50_000, "+1" + " " * 50_000, "a@b" + ".c" * 20_000, "( " * 20_000, "x@y.de", "x@y.de"]


def test_strict_personal_data_equals_plain_patterns(spark, contact_texts):
    docs = table(spark, contact_texts)
    got = {r.doc_id: r for r in personal_data.list_personal_data(docs).collect()}
    assert len(got) == len(contact_texts)
    for i, text in enumerate(contact_texts):
        expected, row = strict_spans(text), got[i * 3]
        assert [s for s in row.spans.split(",") if s.split(":")[0] in personal_data.STRICT] == expected, text
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in expected) for k in personal_data.STRICT]


def test_trees_pick_lookalikes_and_leave_other_numbers(spark):
    draw = random.Random(8)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    texts = [f"please call +1 ({digits(3)}) 555-{digits(4)} soon" for _ in range(300)]
    texts += [f"the order number {digits(8)} was shipped" for _ in range(300)]
    texts += [f"please call 1 ({digits(3)}) 555-{digits(4)} soon" for _ in range(9)]
    rows = personal_data.list_personal_data(table(spark, texts)).collect()
    spans = {r.doc_id // 3: r.spans for r in rows}
    assert all(spans[i] == "number:12:28" for i in range(600, 609))
    assert not any(spans[i] for i in range(300, 600))


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    # Phone numbers made up for the test, half of them without their plus sign.
    sign = F.when(F.col("id") % 2 == 0, "+").otherwise("")
    docs = spark.range(90_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Call "), sign, F.lit("82 2 555 "), F.col("id") + 10_000).alias("text"))
    learnt = []
    fit = personal_data.GBTClassifier.fit

    def counted(self, rows, *args):
        learnt.append(rows.agg(F.sum("_n") if "_n" in rows.columns else F.count("*")).first()[0])
        return fit(self, rows, *args)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", counted)
    assert personal_data.personal_data(docs).count() == 90_000
    assert 59_000 < learnt[0] < 61_000  # two thirds; the others set the thresholds


def test_personal_data_of_an_empty_table_and_repeated_ids(spark):
    docs = table(spark, ["mail x@y.de", None])
    assert personal_data.list_personal_data(docs.limit(0)).count() == 0
    assert sorted(r.n_email for r in personal_data.list_personal_data(docs.union(docs)).collect()) == [0, 0, 1, 1]


def test_filter_audit_equals_counting_every_order(spark):
    draw = random.Random(2)
    words = ["w%d" % i for i in range(500)]
    texts = [" ".join(draw.choices(words[: draw.choice([20, 500])], k=draw.choice([50, 250]))) for _ in range(60)]
    texts = [t + " " + draw.choice(["", "#", "A" * 60]) for t in texts]
    texts += texts[:20] + [None, "", " \t", "\n x"]
    docs = table(spark, texts)
    labels = {i * 3: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, len(texts), 2)}
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")

    first, failed = {}, {}
    for i, text in enumerate(t or "" for t in texts):
        parts = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(parts) < 200, "B": 100 * len(set(parts)) < 50 * len(parts), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in first}
        first.setdefault(text, i)
        failed[i] = {k for k, v in fails.items() if v}
    expected = {}
    for part, source in enumerate(("a", "b", "")):
        own = [i for i in failed if i % 3 == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            kept = own
            for step, f in enumerate(order, 1):
                removed = [i for i in kept if f in failed[i]]
                kept = [i for i in kept if f not in failed[i]]
                shapley[f] += len(removed)
                lost = [sum(labels.get(i * 3, (0, 0))[k] == 1 for i in removed) for k in (0, 1)]
                redundant = sum(f in failed[i] for i in own) - len(removed)
                expected[source, "".join(order), step] = [len(kept), len(removed), redundant, sum(failed[i] == {f} for i in own), *lost, f]
        for key, row in expected.items():
            if key[0] == source:
                row[-1] = shapley[row[-1]]
    got = filter_audit.audit_orders(filter_audit.failure_counts(docs, marks)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == expected
    assert len(got) == len(expected) == 3 * 600
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs.limit(0), marks)).count() == 0


def near(a, b):
    """Whether two different words are one edit apart, by trying every deletion and replacement."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("tile_rows", [6, 2_048])
def test_near_words_equal_all_pairs(spark, tile_rows):
    draw = random.Random(6)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 9))) for _ in range(400)} | {"a" * 300, "a" * 299, "😀abc", "😀abd", "abc"}
    counts = {w: draw.randrange(2, 100) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in spelling.near_words(df, tile_rows).collect()]
    assert sorted(got) == sorted((a, b, counts[b]) for a in words for b in words if a != b and near(a, b))


def test_spelling_forms_follow_chains(spark):
    counts = {"letters": 5_000, "lettters": 400, "letttters": 30, "lettttters": 3, "lettera": 5_000, "letterx": 20, "distant": 9, "distent": 2}
    rows = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: r.root for w, r in rows.items()} == {
        "letters": "letters", "lettters": "letters", "letttters": "letters", "lettttters": "letters", "lettera": "lettera", "letterx": "lettera",
        "distant": "distant", "distent": "distent",
    }
    assert (rows["letterx"].form, rows["letterx"].form_n, rows["letterx"].n_near) == ("lettera", 5_000, 2)
    assert (rows["distent"].form, rows["distent"].form_n, rows["distent"].n_near) == (None, None, 1)


def test_word_counts(spark):
    texts = ["Straßen, straßen STRAßen École école École", "short words only", None, "", "a" * 100_000, "a" * 100_000]
    got = {r.word: r.n for r in spelling.word_counts(table(spark, texts), least_length=5).collect()}
    assert got == {"straßen": 3, "École": 2, "a" * 100_000: 2}
    assert spelling.spelling_variants(table(spark, texts).limit(0)).count() == 0
