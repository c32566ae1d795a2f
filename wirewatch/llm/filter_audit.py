"""How quality filters interact: what each removes, in every order of applying them.

The state of a chain of filters is the set of those already applied; adding a
filter is an edge between two states. Counting the orders that reach a state and
those that leave it (forward and backward) tells how many orders use an edge. What
an edge removes depends on the two states alone, so every order is read off the same
few edges, and a filter's Shapley sum weights its edges by their orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.session import store_table

FILTERS = "ABCDE"
_WORD_BREAK = r"[\x20\x09-\x0D]+"


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, failed (bit i for filter i), n, good, toxic.

    ``part`` is the source, '' if NULL. A NULL text is empty. A filter fails a text that

    * A: has under 200 words,
    * B: repeats itself: under half of its words are distinct,
    * C: has more than 2% capitals A-Z,
    * D: holds one of # $ % & * |,
    * E: is a copy of a text with a smaller doc_id.

    Of rows with the same doc_id and text, one counts as the first. ``good`` and
    ``toxic`` count documents whose label ``quality`` or ``toxic`` is 1; of several
    labels for a doc_id the largest counts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("_text"), F.array_remove(F.split(text, _WORD_BREAK), "").alias("_words"))
    fails = [
        F.size("_words") < 200,
        100 * F.size(F.array_distinct("_words")) < 50 * F.size("_words"),
        100 * F.regexp_count("_text", F.lit("[A-Z]")) > 2 * F.length("_text"),
        F.col("_text").rlike("[#$%&*|]"),
    ]
    failed = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(c) == 1, F.lit(False)).cast("int").alias(c) for c in ("quality", "toxic")])
    rows = words.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("_text", 256)).alias("digest")).join(marks, "doc_id", "left")
    group = ["part", "failed", "quality", "toxic"]
    # Copies of a text add up before the shuffle, whatever their number.
    texts = store_table(
        rows.fillna(0, ["quality", "toxic"]).groupBy("digest", *group).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")), "text-groups"
    )
    copy = 1 << len(fails)
    first = texts.groupBy("digest").agg(F.min(F.struct("first", *group)).alias("f")).select("f.*").withColumn("n", F.lit(1))
    as_copy = lambda df, sign: df.select("part", (F.col("failed") + copy).alias("failed"), "quality", "toxic", (sign * F.col("n")).alias("n"))
    every = as_copy(texts, 1).unionByName(as_copy(first, -1)).unionByName(first.select(*group, "n"))
    total = lambda weight: F.sum(F.col("n") * weight).cast("long")
    return every.groupBy("part", "failed").agg(total(F.lit(1)).alias("n"), total(F.col("quality")).alias("good"), total(F.col("toxic")).alias("toxic"))


def order_edges(filters: int) -> list[tuple[int, int, int]]:
    """Edges of the lattice of applied filters: state, added filter, number of orders that use the edge."""
    full = (1 << filters) - 1
    bits = [1 << i for i in range(filters)]
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ b] for b in bits if state & b)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | b] for b in bits if not state & b)
    return [(s, i, reaching[s] * leaving[s | b]) for s in range(full) for i, b in enumerate(bits) if not s & b]


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step of every filter order does to each part.

    ``counts`` as from ``failure_counts``; filter i is the i-th letter of ``filters``.
    One row per part, filter_order and step (from 1) with numbers of documents: kept
    after the step, removed by it, redundant (fail its filter, but were removed earlier),
    unique_fails (fail no other filter), good_lost, toxic_lost, and shapley, the
    documents that the filter removes summed over all orders. Parts without documents
    have no rows. There are n! orders, so ``filters`` should be few."""
    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(i).alias("added"), F.lit(p).alias("orders")) for s, i, p in order_edges(len(filters))])
    rows = counts.select("*", F.inline(edges)).withColumn("own", F.expr("shiftleft(1, added)"))
    fails, gone = F.expr("failed & own") != 0, F.expr("failed & state") != 0
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0))
    steps = rows.groupBy("part", "state", "added", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    weighted = F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "added"))
    orders = [
        ("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
        for order in permutations(range(len(filters))) for step in range(len(filters))
    ]
    orders = counts.sparkSession.createDataFrame(orders, "filter_order string, step int, state int, added int")
    return steps.withColumn("shapley", weighted).join(F.broadcast(orders), ["state", "added"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interaction of the five text filters over all stored documents, by source."""
    read = lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet")
    return audit_orders(failure_counts(read("documents"), read("labels")))
