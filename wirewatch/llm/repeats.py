"""Exact removal of passages that an earlier document already holds.

Documents enter a family of index levels in batches, by doc_id. A level is a
sparse suffix array: the sorted keys of suffixes that start at content-chosen
anchors. Each batch gets its own array, is merged by key with the existing
levels to find repeats, and then joins the family, where levels of equal size
merge. So every entry is rewritten a logarithmic number of times.

Anchors: each string of ``LENGTH`` bytes is represented by the smallest hash of
the ``GRAM``-byte strings in it. Neighbouring strings mostly share it, and such a
run is indexed as one entry, whose key is the anchor and a 60-bit hash of the run's
whole text. Equal keys mean that every string of the run repeats. The hash is wide
because a phrase with n contexts makes n * n / 2 pairs of runs that it must tell
apart. Where only the anchor is equal, as at the ends of a repeated passage, the strings themselves
are compared: anchor by anchor, or string by string where a frequent phrase is the
anchor of very many runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from wirewatch.llm.texts import text_slices
from wirewatch.session import store_table

LENGTH = 50
GRAM = 16
BATCHES = 2
MOST_STARTS = 64  # strings in a run; text with a short period would make endless ones
ANCHOR_BITS = 4  # at the end of a text hash; 32 more bits of the anchor have a column of their own
BUSY_RUNS = 20_000  # of one anchor; the strings of more are grouped on their own
SPAN_ROWS = 50_000  # found spans that a task passes on at a time
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xD6E8FEB86659FD93)

REMOVAL = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept_sha256", StringType())])


def _mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit depending on all bits; changes the array."""
    x ^= x >> np.uint64(32)
    x *= _MIX
    x ^= x >> np.uint64(32)
    x *= _MIX_2
    x ^= x >> np.uint64(32)
    return x


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, text hash, first and last start of every run of ``LENGTH``-byte strings that share an anchor."""
    n, width = len(data) - GRAM + 1, LENGTH - GRAM + 1
    if len(data) < LENGTH:
        return np.zeros(0, np.int32), *(np.zeros(0, np.int64),) * 3
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel()
    gram = np.zeros(n, np.uint64)
    for at in range(0, GRAM, 8):
        gram = _mixed(gram * _MIX + words[at : at + n])
    least, span = gram, 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    ends = np.append(first[1:], len(least))
    if (ends - first).max() > MOST_STARTS:
        first = np.concatenate([np.arange(a, b, MOST_STARTS) for a, b in zip(first, ends)])
        ends = np.append(first[1:], len(least))
    # The run's length, then substrings in order that cover all of it; the last ones end where it ends.
    text, last = (ends - first).astype(np.uint64), ends - 1 + LENGTH - GRAM
    for at in range(0, MOST_STARTS + LENGTH - 1, GRAM):
        text = _mixed(text * _MIX + gram[np.minimum(first + at, last)])
    anchor, low = least[first] * _MIX, np.uint64(ANCHOR_BITS)
    text = text >> low << low | anchor >> np.uint64(32 - ANCHOR_BITS) & np.uint64((1 << ANCHOR_BITS) - 1)
    return (anchor >> np.uint64(32)).astype(np.uint32).view(np.int32), text.view(np.int64), first, ends - 1


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries (run, anchor, doc, lane) of the texts; ``run`` is the hash of a run's text.

    An entry that repeats one of a smaller doc_id close by is known to be a
    repeat; it gets a lane of its own, so that a passage found everywhere does not
    send all its entries to one task."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, data, at in text_slices(batch.column("text")):
            by_doc = np.argsort(ids[row : row + len(at) - 1], kind="stable")
            own = [runs(data[at[i] : at[i + 1]]) for i in by_doc]
            anchors, texts = (np.concatenate([r[column] for r in own]) for column in (0, 1))
            docs = np.repeat(ids[row + by_doc], [len(r[0]) for r in own])
            order = np.argsort(texts, kind="stable")
            same, of = texts[order], docs[order]
            new = np.ones(len(order), bool)
            new[1:] = same[1:] != same[:-1]
            first = of[np.flatnonzero(new)][np.cumsum(new) - 1]
            new[1:] |= of[1:] != of[:-1]
            lane, keep = np.zeros(len(order), np.int32), np.zeros(len(order), bool)
            lane[order], keep[order] = np.where(of > first, 1 + (of & 0xFFFF), 0), new
            yield pa.record_batch([pa.array(c[keep]) for c in (texts, anchors, docs, lane)], ["run", "anchor", "doc", "lane"])


def _merge(batch: DataFrame, levels: list[DataFrame], busy_runs: int) -> DataFrame:
    """Merge a batch's entries with the levels by key.

    Adds ``repeat`` (an earlier document has the run), ``edge`` (the earliest run
    with its text, but others share its anchor), ``busy`` (over ``busy_runs`` runs
    share it) and ``new`` (from the batch)."""
    rows = batch.withColumn("new", F.lit(True))
    for level in levels:
        rows = rows.unionByName(level.select("run", "anchor", "doc", F.lit(0).alias("lane"), F.lit(False).alias("new")))
    # Sorted by anchor first: nearly all rows are in lane 0, so that it would tell the sort little.
    by_key = Window.partitionBy("anchor", F.col("run").bitwiseAND((1 << ANCHOR_BITS) - 1), "lane").orderBy("run", "doc")
    anchor = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.col("last_run").eqNullSafe(F.col("run"))
    return (
        rows.repartition("anchor", "lane")
        .select(
            "*", F.lag("run").over(by_key).alias("last_run"), F.lag("doc").over(by_key).alias("last_doc"),
            F.min("run").over(anchor).alias("low"), F.max("run").over(anchor).alias("high"), F.count(F.lit(1)).over(anchor).alias("runs"),
        )
        .where(~(known & F.col("last_doc").eqNullSafe(F.col("doc"))))  # rows that share a doc_id
        .select(
            "run", "anchor", "doc", "new", (F.col("runs") > busy_runs).alias("busy"),
            ((F.col("lane") > 0) | known).alias("repeat"),
            ((F.col("lane") == 0) & ~known & (F.col("low") != F.col("high"))).alias("edge"),
        )
    )


def repeated_runs(documents: DataFrame, batches: int = BATCHES, busy_runs: int = BUSY_RUNS) -> DataFrame:
    """Text hashes of repeated and edge runs per document: doc, repeats, edges and busy (edges of busy anchors)."""
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(documents.agg(F.percentile_approx("doc_id", shares)).first()[0] or [])) if shares else []
    family: list[tuple[int, DataFrame]] = []  # size in batches, level
    found = None
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = documents.where(F.col("doc_id").isNotNull())
        part = part if low is None else part.where(F.col("doc_id") > low)
        part = part if high is None else part.where(F.col("doc_id") <= high)
        merged = _merge(part.select("doc_id", "text").mapInArrow(_entries, "run long, anchor int, doc long, lane int"), [level for _, level in family], busy_runs)
        marked = F.col("edge") | F.col("repeat") & F.col("new")
        if i == len(cuts):  # nothing will be compared with the last batch
            merged = merged.where(marked)
        merged = store_table(merged, "repeat-level")
        marks = merged.where(marked).select("doc", "run", "repeat", "busy")
        found = marks if found is None else found.unionByName(marks)
        family.append((1, merged.where("new and not repeat").select("run", "anchor", "doc")))
        while i < len(cuts) and len(family) > 1 and family[-1][0] == family[-2][0]:
            (size, a), (_, b) = family.pop(), family.pop()
            family.append((2 * size, store_table(a.unionByName(b).repartitionByRange("anchor", "run").sortWithinPartitions("anchor", "run"), "repeat-level")))
    edge = lambda busy: F.collect_set(F.when(~F.col("repeat") & (F.col("busy") == busy), F.col("run")))
    return store_table(
        found.groupBy("doc").agg(
            F.collect_list(F.when(F.col("repeat"), F.col("run"))).alias("repeats"), edge(False).alias("edges"), edge(True).alias("busy")
        ),
        "repeats",
    )


def _edge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of edge runs: anchor, doc, start, text. Of busy anchors, each string is a row, with its hash as anchor."""
    for batch in batches:
        ids, edges, busy, out = batch.column("doc_id").to_pylist(), batch.column("edges"), batch.column("busy"), []
        for row, data, at in text_slices(batch.column("text")):
            for i in range(len(at) - 1):
                own = data[at[i] : at[i + 1]]
                anchors, texts, first, last = runs(own)
                for r in np.flatnonzero(np.isin(texts, edges[row + i].values.to_numpy())).tolist():
                    out.append((int(anchors[r]), ids[row + i], int(first[r]), own[first[r] : last[r] + LENGTH].tobytes()))
                for r in np.flatnonzero(np.isin(texts, busy[row + i].values.to_numpy())).tolist() if len(busy[row + i]) else ():
                    text = own[first[r] : last[r] + LENGTH].tobytes()
                    for at_string in range(len(text) - LENGTH + 1):
                        string = text[at_string : at_string + LENGTH]
                        out.append((xxhash.xxh64_intdigest(string) >> 1, ids[row + i], int(first[r]) + at_string, string))
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], ["anchor", "doc", "start", "text"])


def _edge_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings in edge runs that a smaller doc also has; rows come by anchor and doc."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(rows, itemgetter(0)):
        seen: set[bytes] = set()
        spans = []
        for doc, own in groupby(group, itemgetter(1)):
            new = []
            for _, _, start, text in own:
                strings = [text[i : i + LENGTH] for i in range(len(text) - LENGTH + 1)]
                new += strings
                if seen.isdisjoint(strings):
                    continue
                for hit, places in groupby(range(len(strings)), lambda i: strings[i] in seen):
                    places = list(places)
                    if hit:
                        spans.append((doc, start + places[0], start + places[-1] + LENGTH))
            seen.update(new)
            if len(spans) >= SPAN_ROWS:
                yield pa.record_batch([pa.array(c) for c in zip(*spans)], ["doc", "start", "end"])
                spans = []
        if spans:
            yield pa.record_batch([pa.array(c) for c in zip(*spans)], ["doc", "start", "end"])


def _remove():
    """Column function of (text, repeats, starts, ends): what is left of a text."""

    def compute(texts: pa.Array, repeats: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for row, data, at in text_slices(texts):
            for i in range(len(at) - 1):
                own = data[at[i] : at[i + 1]]
                keys, a, b = repeats[row + i], starts[row + i], ends[row + i]
                begin, end = (x.values.to_numpy() if x.is_valid else np.zeros(0, np.int64) for x in (a, b))
                if keys.is_valid and len(keys):
                    _, found, first, last = runs(own)
                    hit = np.isin(found, keys.values.to_numpy())
                    begin, end = np.append(begin, first[hit]), np.append(end, last[hit] + LENGTH)
                gone = np.zeros(len(own) + 1, np.int64)
                np.add.at(gone, begin, 1)
                np.add.at(gone, end, -1)
                gone = np.cumsum(gone)[:-1] > 0
                spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(own), int(gone.sum()), spans, sha256(own[~gone].tobytes()).hexdigest()))
        return pa.StructArray.from_arrays([pa.array([r[c] for r in out], t) for c, t in enumerate([pa.int64()] * 3 + [pa.string()])], REMOVAL.names)

    compute.__annotations__ = {"texts": pa.Array, "repeats": pa.Array, "starts": pa.Array, "ends": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, REMOVAL)


def remove_repeats(documents: DataFrame, batches: int = BATCHES, busy_runs: int = BUSY_RUNS) -> DataFrame:
    """Remove every byte that a 50-byte string covers which also starts in a document of smaller doc_id.

    Texts are compared as UTF-8 bytes, as they came in. Returns doc_id, n_bytes,
    n_removed, n_spans (removed stretches) and kept_sha256 (digest of the rest). A
    NULL text is empty; rows without a doc_id lose nothing and match nothing."""
    texts = documents.select("doc_id", "text")
    marks = repeated_runs(texts, batches, busy_runs)
    edges = texts.join(marks.where((F.size("edges") > 0) | (F.size("busy") > 0)).select(F.col("doc").alias("doc_id"), "edges", "busy"), "doc_id")
    edge_texts = edges.mapInArrow(_edge_texts, "anchor long, doc long, start long, text binary")
    spans = edge_texts.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(_edge_repeats, "doc long, start long, end long")
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    known = store_table(
        marks.select("doc", "repeats").join(spans, "doc", "full").select(F.col("doc").alias("doc_id"), "repeats", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")),
        "removals",
    )
    return texts.join(known, "doc_id", "left").select("doc_id", _remove()("text", "repeats", "starts", "ends").alias("_r")).select("doc_id", "_r.*")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of all stored documents."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
