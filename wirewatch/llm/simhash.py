"""SimHash near-duplicates, found with BK-trees over distinct fingerprints.

Fingerprints that differ in at most ``radius`` of 64 bits agree in one of
``radius + 1`` blocks of bits. Each distinct fingerprint therefore visits one
shard per block, and every shard is searched with a BK-tree: children hang on
their parent at their integer Hamming distance, and a search follows only the
edges within the radius. Shards over ``TREE_ROWS`` are split by blocks of their
remaining bits, up to twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wirewatch.operators.graph import link_components
from wirewatch.operators.ordering import first_per_key
from wirewatch.session import store_table

SHINGLE_WORDS = 3
RADIUS = 3
TREE_ROWS = 5_000
SPLITS = 2  # of a full shard; its codes then agree in more than half of their bits
_BITS = np.arange(8, dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)


def text_fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; 0 without words.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the
    word shingles, repeats included."""
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts)] if len(parts) < words else map(b" ".join, zip(*(parts[i:] for i in range(words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    # Eight counters share a word, one per byte; 255 rows fit without overflow.
    lanes = (hashes[:, None] >> _BITS) & _LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    shift, byte = np.nonzero(2 * counts > len(hashes))
    return sum(1 << int(b) for b in shift + 8 * byte)


def fingerprints(words: int = SHINGLE_WORDS):
    """Column function: the fingerprint of a text as a signed long; NULL counts as empty."""

    def compute(texts: pa.Array) -> pa.Array:
        values = (text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, LongType())


class BkTree:
    """Integers by Hamming distance; each node keeps its children keyed by distance."""

    def __init__(self):
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, code: int, radius: int) -> list[int]:
        """Positions of all codes at most ``radius`` bits away."""
        found, stack = [], [0] if self.codes else []
        while stack:
            node = stack.pop()
            distance = (self.codes[node] ^ code).bit_count()
            if distance <= radius:
                found.append(node)
            stack += [child for edge, child in self.children[node].items() if -radius <= edge - distance <= radius]
        return found

    def add(self, code: int) -> None:
        new = len(self.codes)
        self.codes.append(code)
        self.children.append({})
        node = 0
        while node != new:
            node = self.children[node].setdefault((self.codes[node] ^ code).bit_count(), new)


def _shard_links(rows: list[tuple], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the rows (.., code, id) of a shard as all its pairs within the radius would."""
    tree, root = BkTree(), list(range(len(rows)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, row in enumerate(rows):
        code = row[-2] & 0xFFFFFFFFFFFFFFFF
        for near in tree.within(code, radius):
            root[top(near)] = top(i)
        tree.add(code)
    for i, row in enumerate(rows):
        if top(i) != i:
            yield row[-1], rows[top(i)][-1]


def _blocks(bits: list[int], parts: int) -> list[int]:
    """Signed masks that deal ``bits`` out to ``parts`` blocks."""
    masks = [sum(1 << b for b in bits[i * len(bits) // parts : (i + 1) * len(bits) // parts]) for i in range(parts)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(codes: DataFrame, radius: int = RADIUS, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Links (a, b) between ids whose codes differ in at most ``radius`` bits, up to connectivity.

    ``codes`` has one row per distinct code: code long, id long."""
    masks = _blocks(list(range(64)), radius + 1)
    deal = lambda df, parts: df.select(F.explode(parts).alias("mask"), "code", "id").select(
        "mask", F.col("code").bitwiseAND(F.col("mask")).alias("part"), "code", "id"
    )
    rows, shards = deal(codes, F.array(*map(F.lit, masks))), []
    for split in range(SPLITS + 1):
        if split == SPLITS:
            shards.append(rows)
            break
        full = rows.groupBy("mask", "part").count().where(F.col("count") > tree_rows).select("mask", "part")
        full = store_table(full, "full-shards")
        finer = {m: [m | x for x in _blocks([b for b in range(64) if not m >> b & 1], radius + 1)] for m in masks}
        if full.isEmpty():
            shards.append(rows)
            break
        shards.append(rows.join(full, ["mask", "part"], "left_anti"))
        parts = F.create_map(*[x for m, p in finer.items() for x in (F.lit(m), F.array(*map(F.lit, p)))])
        rows = deal(rows.join(full, ["mask", "part"], "left_semi"), parts[F.col("mask")])
        masks = [m for p in finer.values() for m in p]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, shard in groupby(rows, itemgetter(0, 1)):
            found = list(_shard_links(list(shard), radius))
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    links = None
    for shard in shards:
        part = shard.repartition("mask", "part").sortWithinPartitions("mask", "part", "code").mapInArrow(search, "a long, b long")
        links = part if links is None else links.unionByName(part)
    return links


def _members(documents: DataFrame, words: int, radius: int) -> DataFrame:
    """Every row's doc_id, digest of its text, fingerprint code, group and the group's smallest doc_id.

    Groups are built on fingerprints, not on ids: rows that share a doc_id but not
    their text may be in different groups."""
    docs = documents.select("doc_id", F.xxhash64("text").alias("digest"), fingerprints(words)("text").alias("code"))
    docs = store_table(docs, "fingerprints")
    codes = docs.groupBy("code").agg(F.min("doc_id").alias("id"))
    found = link_components(fingerprint_links(codes.select("code", F.col("code").alias("id")), radius))
    linked = codes.join(found, F.col("code") == F.col("node")).groupBy("component").agg(F.min("id").alias("first"))
    groups = codes.join(found.join(linked, "component"), F.col("code") == F.col("node"), "left").select(
        "code", F.coalesce("component", "code").alias("group"),
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("first")).alias("component_id"),
    )
    return docs.join(groups, "code")


def simhash_components(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group. Empty and NULL texts have fingerprint zero and link as
    any other. Rows without a doc_id get the group's id, NULL if it has none."""
    return _members(documents, words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_component(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without near-copies: of each group one row with the smallest doc_id stays.

    Rows without a doc_id go if their group has a row with one."""
    members = store_table(_members(documents, words, radius).select("doc_id", "digest", "group", "component_id"), "members")
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    tied = members.where(is_first).groupBy("group").count().where(F.col("count") > 1)
    # Stored, so that Spark knows their sizes and shuffles the texts only if these lists are long.
    tied = store_table(members.where(is_first).join(tied, "group", "left_semi").select("doc_id", "digest", "group").distinct(), "tied")
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("own"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("digest"))
    others = store_table(members.where(~is_first).select("doc_id", "digest").unionByName(tied.select("doc_id", "digest")), "copies")
    once = rows.join(others, same, "left_anti").select("row")
    again = first_per_key(rows.join(tied, same), ["group"], [F.col("own")]).select("row")
    return once.unionByName(again).select("row.*")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return simhash_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
