"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected at random to a few dimensions and ordered along a Hilbert
curve, several times with other projections and shifts. Near vectors tend to be
near in one of the orders. Spark range-partitions each order and cuts it into
blocks; a query visits the blocks within its window, and what it finds there is
ranked by exact cosine and merged over the curves.

How wide a window must be depends on the data. It is set on a bounded sample,
where the wanted share of true neighbours must fall into the windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from wirewatch.operators.ordering import number_rows
from wirewatch.session import store_table

CURVES = 4
CURVE_DIMS, CURVE_BITS = 4, 12
NEAREST = 5
RECALL = 0.96  # share of the sample's true neighbours that windows must hold
SAMPLE_ROWS, SAMPLE_QUERIES = 8_000, 400
BLOCK_ROWS = 4_096  # vectors in a block
BLOCK_QUERIES = 4_096  # queries that search a block in one task, about


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of integer points (n, dims) along the Hilbert curve through a cube with sides of 2 ** bits.

    Works on transposed Gray codes: undo the rotations from the top bit down, then interleave the bits."""
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            turned = (x[i] >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level & 1)
    return key


@dataclass
class Curves:
    """Projections and shifts of several Hilbert orders for vectors of one length."""

    dims: int
    count: int = CURVES
    seed: int = 11

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Keys (n, count) of vectors (n, dims); their lengths do not matter."""
        draw = np.random.default_rng(self.seed)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        width = min(CURVE_DIMS, self.dims)
        keys = np.empty((len(vectors), self.count), np.int64)
        for c in range(self.count):
            axes = np.linalg.qr(draw.normal(size=(self.dims, self.dims)))[0][:, :width]
            # Coordinates of a random unit vector have a deviation of 1 / sqrt(dims); four of them fill half the cube.
            place = np.clip(unit @ axes * np.sqrt(self.dims) / 8 + 0.5, 0, 1)
            keys[:, c] = hilbert_keys(((place + draw.random(width)) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.int64), CURVE_BITS)
        return keys


def window_share(vectors: np.ndarray, curves: Curves, nearest: int, recall: float, queries: int = SAMPLE_QUERIES) -> float:
    """Share of all ranks to look at on either side so that ``recall`` of the true neighbours are seen."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = np.arange(min(queries, len(unit)))
    scores = unit[asked] @ unit.T
    scores[asked, asked] = -2
    true = np.argsort(-scores, axis=1)[:, : min(nearest, len(unit) - 1)]
    ranks = np.argsort(np.argsort(curves.keys(vectors), axis=0, kind="stable"), axis=0)
    gaps = np.abs(ranks[true] - ranks[asked][:, None]).min(axis=2)
    return float(np.quantile(gaps, recall)) / len(unit) if gaps.size else 1.0


def exact_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of paired rows in double precision, summed the same way wherever a pair is met."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _search_block(nearest: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        asked = block[block.asks]
        held = block[~block.asks]
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        a, b = (np.stack(x.embedding.to_list()).astype(np.float64) for x in (asked, held))
        scores = (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (b / np.linalg.norm(b, axis=1, keepdims=True)).T
        least = np.partition(scores, -min(nearest, len(b)), axis=1)[:, -min(nearest, len(b))]
        q, v = np.nonzero(scores >= least[:, None] - 1e-12)
        return pd.DataFrame({"query_id": asked.vec_id.to_numpy()[q], "vec_id": held.vec_id.to_numpy()[v], "score": exact_cosines(a[q], b[v])})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """The ``nearest`` found neighbours by cosine of every row of which ``is_query`` (of vec_id) holds.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    vec_id, and a row is no neighbour of itself. Vectors that are NULL, zero, hold
    NULL or non-finite components or are not of the most common length take no
    part. Of equal vectors only the first ``nearest`` + 1 are searched: no query
    can have more of them as neighbours."""
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    )
    size = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == size.dims)
    curves = Curves(size.dims)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    window = int(np.ceil(window_share(np.stack(sample.embedding.to_list()), curves, nearest, recall) * size["count"])) + nearest

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = store_table(rows.withColumn("copy", copy).where(F.col("copy") <= nearest + 1), "vectors")
    firsts = points.where("copy = 1").select(F.col("vec_id").alias("first_id"), "embedding")
    asked = store_table(rows.where(is_query).join(firsts, "embedding").select(F.col("vec_id").alias("asked_id"), "first_id"), "queries")

    def keys_of(embedding: pa.Array) -> pa.Array:
        flat = embedding.flatten().to_numpy(zero_copy_only=False).reshape(-1, curves.dims)
        keys = curves.keys(flat)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, curves.count, dtype=np.int32)), pa.array(keys.ravel()))

    keys_of.__annotations__ = {"embedding": pa.Array, "return": pa.Array}
    keyed = points.select("vec_id", "embedding", F.arrow_udf(keys_of, ArrayType(LongType()))("embedding").alias("keys"))
    placed = number_rows(
        keyed.select("vec_id", "embedding", F.posexplode("keys").alias("curve", "key")), [F.col("key"), F.col("vec_id")], by=["curve"], name="place"
    )
    placed = placed.select("vec_id", "embedding", "curve", "place")
    block = lambda place: F.floor(place / BLOCK_ROWS)
    # A block's queries are dealt to so many tasks, each with the block's vectors.
    parts = 1 + (2 * window + BLOCK_ROWS) // (50 * BLOCK_QUERIES)
    held = placed.select("vec_id", "embedding", "curve", block(F.col("place")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(False).alias("asks"))
    visits = F.sequence(block(F.greatest(F.col("place") - window, F.lit(0))), block(F.col("place") + window))
    queries = placed.join(asked.select(F.col("first_id").alias("vec_id")).distinct(), "vec_id", "left_semi").select(
        "vec_id", "embedding", "curve", F.explode(visits).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.lit(True).alias("asks")
    )
    found = held.unionByName(queries).groupBy("curve", "block", "part").applyInPandas(_search_block(nearest + 1), "query_id long, vec_id long, score double")
    found = found.distinct().withColumnRenamed("query_id", "first_id")
    order = [F.desc("score"), "vec_id"]
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("first_id").orderBy(*order))).where(F.col("n") <= nearest + 1)
    own = best.join(asked, "first_id").where(F.col("vec_id") != F.col("asked_id"))
    rank = F.row_number().over(Window.partitionBy("asked_id").orderBy(*order))
    return own.select(F.col("asked_id").alias("query_id"), rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= nearest)


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five nearest neighbours of every 50th stored vector."""
    return nearest_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
