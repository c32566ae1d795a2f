"""Near-duplicate detection on word sets with MinHash and banded LSH.

Every set gets ``bands * rows`` MinHash values computed in the JVM, each with a
seed of its own. A band of ``rows`` values becomes one bucket key; two sets become
candidates when they share any bucket.

With rows=5 and bands=14 a pair at Jaccard 0.8 shares a bucket with probability
1 - (1 - 0.8^5)^14 = 0.996, a pair at 0.3 with 0.033. Among many titles on one
subject even that is many pairs, so each set also carries a 64-bit parity sketch of
its words. Two sketches never differ in more bits than the sets differ in words, so
the join drops most candidates before they are shuffled, and none that is similar
enough. The exact Jaccard similarity of the others decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirewatch.session import store_table

BANDS = 14
ROWS = 5


def _min_hash(words: Column, seed: int) -> Column:
    # The lambda takes one argument only: Spark would pass a word's position as a second one.
    return F.array_min(F.transform(words, lambda w: F.xxhash64(F.lit(seed), w)))


def minhash_bands(df: DataFrame, id_col: str, set_col: str, bands: int = BANDS, rows: int = ROWS, keep: Sequence[str] = ()) -> DataFrame:
    """(id, ``keep``, bucket) for every set and band; buckets of different bands differ."""
    hashes = F.array(*[_min_hash(F.col("_words"), seed) for seed in range(bands * rows)])
    # Each word is hashed as text once; the seeds then mix numbers.
    hashed = df.select(id_col, *keep, F.transform(set_col, lambda w: F.xxhash64(w)).alias("_words"))
    keyed = hashed.select(id_col, *keep, hashes.alias("_mh"))
    buckets = F.array(*[F.xxhash64(F.lit(b), *[F.col("_mh")[b * rows + r] for r in range(rows)]) for b in range(bands)])
    return keyed.select(id_col, *keep, F.explode(buckets).alias("bucket"))


def _parity_sketch(words: Column) -> Column:
    """64 bits, each the parity of the number of words that hash to it."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def similar_pairs(df: DataFrame, id_col: str, set_col: str, min_similarity: float,
                  bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs (a < b) of ids whose sets have Jaccard similarity >= ``min_similarity``."""
    sets = df.where(F.size(set_col) > 0).select(
        F.monotonically_increasing_id().alias("n"), F.col(id_col).alias("id"), F.col(set_col).alias("words"),
        F.size(set_col).alias("size"), _parity_sketch(F.col(set_col)).alias("sketch"),
    )
    sets = store_table(sets, "word-sets")
    found = minhash_bands(sets, "n", "words", bands, rows, ["size", "sketch"])
    side = lambda name: found.select("bucket", *[F.col(c).alias(f"{c}_{name}") for c in ("n", "size", "sketch")])
    # Sets of s words together that are similar enough differ in at most this share of s.
    most = (1 - min_similarity) / (1 + min_similarity) * (F.col("size_a") + F.col("size_b")) + 1e-6
    close = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= most
    cand = side("a").join(side("b"), "bucket").where((F.col("n_a") < F.col("n_b")) & close).select("n_a", "n_b").distinct()
    cand = store_table(cand, "similar-sets")
    of = lambda name: sets.select(F.col("n").alias(f"n_{name}"), F.col("id").alias(f"id_{name}"), F.col("words").alias(f"words_{name}"))
    sim = F.size(F.array_intersect("words_a", "words_b")) / F.size(F.array_union("words_a", "words_b"))
    pairs = cand.join(of("a"), "n_a").join(of("b"), "n_b").where(F.col("id_a") != F.col("id_b"))
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), sim.alias("similarity")).where(
        F.col("similarity") >= min_similarity
    )
