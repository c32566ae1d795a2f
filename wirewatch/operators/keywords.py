"""Keyword matching: case-insensitive substring search of a keyword table in
a text column.

Matching ignores word boundaries on purpose (``rat`` matches ``separate``),
which is how the collector decides relevance.

Two physical strategies, chosen by a size check on the keyword table:

* up to ``BROADCAST_KEYWORD_LIMIT`` keywords (and ``BROADCAST_BYTES_LIMIT``
  bytes): a broadcast nested-loop join on ``contains``. The keyword list is a
  small dimension table, every executor gets one copy, and the text side is
  never shuffled; a semi join stops at the first hit per row.
* beyond that: an exact gram index. Each keyword is anchored on its first
  ``GRAM`` characters; each text emits its distinct grams; the two meet in a
  shuffle equi-join and every candidate is verified with ``contains``. AQE's
  skew-join handling splits hot grams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYWORD_LIMIT = 20_000
BROADCAST_BYTES_LIMIT = 32 * 1024 * 1024
GRAM = 3


def keyword_table(keywords: DataFrame) -> DataFrame:
    """Usable keywords: non-NULL ``keyword`` with its lower-cased, untrimmed
    search form ``kw``. Case duplicates stay separate rows."""
    return keywords.where(F.col("keyword").isNotNull()).select(
        "keyword_id", "keyword", F.lower("keyword").alias("kw")
    )


def _fits_broadcast(kw: DataFrame) -> bool:
    row = kw.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("kw") * 4 + 32), F.lit(0)).alias("b")).first()
    return row["n"] <= BROADCAST_KEYWORD_LIMIT and row["b"] <= BROADCAST_BYTES_LIMIT


def _gram_pairs(texts: DataFrame, text_col: str, kw: DataFrame) -> DataFrame:
    """Candidate (text hash, keyword) pairs through an equi-join on grams.

    Texts are identified by a 64-bit hash; a collision can only add
    candidates, never lose one, because every candidate is verified against
    the real text afterwards.
    """
    kw = kw.withColumn("_klen", F.least(F.length("kw"), F.lit(GRAM))).withColumn("_gram", F.substring("kw", 1, GRAM))
    h = texts.select(F.xxhash64(text_col).alias("_h"), F.col(text_col).alias("_t"))
    pairs = None
    for g in range(1, GRAM + 1):
        arr = F.expr(
            f"array_distinct(transform(sequence(1, greatest(length(_t) - {g} + 1, 1)), i -> substring(_t, i, {g})))"
        )
        grams = h.select("_h", F.explode(arr).alias("_gram")).where(F.length("_gram") == g).distinct()
        p = grams.join(kw.where(F.col("_klen") == g).select("_gram", "keyword_id"), "_gram").select("_h", "keyword_id")
        pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.distinct()


def _verified(texts: DataFrame, text_col: str, kw: DataFrame) -> DataFrame:
    pairs = _gram_pairs(texts, text_col, kw)
    with_h = texts.withColumn("_h", F.xxhash64(text_col))
    matched = with_h.join(pairs, "_h").join(kw, "keyword_id").where(F.col(text_col).contains(F.col("kw")))
    # An empty keyword has no gram; it is a substring of every text.
    empty = with_h.join(F.broadcast(kw.where(F.length("kw") == 0)), F.col(text_col).contains(F.col("kw")))
    return matched.unionByName(empty).drop("_h")


def match_keywords(texts: DataFrame, text_col: str, keywords: DataFrame, force_index: bool = False) -> DataFrame:
    """Every (text row, keyword) pair where ``kw`` occurs in ``text_col``.

    ``text_col`` must already be lower-cased. Output: the text rows' columns
    plus ``keyword_id``, ``keyword`` and ``kw``.
    """
    kw = keyword_table(keywords)
    if not force_index and _fits_broadcast(kw):
        return texts.join(F.broadcast(kw), F.col(text_col).contains(F.col("kw")), "inner")
    return _verified(texts, text_col, kw)


def any_keyword(texts: DataFrame, text_col: str, keywords: DataFrame, force_index: bool = False) -> DataFrame:
    """Rows of ``texts`` whose ``text_col`` contains at least one keyword."""
    kw = keyword_table(keywords)
    if not force_index and _fits_broadcast(kw):
        return texts.join(F.broadcast(kw), F.col(text_col).contains(F.col("kw")), "left_semi")
    hits = _verified(texts.select(text_col), text_col, kw).select(F.xxhash64(text_col).alias("_h"), text_col).distinct()
    return texts.withColumn("_h", F.xxhash64(text_col)).join(hits, ["_h", text_col], "left_semi").drop("_h")
