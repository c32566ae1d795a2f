"""Spelling variants: words one edit away from a far more frequent word.

Two words differ by one inserted, deleted or replaced character exactly if their
common prefix and suffix together reach the longer length minus one. Such words also
share the first or the second half of their characters, so only words with an equal
half are compared. These groups are cut into tiles, and a tile's words, as padded
matrices of code points, are compared all at once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirewatch.session import store_table

WORD = "[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 7  # code points
LEAST_COUNT = 2
FORM_RATIO = 10  # how much more frequent a word's form is
TILE_ROWS = 2_048  # most words of a group that one task compares with each other
_BLOCK = 256
_FLUSH_WORDS = 200_000


def word_counts(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences: word, n.

    Words are maximal runs of Latin letters; A-Z count as a-z, other letters keep their
    case. Shorter and rarer words are left out. A NULL text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, seen = re.compile(f"{WORD}{{{least_length},}}"), Counter()
        flush = lambda: pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes touches ASCII letters only.
                seen.update(m[0] for m in word.finditer((text.as_py() or "").encode().lower().decode()))
                if len(seen) > _FLUSH_WORDS:
                    yield flush()
                    seen.clear()
        yield flush()

    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _halves(words: DataFrame, tile_rows: int) -> DataFrame:
    """The comparisons that each word takes part in.

    ``longer`` is the length of the longer word of a pair, ``half`` the characters that
    both must share. Groups over ``tile_rows`` words are dealt out in numbered blocks;
    a block meets every other block of its group in a tile of their own."""
    length = F.length("word")
    sides = [
        F.struct(longer.alias("longer"), F.lit(last).alias("last"), (F.right("word", longer - half) if last else F.left("word", half)).alias("half"))
        for longer in (length, length + 1) for half in [F.floor(longer / 2).cast("int")] for last in (False, True)
    ]
    rows = words.select("word", "n", F.inline(F.array(*sides)))
    key = ["longer", "last", "half"]
    large = rows.groupBy(*key).count().where(F.col("count") > tile_rows)
    large = large.select(*key, F.ceil(F.col("count") * 2 / tile_rows).cast("int").alias("blocks"))
    rows = rows.join(large, key, "left").fillna(1, ["blocks"]).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return rows.select("*", other.alias("other")).select(
        *key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n"
    )


def _matrix(words: list[str], last: bool) -> np.ndarray:
    """Code points of words, one column per word, padded at the end, or at the start if ``last``."""
    width = max(map(len, words))
    padded = "".join([w[::-1].ljust(width, "\0") if last else w.ljust(width, "\0") for w in words])
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), width).T
    return np.ascontiguousarray(codes.astype(np.uint8) if codes.max() < 256 else codes)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of every word of ``a`` and every word of ``b``."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    common = np.zeros(same.shape, np.uint8 if len(a) < 256 else np.int32)
    for x, y in zip(a, b):
        same &= x[:, None] == y
        if not same.any():
            break
        common += same
    return common


def near_words(words: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """All pairs of words that differ by one edit, in both directions: word, near, near_n.

    ``words`` holds distinct words with their counts (word, n)."""
    order = ["longer", "last", "half", "low", "high"]

    def tile_starts(table: pa.Table) -> np.ndarray:
        starts = np.ones(len(table), bool)
        columns = [table[name].combine_chunks() for name in order]
        starts[1:] = np.logical_or.reduce([pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in columns])
        return starts

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            if len(table):
                last = int(np.flatnonzero(tile_starts(table))[-1])  # this tile may go on in the next batch
                yield from links(table.slice(0, last))
                rest = table.slice(last)
        if rest:
            yield from links(rest)

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        tile = np.cumsum(tile_starts(table))
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        size = np.array([len(w) for w in words], np.int32)
        longer, last, block = (table[c].to_numpy() for c in ("longer", "last", "block"))
        split = table["low"].to_numpy() != table["high"].to_numpy()
        cuts = range(0, len(words), _BLOCK)
        heads = [_matrix(words[i : i + _BLOCK], False) for i in cuts]
        tails = [_matrix(words[i : i + _BLOCK], True) for i in cuts]
        for a, at in enumerate(cuts):
            for b in range(a, len(cuts)):
                x, y = slice(at, at + _BLOCK), slice(cuts[b], cuts[b] + _BLOCK)
                if tile[x][-1] < tile[y][0]:
                    break
                head = _common(heads[a], heads[b])
                reach = head.astype(np.int32) + _common(tails[a], tails[b])
                i, j = np.nonzero(reach >= longer[x][:, None] - 1)
                head = head[i, j]
                i, j = i + at, j + cuts[b]
                right = (i < j) & (tile[i] == tile[j]) & (np.maximum(size[i], size[j]) == longer[i])
                right &= ~split[i] | (block[i] != block[j])
                right &= ~last[i] | (head < longer[i] // 2)  # pairs that share both halves are found by the first
                i, j = i[right], j[right]
                if len(i):
                    i, j = np.concatenate([i, j]), np.concatenate([j, i])
                    yield pa.RecordBatch.from_pydict({"word": pa.array([words[k] for k in i]), "near": pa.array([words[k] for k in j]), "near_n": n[j]})

    tiles = _halves(words, tile_rows).repartition(*order).sortWithinPartitions(*order)
    return tiles.mapInArrow(compare, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word with the more frequent word that it is probably a variant of.

    ``words`` holds distinct words and counts (word, n). Adds form (the most frequent
    word one edit away, the smaller word if two are as frequent; NULL unless it is
    ``ratio`` times as frequent), root (the end of the chain of forms, the word itself
    without one), n_near (words one edit away) and form_n. No words, no rows."""
    words = store_table(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    frequent = -F.col("best.minus") >= ratio * F.col("n")
    formed = store_table(
        words.join(best, "word", "left").select(
            "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.minus")).alias("form_n"),
        ),
        "word-forms",
    )
    # A form is ``ratio`` times as frequent, which bounds a chain; every round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio))))):
        roots = store_table(roots, "word-roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The spelling forms of all frequent enough words of the texts."""
    return spelling_forms(word_counts(documents))
