"""Language identification with language-bitmask n-gram filters.

Each language has a set of frequent byte 4-grams. All sets share one bit-sliced
Bloom filter: a slot holds one bit per language, and the AND of a 4-gram's slots
names every language that contains it. A text's 4-grams are looked up at once,
counted per language, corrected for the filter's false positives, and the
language with the most decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wirewatch.llm.texts import text_slices

MAX_TEXTS = 5_000  # labelled texts per language used for training, about
GRAMS = 6_000  # most frequent 4-grams kept per language
SLOT_BITS = 17
UNKNOWN = "und"
_FACTORS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)  # odd multipliers of the filter's hash functions
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
# Sign, digit and white-space bytes carry no language.
_LOWER[[c for c in range(128) if not chr(c).isalpha()]] = 32


@dataclass
class LanguageFilters:
    languages: list[str]  # most common first
    slots: np.ndarray  # (2 ** SLOT_BITS, bytes of languages) bits
    false_rate: np.ndarray  # per language: chance that a foreign 4-gram passes


def _grams(data: np.ndarray) -> np.ndarray:
    """The 4-gram that starts at each byte but the last three, case and signs folded."""
    low = _LOWER[data]
    return low[:-3] << 24 | low[1:-2] << 16 | low[2:-1] << 8 | low[3:] if len(low) > 3 else np.zeros(0, np.uint32)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint32(f)) >> np.uint32(32 - SLOT_BITS) for f in _FACTORS]


def _inside(at: np.ndarray, size: int) -> np.ndarray:
    """Marks 4-gram starts that do not run over the end of their text."""
    ok = np.ones(size, bool)
    for back in (1, 2, 3):
        ends = at[1:-1] - back
        ok[ends[(ends >= 0) & (ends < size)]] = False
    return ok


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        for first, data, at in text_slices(batch.column("text")):
            codes = lang.indices.to_numpy()[first : first + len(at) - 1].astype(np.uint64)
            grams = _grams(data)
            owner = np.repeat(codes, np.diff(at))[: len(grams)]
            keys, counts = np.unique((owner << np.uint64(32) | grams)[_inside(at, len(grams))], return_counts=True)
            names = lang.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
            yield pa.record_batch([names, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def train_filters(documents: DataFrame, max_texts: int = MAX_TEXTS, grams: int = GRAMS) -> LanguageFilters:
    """Learn from text and lang, about ``max_texts`` texts per language; rows with NULLs are ignored."""
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(sizes, key=lambda l: (-sizes[l], l))
    if not languages:
        return LanguageFilters([], np.zeros((1 << SLOT_BITS, 1), np.uint8), np.zeros(0))
    share = F.create_map(*[x for l in languages for x in (F.lit(l), F.lit(min(1.0, max_texts / sizes[l])))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = chosen.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    frequent = counts.withColumn("place", place).where(F.col("place") <= grams).select("lang", "gram").toPandas()
    slots = np.zeros((1 << SLOT_BITS, (len(languages) + 7) // 8), np.uint8)
    for i, language in enumerate(languages):
        own = frequent.gram[frequent.lang == language].to_numpy().astype(np.uint32)
        for slot in _slots(own):
            slots[slot, i // 8] |= 1 << i % 8
    filled = np.unpackbits(slots, axis=1, bitorder="little")[:, : len(languages)].mean(axis=0)
    return LanguageFilters(languages, slots, filled ** len(_FACTORS))


def identify(filters: LanguageFilters) -> Column:
    """Column function of a text: struct of lang and score, the language's share of all corrected counts.

    A text that is NULL or has no letter is ``und`` with score 0. A text with
    letters but no known 4-gram gets the most common language, score 0."""
    result = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

    def compute(texts: pa.Array) -> pa.Array:
        count = len(filters.languages)
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        for first, data, at in text_slices(texts):
            grams = _grams(data)
            inside, slots = _inside(at, len(grams)), _slots(grams)
            size = np.zeros(len(at) - 1, np.int64)
            hits = np.zeros((len(at) - 1, count))
            for piece in range(filters.slots.shape[1]):
                table = np.ascontiguousarray(filters.slots[:, piece])
                found = table[slots[0]] & table[slots[1]] & table[slots[2]]
                found[~inside] = 0
                width = min(8, count - 8 * piece)
                for row in range(len(at) - 1):
                    masks = np.bincount(found[at[row] : at[row + 1]], minlength=256)
                    hits[row, 8 * piece : 8 * piece + width] = (masks @ bits)[:width]
                    size[row] = max(0, at[row + 1] - at[row] - 3)
            true = np.maximum(0, (hits - size[:, None] * filters.false_rate) / (1 - filters.false_rate))
            rows = slice(first, first + len(at) - 1)
            best[rows] = true.argmax(axis=1)
            score[rows] = true.max(axis=1) / np.maximum(true.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays([pa.array(filters.languages).take(pa.array(best)), pa.array(score.clip(0, 1))], ["lang", "score"])

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not filters.languages:
        return nothing
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, F.arrow_udf(compute, result)("text")).otherwise(nothing)


def identify_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Predict every text's language from filters learned on the rows that ``held_out`` (of doc_id) spares.

    Returns doc_id, held_out, lang_pred and score (0 to 1)."""
    filters = train_filters(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), identify(filters).alias("_l")).select(
        "doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), F.col("_l.score").alias("score")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all stored documents; a quarter of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), held_out)
