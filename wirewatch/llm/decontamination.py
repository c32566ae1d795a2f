"""Benchmark decontamination by pigeonhole edit matching.

A test item is split into one piece more than the edits that it may have anywhere, and
into three at least. So a passage with these edits, or with one word replaced, which
touches two pieces at most, leaves a piece untouched, and exact hits of the pieces name
every place worth checking. Each place is verified with Myers' bit-parallel edit
distance. Very short items have no edits and are found as whole words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

ERROR_RATE = 0.04  # edits per character of an item, wherever they are
WORD_EDITS = 12  # that replace one word by another; any item of 80 characters or more may have so many
WORD_RATE = 0.15  # edits per character of a shorter item
LEAST_PIECES = 3
SHORT_ITEM = 24  # characters; shorter items must occur exactly
# Three trigrams change with an edit, and two more than its characters with a word. A place that lacks
# so many more of an item's trigrams is not verified.
SPARE_TRIGRAMS = 6
BLOCK_BYTES = 8 << 20  # of test items that are searched at a time

MATCHES = ArrayType(
    StructType([StructField("item_id", LongType()), StructField("distance", IntegerType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)


# The map below, once built. A cached function could not be sent to executors that lack this package.
_FOLD: list[np.ndarray] = []


def _fold_table() -> np.ndarray:
    """Code point map for matching: lower case; punctuation, symbols, controls and white space to space."""
    if _FOLD:
        return _FOLD[0]
    table = np.arange(0x110000, dtype=np.uint32)
    for code in (*range(0x20000), *range(0xE0000, 0xE0200)):  # the planes between hold ideographs only
        char = chr(code)
        if unicodedata.category(char) in ("Cc", "Cf") or unicodedata.category(char)[0] in "PSZ":
            table[code] = 32
        elif len(lower := char.lower()) == 1:
            table[code] = ord(lower)
    _FOLD.append(table)
    return table


def folded(text: str) -> tuple[str, np.ndarray]:
    """Text for matching, and the place of each of its characters in ``text``.

    Letters are lower-cased, runs of white space and punctuation become one space."""
    flat = _fold_table()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    keep = np.ones(len(flat), bool)
    keep[1:] = (flat[1:] != 32) | (flat[:-1] != 32)
    where = np.flatnonzero(keep)
    return flat[where].tobytes().decode("utf-32-le"), where


def error_budget(length: int, error_rate: float) -> int:
    """Edits that a copy of an item of so many characters may have."""
    return max(int(length * error_rate), min(WORD_EDITS, int(length * WORD_RATE)))


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any substring of ``text``, and where the first such substring ends."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, high = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best, end = score, 0
    for j, char in enumerate(text, 1):
        eq = masks.get(char, 0)
        across = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & high) - bool(down & high)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(eq | minus | up)), up & (eq | minus)
        if score < best:
            best, end = score, j
    return best, end


def _trigrams(text: str) -> set[str]:
    return set(map("".join, zip(text, text[1:], text[2:])))


class ItemSearch:
    """Finds the items of one block in folded texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, short_item: int):
        self.items, self.known, self.error_rate, pieces = [], {}, error_rate, {}
        for item_id, text in items:
            flat = folded(text or "")[0].strip()
            if not flat:
                continue
            exact = len(flat) < short_item
            budget = 0 if exact else error_budget(len(flat), error_rate)
            count = 1 if exact else max(int(len(flat) * error_rate) + 1, LEAST_PIECES)
            cuts = [i * len(flat) // count for i in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(flat[a:b], []).append((len(self.items), b))
            self.items.append((item_id, flat, budget))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def trigrams(self, which: int) -> set[str]:
        if which not in self.known:
            self.known[which] = _trigrams(self.items[which][1])
        return self.known[which]

    def search(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Per item_id the closest passage within its budget: distance, start, end."""
        found: dict[int, tuple[int, int, int]] = {}
        hits: dict[int, list[int]] = {}  # where each item would start
        for last, places in self.pieces.iter(text) if self.items else ():
            for which, piece_end in places:
                hits.setdefault(which, []).append(last + 1 - piece_end)
        for which, starts in hits.items():
            item_id, item, budget = self.items[which]
            checked = None
            for start in sorted(set(starts)):
                if found.get(item_id, (1,))[0] == 0:
                    break  # an exact copy is known
                if start >= 0 and text.startswith(item, start):
                    distance, begin, end = 0, start, start + len(item)
                    if not budget and (text[start - 1 : start].strip() or text[end : end + 1].strip()):
                        continue  # part of a longer word
                elif not budget or checked is not None and start - checked <= budget:
                    continue  # pieces of one passage, moved by its edits
                else:
                    checked, begin = start, max(0, start - budget)
                    near = text[begin : start + len(item) + 2 * budget]
                    if len(self.trigrams(which) - _trigrams(near)) > max(3 * int(len(item) * self.error_rate), budget + 2) + SPARE_TRIGRAMS:
                        continue
                    distance, end = best_match(item, near)
                    begin, end = max(begin, begin + end - len(item)), begin + end
                if distance <= budget:
                    found[item_id] = min(found.get(item_id, (distance, begin, end)), (distance, begin, end))
        return found


def benchmark_matches(items: list[tuple[int, str]], error_rate: float = ERROR_RATE, short_item: int = SHORT_ITEM):
    """Column function: the test items that a text contains, with distance and place in code points."""
    built: list[ItemSearch] = []  # once a task

    def compute(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(ItemSearch(items, error_rate, short_item))
        out = []
        for value in texts:
            own = value.as_py() or ""
            flat, where = folded(own)
            place = lambda i: int(where[i]) if i < len(where) else len(own)
            out.append([
                {"item_id": item_id, "distance": distance, "start": place(start), "end": place(end)}
                for item_id, (distance, start, end) in built[0].search(flat).items()
            ])
        return pa.array(out, pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "start": pa.int32(), "end": pa.int32()})))

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, MATCHES)


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of at most ``block_bytes`` (or one item), so none outgrows a task."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(row.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and test item it contains within the item's error budget.

    Returns doc_id, item_id, distance (edits, after folding case and
    punctuation), start and end of the closest passage in code points. Passages with up
    to ``error_rate`` edits a character or one replaced word are found; items under
    ``SHORT_ITEM`` characters only as exact whole words. NULL and empty texts and items
    match nothing; items that share an id count as one."""
    found = None
    for block in item_blocks(benchmark):
        part = documents.select("doc_id", F.explode(benchmark_matches(block, error_rate)("text")).alias("_m")).select("doc_id", "_m.*")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that contain no test item."""
    for block in item_blocks(benchmark):
        documents = documents.where(F.size(benchmark_matches(block, error_rate)("text")) == 0)
    return documents


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test items found in all stored documents."""
    return contaminated(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
