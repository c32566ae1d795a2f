"""SentencePiece encoding and decoding with N-best segmentation.

A text's piece lattice has an edge for every vocabulary piece that occurs in
it. No piece crosses from a word into the following spaces, so the lattice falls
apart into chunks (spaces and a word) that can be searched on their own. The
forward Viterbi pass gives the best score up to each position; these scores are
exact heuristics for an A* search from the end, which yields segmentations in
order of score.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import chain, count
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

N_BEST = 3
SLICE_CHARS = 4 << 20  # of text that is segmented at a time
MEMO_CHUNKS = 600_000  # segmented chunks that a task remembers before it starts anew
VECTOR_CHARS = 48  # longer chunks are segmented one by one
NONE = float("-inf")

_CHANGE = StructType([StructField("token", IntegerType()), StructField("length", IntegerType()), StructField("ids", ArrayType(IntegerType()))])
_ALTERNATIVE = StructType([StructField("score", DoubleType()), StructField("changes", ArrayType(_CHANGE))])
ENCODED = StructType([
    StructField("ids", ArrayType(IntegerType())), StructField("score", DoubleType()),
    StructField("exact", BooleanType()), StructField("alternatives", ArrayType(_ALTERNATIVE)),
])


@dataclass
class Vocabulary:
    """Pieces with spaces as spaces, their log weights, and the ids of the 256 bytes."""

    ids: dict[str, int]
    weights: dict[str, float]
    bytes: list[int]
    byte_weight: float
    reach: dict[str, int] = field(default_factory=dict)  # first two characters: longest piece

    def __post_init__(self):
        for piece in self.ids:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces.

    Unigram models score pieces by log probability. BPE models only rank them;
    a rank r then weighs -log(r + 2), as in text whose pieces follow Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids, scores, raw = {}, {}, [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            raw[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = piece.replace("▁", " ")
            ids[piece], scores[piece] = i, model.get_score(i)
    ranked = all(s == int(s) for s in scores.values())
    weights = {p: -log(2 - s) if ranked else s for p, s in scores.items()}
    return Vocabulary(ids, weights, raw, min(weights.values()) - 1)


@dataclass
class Segments:
    """Best segmentations of distinct chunks: their ids end to end, and per chunk where they
    start, how many they are, their score and what the second best scores less."""

    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    scores: np.ndarray
    costs: np.ndarray


    def __add__(self, more: Segments) -> Segments:
        join = lambda name: np.concatenate([getattr(self, name), getattr(more, name)])
        return Segments(join("ids"), np.concatenate([self.starts, more.starts + len(self.ids)]), join("sizes"), join("scores"), join("costs"))


class Lattice:
    """Searches the piece lattice of texts, chunk by chunk."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.ranked: dict[str, list] = {}
        self.places: dict[str, int] = {}
        self.known = self.segment([])
        joins = any("\n" in p for p in vocabulary.ids)
        self.chunks = re.compile(" +[^ ]*" if joins else r" +[^ \n]*|\n+|[^ \n]+").findall
        self.longest = max(vocabulary.reach.values())
        pieces = list(vocabulary.ids)
        keys = np.array([_piece_key(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_ids = np.array([vocabulary.ids[p] for p in pieces], np.int32)[order]
        self.key_weights = np.array([vocabulary.weights[p] for p in pieces])[order]
        # Hashed: strings that a piece may start with, and that may be pieces.
        self.begins, self.maybe = np.zeros(1 << 20, bool), np.zeros(1 << 20, bool)
        self.begins[np.array([_piece_key(p) for p in {p[:i] for p in pieces for i in range(1, len(p) + 1)}], np.uint64) >> np.uint64(44)] = True
        self.maybe[self.keys >> np.uint64(44)] = True

    def learn(self, chunks: Iterable[str]) -> None:
        """Segment the chunks that are new and put them into ``places`` and ``known``."""
        if len(self.places) > MEMO_CHUNKS:
            self.places, self.ranked, self.known = {}, {}, self.segment([])
        new = [c for c in dict.fromkeys(chunks) if c not in self.places]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.known += self.segment(new)

    def segment(self, chunks: list[str]) -> Segments:
        """Best segmentations of distinct chunks; those of one length are searched together."""
        by_length: dict[int, list[int]] = {}
        for at, chunk in enumerate(chunks):
            by_length.setdefault(len(chunk), []).append(at)
        sizes, scores, costs = np.zeros(len(chunks), np.int64), np.zeros(len(chunks)), np.zeros(len(chunks))
        rows, ids = [], []
        for length, places in by_length.items():
            alone = places
            if length <= VECTOR_CHARS:
                at = np.array(places)
                done, sizes[at], scores[at], costs[at], found = self._forward_all([chunks[p] for p in places], length)
                rows.append(at[done])
                ids.append(found)
                alone = at[~done].tolist()
            for p in alone:
                best, second, back = self.forward(chunks[p])
                own, end = [], length
                while end:
                    own.append(self.ids(chunks[p][back[end] : end]))
                    end = back[end]
                own = np.fromiter(chain.from_iterable(reversed(own)), np.int32)
                sizes[p], scores[p], costs[p] = len(own), best[-1], best[-1] - second[-1]
                rows.append(np.array([p]))
                ids.append(own)
        order = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        starts = np.zeros(len(chunks), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return Segments(np.concatenate(ids) if ids else np.zeros(0, np.int32), starts, sizes, scores, costs)

    def _forward_all(self, chunks: list[str], n: int):
        """``forward`` for many chunks of n characters, and their ids.

        Returns which chunks could be spelled in pieces alone, then per chunk the
        number of ids, score and cost of the second best, and the ids of the former."""
        chars = np.array(chunks, f"<U{n}").view(np.uint32).reshape(len(chunks), n).T.astype(np.uint64)
        best, second = np.full((n + 1, len(chunks)), NONE), np.full((n + 1, len(chunks)), NONE)
        back, piece = np.zeros((n + 1, len(chunks)), np.int32), np.zeros((n + 1, len(chunks)), np.int32)
        best[0], done = 0, np.ones(len(chunks), bool)
        for i in range(n):
            open_rows, key = np.arange(len(chunks)), np.zeros(len(chunks), np.uint64)
            for j in range(i + 1, min(n, i + self.longest) + 1):
                key = _next_key(key, chars[j - 1, open_rows])
                slot = key >> np.uint64(44)
                hit = np.flatnonzero(self.maybe[slot])
                at = np.searchsorted(self.keys, key[hit]).clip(max=len(self.keys) - 1)
                real = self.keys[at] == key[hit]
                row, at = open_rows[hit[real]], at[real]
                goes_on = self.begins[slot]
                open_rows, key = open_rows[goes_on], key[goes_on]
                if j == i + 1 and len(row) < len(chunks):
                    spelled = np.zeros(len(chunks), bool)
                    spelled[row] = True
                    done &= spelled
                score, other, old = best[i, row] + self.key_weights[at], second[i, row] + self.key_weights[at], best[j, row]
                wins = score > old
                second[j, row] = np.where(wins, np.maximum(old, other), np.maximum(second[j, row], score))
                row = row[wins]
                best[j, row], back[j, row], piece[j, row] = score[wins], i, self.key_ids[at[wins]]
        rows = np.flatnonzero(done)
        end, steps = np.full(len(rows), n), []
        while end.any():
            steps.append(np.where(end > 0, piece[end, rows], -1))
            end = np.where(end > 0, back[end, rows], 0)
        ids = np.array(steps[::-1], np.int32).reshape(len(steps), len(rows)).T
        sizes = np.zeros(len(chunks), np.int64)
        sizes[rows] = (ids >= 0).sum(axis=1)
        with np.errstate(invalid="ignore"):
            return done, sizes, best[n], best[n] - second[n], ids[ids >= 0]

    def ids(self, piece: str) -> tuple[int, ...]:
        own = self.v.ids.get(piece)
        return (own,) if own is not None else tuple(self.v.bytes[b] for b in piece.encode())

    def weight(self, piece: str) -> float | None:
        """Weight of an edge; a character without a piece of its own is spelled in bytes."""
        own = self.v.weights.get(piece)
        return self.v.byte_weight * len(piece.encode()) if own is None and len(piece) == 1 else own

    def forward(self, chunk: str) -> tuple[list[float], list[float], list[int]]:
        """Viterbi: best and second best score up to each position, and where the best one's last piece starts."""
        n, weights, reach = len(chunk), self.v.weights.get, self.v.reach.get
        best, second, back = [0.0] + [NONE] * n, [NONE] * (n + 1), [0] * (n + 1)
        for i in range(n):
            here, other = best[i], second[i]
            for j in range(i + 1, min(n, i + reach(chunk[i : i + 2], 1)) + 1):
                w = weights(chunk[i:j])
                if w is None:
                    if j > i + 1:
                        continue
                    w = self.weight(chunk[i])
                if here + w > best[j]:
                    second[j] = max(best[j], other + w)
                    best[j], back[j] = here + w, i
                elif here + w > second[j]:
                    second[j] = here + w
        return best, second, back

    def n_best(self, chunk: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best segmentations as (score, ids): A* from the end, guided by the forward scores.

        The n best ways to the end from a position are the first n that reach it, so
        no position is followed more often, however many segmentations score the same."""
        best, order = self.forward(chunk)[0], count()
        followed = [0] * (len(chunk) + 1)
        found, agenda = [], [(-best[-1], next(order), 0.0, len(chunk), None)]
        while agenda and len(found) < n:
            total, _, done, end, path = heapq.heappop(agenda)
            followed[end] += 1
            if followed[end] > n:
                continue
            if end == 0:
                ids: list[int] = []
                while path:
                    piece, path = path
                    ids += self.ids(piece)
                found.append((-total, tuple(ids)))
                continue
            for start in range(max(0, end - self.longest), end):
                w = self.weight(chunk[start:end])
                if w is not None:
                    heapq.heappush(agenda, (-(best[start] + w + done), next(order), done + w, start, (chunk[start:end], path)))
        return found

    def alternatives(self, chunks: list[str], costs: np.ndarray, sizes: np.ndarray, score: float, n: int) -> list[dict]:
        """The 2nd to n-th best segmentations of a text, as changes to the best one.

        They differ from it only in the n - 1 chunks whose second best costs least."""
        near = np.argpartition(costs, n - 2)[: n - 1] if len(costs) > n else np.arange(len(costs))
        combined = [(0.0, ())]
        for at in sorted(near[np.isfinite(costs[near])].tolist()):
            ranks = self.ranked.get(chunks[at])
            if ranks is None:
                ranks = self.ranked[chunks[at]] = self.n_best(chunks[at], n)
            steps = [(ranks[0][0] - s, ((at, ids),) if i else ()) for i, (s, ids) in enumerate(ranks)]
            combined = heapq.nsmallest(n, [(a + b, x + y) for a, x in combined for b, y in steps], key=lambda c: c[0])
        change = lambda at, ids: {"token": int(sizes[:at].sum()), "length": int(sizes[at]), "ids": ids}
        return [{"score": score - less, "changes": [change(*c) for c in changes]} for less, changes in combined[1:]]


_FACTOR = 0x9E3779B97F4A7C15


def _next_key(key: np.ndarray, char: np.ndarray) -> np.ndarray:
    """Hash of a string from the hash of all but its last character."""
    return (key ^ (char + np.uint64(1))) * np.uint64(_FACTOR)


def _piece_key(piece: str) -> int:
    key = 0
    for char in piece:
        key = (key ^ ord(char) + 1) * _FACTOR & 0xFFFFFFFFFFFFFFFF
    return key


def decode_ids(ids: list[int], pieces: dict[int, bytes]) -> str:
    """Text of piece ids; ``pieces`` maps ids to UTF-8. The space put before every text goes again."""
    return b"".join(map(pieces.__getitem__, ids)).decode(errors="replace")[1:]


def piece_bytes(vocabulary: Vocabulary) -> dict[int, bytes]:
    return {i: p.encode() for p, i in vocabulary.ids.items()} | {i: bytes([b]) for b, i in enumerate(vocabulary.bytes)}


def encode(vocabulary: Vocabulary, n: int = N_BEST):
    """Column function: the best segmentation of a text and the next n - 1.

    Gives ids, score, exact (decoding gives the text back) and alternatives,
    each a score and the stretches of ids (token, length) that it replaces. NULL
    and empty texts have no ids."""
    kind = pa.struct({"score": pa.float64(), "changes": pa.list_(pa.struct({"token": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}))})

    built: list = []  # once a task

    def compute(texts: pa.Array) -> pa.Array:
        if not built:
            built[:] = Lattice(vocabulary), piece_bytes(vocabulary)
        lattice, pieces = built
        ids, sizes, scores, exact, others = [], [], [], [], []

        def segment(rows: list[tuple[str, list[str]]]) -> None:
            lattice.learn(chain.from_iterable(chunks for _, chunks in rows))
            places, known = lattice.places, lattice.known
            for text, chunks in rows:
                at = np.fromiter(map(places.__getitem__, chunks), np.int64, len(chunks))
                size = known.sizes[at]
                own = known.ids[np.repeat(known.starts[at] - np.cumsum(size) + size, size) + np.arange(size.sum())]
                ids.append(own)
                sizes.append(len(own))
                scores.append(float(known.scores[at].sum()))
                exact.append(not text or decode_ids(own.tolist(), pieces) == text)
                others.append(lattice.alternatives(chunks, known.costs[at], size, scores[-1], n) if n > 1 else [])

        rows, waiting = [], 0
        for value in texts:
            text = value.as_py() or ""
            rows.append((text, lattice.chunks(" " + text) if text else []))
            waiting += len(text)
            if waiting >= SLICE_CHARS:
                segment(rows)
                rows, waiting = [], 0
        segment(rows)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        starts = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        columns = [pa.ListArray.from_arrays(starts, pa.array(flat)), pa.array(scores, pa.float64()), pa.array(exact, pa.bool_()), pa.array(others, pa.list_(kind))]
        return pa.StructArray.from_arrays(columns, ["ids", "score", "exact", "alternatives"])

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, ENCODED)


def decode(vocabulary: Vocabulary):
    """Column function: the text of an array of piece ids; NULL stays NULL."""

    def compute(ids: pa.Array) -> pa.Array:
        pieces = piece_bytes(vocabulary)
        return pa.array([decode_ids(i.as_py(), pieces) if i.is_valid else None for i in ids], pa.string())

    compute.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, StringType())


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, n: int = N_BEST) -> DataFrame:
    """Returns doc_id, n_tokens, ids, score, exact and alternatives for every text."""
    return documents.select("doc_id", encode(vocabulary, n)("text").alias("_e")).select(
        "doc_id", F.size("_e.ids").alias("n_tokens"), "_e.*"
    )


def default_model() -> str:
    """The BPE piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all stored documents."""
    return encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), read_vocabulary(default_model()))
