"""Secret scan over a trigram index.

Each rule's regular expression is turned into a Boolean query over the
trigrams that any match must contain. Texts are indexed block by block: a
posting list per needed trigram. Intersected and united postings name the
candidate texts of a rule, and only these run its expression. A rule without
mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from functools import reduce
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from wirewatch.llm.texts import text_slices

# kind: expression, group that is measured, least length of that group. Shorter matches are dropped.
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
MASK = "<secret>"
_MOST_STRINGS = 64

SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)


def _strings(node) -> set[str] | None:
    """All strings a syntax node can match, lower-cased; None if unbounded or too many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        parts = [_sequence(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        part = _sequence(value[2])
        return None if part is None else part | {""}
    return None


def _sequence(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        part = _strings(node)
        if part is None or len(found) * len(part) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> list[list[set[bytes]]]:
    """Trigrams that every match of ``pattern`` contains, case ignored.

    A list of conditions that must all hold; each is a list of alternatives, and
    an alternative holds if all of its trigrams occur. Empty: nothing is mandatory."""
    query: list[list[set[bytes]]] = []
    run = {""}

    def close() -> None:
        options = [{s[i : i + 3].encode() for i in range(len(s) - 2)} for s in run]
        if all(options) and all(s.isascii() for s in run):
            query.append(options)

    def visit(nodes) -> None:
        nonlocal run
        for node in nodes:
            part = _strings(node)
            if part is not None and len(run) * len(part) <= _MOST_STRINGS:
                run = {a + b for a in run for b in part}
                continue
            close()
            run = part if part is not None else {""}
            if part is None and node[0] is op.SUBPATTERN:
                visit(node[1][3])
                close()
                run = {""}

    visit(parser.parse(pattern))
    close()
    return query


class BlockIndex:
    """Posting lists of the wanted trigrams over one block of texts."""

    def __init__(self, wanted: list[bytes]):
        self.wanted = wanted
        self.codes = np.zeros(1 << 24, np.uint8)
        for i, gram in enumerate(wanted, 1):
            self.codes[int.from_bytes(gram)] = i
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32

    def postings(self, data: np.ndarray, at: np.ndarray) -> dict[bytes, np.ndarray]:
        low = self.lower[data]
        gram = self.codes[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]] if len(low) > 2 else np.zeros(0, np.uint8)
        where = np.flatnonzero(gram)
        row = np.searchsorted(at, where, "right") - 1
        inside = where + 3 <= at[row + 1]
        which = gram[where]
        return {g: np.unique(row[inside & (which == i)]) for i, g in enumerate(self.wanted, 1)}


def candidates(query: list[list[set[bytes]]], postings: dict[bytes, np.ndarray], rows: int) -> np.ndarray:
    """Rows that satisfy a trigram query; all rows if it asks for nothing."""
    both = lambda lists: reduce(np.intersect1d, lists)
    if not query:
        return np.arange(rows)
    return both([reduce(np.union1d, [both([postings[g] for g in sorted(option)]) for option in options]) for options in query])


def _finder(rules: dict):
    """Function of an array of texts: per text its secrets as (start, place of the rule, end), sorted."""
    kinds = list(rules)

    def find(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        queries = {k: trigram_query(p) for k, (p, _, _) in rules.items()}
        index = BlockIndex(sorted({g for q in queries.values() for options in q for o in options for g in o}))
        exact = {k: re.compile(p, re.ASCII) for k, (p, _, _) in rules.items()}
        # The shortest match that counts, for a first look at the raw bytes of texts scanned in full.
        quick = {k: re.compile(p[:-1].encode() + b"{%d}" % least) for k, (p, g, least) in rules.items() if not queries[k] and g == 0 and re.fullmatch(r"\[[\x20-\x5c\x5e-\x7e]+\]\+", p)}
        found: list[list] = [[] for _ in range(len(texts))]
        for first, data, at in text_slices(texts):
            postings, raw = index.postings(data, at), data.tobytes()
            for order, kind in enumerate(kinds):
                _, group, least = rules[kind]
                for row in candidates(queries[kind], postings, len(at) - 1).tolist():
                    if kind in quick and not quick[kind].search(raw, at[row], at[row + 1]):
                        continue
                    text = raw[at[row] : at[row + 1]].decode()
                    found[first + row] += [(m.start(), order, m.end()) for m in exact[kind].finditer(text) if m.end(group) - m.start(group) >= least]
        return [sorted(f) for f in found]

    return find


def secret_spans(rules: dict = RULES):
    """Column function: the secrets of a text as (kind, start, end) in code points, end exclusive.

    Spans come by start, then in the order of ``rules``. NULL counts as empty."""
    kinds, find = list(rules), _finder(rules)

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": kinds[o], "start": s, "end": e} for s, o, e in f] for f in find(texts)], pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, SPANS)


def masked_text(rules: dict = RULES, mask: str = MASK):
    """Column function: a text with ``mask`` for each stretch of secrets; NULL if it has none."""
    find = _finder(rules)

    def compute(texts: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts, find(texts)):
            text, parts, done = value.as_py() if spans else "", [], 0
            for start, _, end in spans:
                if start >= done:
                    parts += [text[done:start], mask]
                done = max(done, end)
            out.append("".join(parts) + text[done:] if spans else None)
        return pa.array(out, pa.string())

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, StringType())


def scan_documents(documents: DataFrame) -> DataFrame:
    """Count and list the secrets of every text.

    Returns doc_id, a count per base kind, base_sha256 (digest of the base
    spans) and spans, each span written kind:start:end and comma-joined. A text
    without secrets has zero counts and an empty list."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return documents.select("doc_id", secret_spans()("text").alias("_spans")).select(
        "doc_id",
        *[count(k) for k in BASE_KINDS],
        F.sha2(listed(F.filter("_spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("_spans")).alias("spans"),
    )


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``<secret>``; overlapping secrets are replaced as one.

    ``n_chars`` follows the new text. Texts without secrets stay as they are."""
    masked = F.col("_masked")
    new = {"text": masked, "n_chars": F.length(masked)}
    return documents.select("*", masked_text()("text").alias("_masked")).select(
        *[F.when(masked.isNotNull(), new[c].cast(t.dataType)).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c, t in zip(documents.columns, documents.schema)]
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of all stored documents."""
    return scan_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
