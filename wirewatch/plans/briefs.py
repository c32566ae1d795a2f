"""Extractive summaries: the sentences that have most in common with the rest of their text.

Sentences are the nodes of a graph whose edges weigh how many words two of them
share. A sentence that belongs to no topic of the text, such as a greeting or a legal
note at its start, has light edges and is not picked.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirewatch.functions import text
from wirewatch.operators.models import Backend, BatchFn
from wirewatch.plans.reports import MIN_BODY_CHARS

MIN_WORDS, MAX_WORDS = 20, 60
# A sentence that one source has under so many links is boilerplate.
BOILERPLATE_LINKS = 3
# Ends of sentences: ., ! or ? before a space, and the ideographic full stop.
SENTENCE_END = r"(?<=[.!?])(?= )|(?<=。)"
WORD_RE = r"[\p{L}\p{Nd}]+"


def central_order(sentences: list[list[str]]) -> list[int]:
    """Sentences, each a list of words, by mean similarity to the others, highest first, then in order.

    The similarity of two sentences is the share of their distinct words that both have."""
    words = [set(s) for s in sentences]
    places: dict[str, list[int]] = {}
    for i, own in enumerate(words):
        for word in own:
            places.setdefault(word, []).append(i)
    size, n = np.array([len(w) for w in words]), len(words)
    mean = []
    for i, own in enumerate(words):
        both = np.bincount(np.concatenate([places[w] for w in own]), minlength=n) if own else np.zeros(n)
        shares = both / np.maximum(size[i] + size - both, 1)
        mean.append(round(float(shares.sum() - shares[i]) / max(n - 1, 1), 9))
    return sorted(range(n), key=lambda i: (-mean[i], i))


def pick_sentences(sizes: list[int], order: list[int], least: int, most: int) -> list[int]:
    """Go down ``order`` until the sentences have ``least`` words, leaving out any that
    would take them over ``most``; returned in text order."""
    picked, words = [], 0
    for i in order:
        if words >= least:
            break
        if words + sizes[i] <= most:
            picked.append(i)
            words += sizes[i]
    return sorted(picked)


def article_briefs(report_rows: DataFrame, least: int = MIN_WORDS, most: int = MAX_WORDS) -> DataFrame:
    """The central sentence and a brief of ``least`` to ``most`` words for every report row.

    Rows whose cleaned summary is under 30 characters are left out. A sentence that one
    source has under three or more links counts as boilerplate, wherever it stands. Of an
    article with nothing else, central is NULL and the brief empty."""
    rows = report_rows.select("report_id", "article_no", "source", text.null_as_empty("link").alias("link"), text.clean_text("summary").alias("body"))
    rows = rows.where(F.length("body") >= MIN_BODY_CHARS)
    parts = F.transform(F.split("body", SENTENCE_END), lambda s: F.trim(s))
    told = rows.select("report_id", "article_no", "source", "link", F.posexplode(parts).alias("at", "sentence")).where("sentence <> ''")
    repeated = told.groupBy("source", "sentence").agg(F.countDistinct("link").alias("links")).where(F.col("links") >= BOILERPLATE_LINKS)
    own = told.join(repeated, ["source", "sentence"], "left_anti")
    words = F.regexp_extract_all(F.lower("sentence"), F.lit(WORD_RE), F.lit(0))
    grouped = own.groupBy("report_id", "article_no").agg(F.array_sort(F.collect_list(F.struct("at", "sentence", words.alias("words")))).alias("own"))

    def brief(sentences: pa.Array, words: pa.Array) -> pa.Array:
        out = []
        for said, spoken in zip(sentences.to_pylist(), words.to_pylist()):
            order = central_order(spoken)
            picked = pick_sentences([len(w) for w in spoken], order, least, most)
            out.append({"central": said[order[0]], "brief": " ".join(said[i] for i in picked)})
        return pa.array(out, pa.struct({"central": pa.string(), "brief": pa.string()}))

    brief.__annotations__ = {"sentences": pa.Array, "words": pa.Array, "return": pa.Array}
    briefs = grouped.select("report_id", "article_no", F.arrow_udf(brief, "central string, brief string")(F.col("own.sentence"), F.col("own.words")).alias("b"))
    return rows.select("report_id", "article_no").join(briefs, ["report_id", "article_no"], "left").select(
        "report_id", "article_no", "b.central", F.coalesce("b.brief", F.lit("")).alias("brief")
    )


class CentralSentenceSummarizer(Backend):
    """Extractive stand-in for a summarization model: the most central sentences of the
    prompt's body, in text order (words, not model tokens)."""

    name = "central-sentences"

    def __init__(self, min_words: int = MIN_WORDS, max_words: int = MAX_WORDS):
        self.min_words, self.max_words = min_words, max_words

    def __call__(self) -> BatchFn:
        return lambda prompts: [self.summarize(p) for p in prompts]

    def summarize(self, prompt: str) -> str:
        found = re.search(r"Body: (.*?)(?:\n\n|$)", prompt, flags=re.S)
        sentences = [s for s in re.split(r"(?<=[.!?])\s+|(?<=。)", (found[1] if found else prompt).strip()) if s]
        words = [re.findall(r"[^\W_]+", s.lower()) for s in sentences]
        order = central_order(words)
        picked = pick_sentences([len(w) for w in words], order, self.min_words, self.max_words)
        # A body of one endless sentence is cut.
        return " ".join(sentences[i] for i in picked) or " ".join(" ".join(sentences[:1]).split()[: self.max_words])
