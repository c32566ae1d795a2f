"""A glossary of words and set phrases, learned from translated texts.

Words that occur only side by side form one term. A term's English is the phrase of
one to four words that keeps company with it best: the Dice coefficient of the pairs
that hold the one and the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirewatch.functions.text import HANGUL_ANY_PATTERN
from wirewatch.session import store_table

WORD_RE = r"[\p{L}\p{Nd}]+"
LEAST_PAIRS = 10
MOST_WORDS = 4


def _words(c: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(WORD_RE), F.lit(0))


def set_phrases(texts: DataFrame, least: int = LEAST_PAIRS) -> DataFrame:
    """(term, first): frequent Korean words, those that occur only side by side joined.

    ``texts``: pair_id, ko (words in order). ``first`` is the term's first word; a text
    holds the term exactly if it holds that word."""
    ko = F.col("ko")
    around = F.transform(ko, lambda w, i: F.struct(w.alias("word"), F.get(ko, i - 1).alias("before"), F.get(ko, i + 1).alias("after")))
    one = lambda c: F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)).alias(c)
    words = texts.select("pair_id", F.inline(around)).groupBy("word").agg(F.countDistinct("pair_id").alias("pairs"), one("before"), one("after"))
    words = store_table(words.where((F.col("pairs") >= least) & F.col("word").rlike(HANGUL_ANY_PATTERN)), "glossary-words")
    # A link needs both words to know no other neighbour on that side.
    links = words.alias("a").join(words.alias("b"), (F.col("a.after") == F.col("b.word")) & (F.col("b.before") == F.col("a.word")))
    links = store_table(links.select(F.col("a.word").alias("word"), F.col("b.word").alias("next")).where("word <> next"), "glossary-links")
    chains = words.join(links.select(F.col("next").alias("word")), "word", "left_anti").select("word", F.array("word").alias("term"))
    for _ in range(MOST_WORDS - 1):
        step = links.select(F.col("word").alias("_last"), "next")
        chains = chains.join(step, F.element_at("term", -1) == F.col("_last"), "left").select(
            "word", F.when(F.col("next").isNull(), F.col("term")).otherwise(F.concat("term", F.array("next"))).alias("term")
        )
    chains = store_table(chains, "glossary-terms")
    # Words beyond the fourth of a longer chain stand alone.
    alone = words.join(chains.select(F.explode("term").alias("word")), "word", "left_anti").select("word", F.array("word").alias("term"))
    return chains.unionByName(alone).select(F.array_join("term", " ").alias("term"), F.col("word").alias("first"))


def learn_glossary(pairs: DataFrame, least: int = LEAST_PAIRS) -> DataFrame:
    """(term, english, pairs) for the Korean words that ``least`` or more pairs hold.

    ``pairs``: pair_id, ko, en. Pairs that lack their English count in ``pairs`` only;
    repeated pairs teach once. English is NULL if no complete pair holds the term."""
    texts = store_table(pairs.select("pair_id", _words("ko").alias("ko"), _words("en").alias("en")), "glossary-texts")
    terms = store_table(set_phrases(texts.select("pair_id", "ko"), least), "glossary-terms")
    held = lambda rows: rows.select("pair_id", F.explode(F.array_distinct("ko")).alias("first")).join(terms, "first").select("pair_id", "term")
    total = held(texts).groupBy("term").agg(F.count(F.lit(1)).alias("pairs"))

    complete = texts.where("size(ko) > 0 AND size(en) > 0").dropDuplicates(["ko", "en"])
    en = F.col("en")
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.least(F.size(en), F.lit(MOST_WORDS))), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(en) - n + 1), lambda i: F.array_join(F.slice(en, i, n), " "))))
    phrases = complete.select("pair_id", F.explode(F.array_distinct(runs)).alias("english"))
    common = phrases.groupBy("english").agg(F.count(F.lit(1)).alias("e")).where(F.col("e") >= F.lit(least) / 4)
    known = held(complete)
    k = known.groupBy("term").agg(F.count(F.lit(1)).alias("k"))
    both = known.join(phrases, "pair_id").groupBy("term", "english").agg(F.count(F.lit(1)).alias("both"))
    score = F.round(2 * F.col("both") / (F.col("k") + F.col("e")), 9)
    # Of phrases that fit equally well, the longer one: a name's words all belong to it.
    best = F.max_by("english", F.struct(score, F.length("english"), "english")).alias("english")
    return total.join(both.join(common, "english").join(k, "term").groupBy("term").agg(best), "term", "left").select("term", "english", "pairs")
