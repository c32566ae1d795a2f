"""A stored word index over articles, and ranked search in it (BM25).

The index holds a row per word of every document, in folders by the word's hash, and a
row per document in a folder of its own. Every batch of new articles is one more write
beside the earlier ones, complete or not there at all, so old articles are never indexed
again. An index has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.functions.text import null_as_empty
from wirewatch.plans.reports import consolidate
from wirewatch.schemas import SEARCH_INDEX
from wirewatch.sinks.tables import merge_rows, read_tables_under

FOLDERS = 64
# The folder of the rows that stand for whole documents.
DOCUMENTS = -1
# BM25: how soon repeats of a word stop counting, and how much long documents are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def search_words(c) -> Column:
    """The words of a text, lower-cased, in order: runs of letters or decimal digits."""
    return F.transform(F.regexp_extract_all(null_as_empty(c), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _folder(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def add_articles(articles: DataFrame, path: str) -> None:
    """Index the articles, distinct by title and link, that the index at ``path`` lacks.

    NULL titles and links count as ''. Of repeated articles the first collected one gives the text."""
    spark = articles.sparkSession
    first = consolidate(articles.withColumn("title", null_as_empty("title")))
    doc = F.unhex(F.sha2(F.to_json(F.struct("title", "link")), 256))
    known = read_tables_under(spark, path, SEARCH_INDEX).where(F.col("folder") == DOCUMENTS).select("doc")
    new = first.select(doc.alias("doc"), "title", "link", search_words(F.concat_ws(" ", "title", null_as_empty("summary"))).alias("words"))
    new = new.join(known, "doc", "left_anti")
    # Each document's words, and NULL for the document itself.
    entries = new.select("doc", "title", "link", F.size("words").alias("length"), F.explode(F.concat(F.array(F.lit(None).cast("string")), "words")).alias("word"))
    whole = F.col("word").isNull()
    entries = entries.groupBy("doc", "word").agg(
        F.count(F.lit(1)).alias("times"), F.first("length").alias("length"),
        F.first(F.when(whole, F.col("title"))).alias("title"), F.first(F.when(whole, F.col("link"))).alias("link"),
    )
    entries = entries.withColumn("folder", F.when(whole, DOCUMENTS).otherwise(_folder("word")))
    merge_rows(entries.select(*[F.col(f.name).cast(f.dataType) for f in SEARCH_INDEX]), path, uuid.uuid4().hex, "folder")


def search(spark: SparkSession, path: str, queries: DataFrame, query_id: str, text: str, most: int = 10) -> DataFrame:
    """(query_id, rank, title, link, score): the ``most`` best documents that hold a word of each query.

    Scores that are equal to nine decimals are ordered by title, then link."""
    index = read_tables_under(spark, path, SEARCH_INDEX)
    documents = index.where(F.col("folder") == DOCUMENTS)
    total, mean = documents.agg(F.count(F.lit(1)), F.avg("length")).first()
    asked = queries.select(query_id, F.explode(F.array_distinct(search_words(text))).alias("word")).distinct()
    folders = [r[0] for r in asked.select(_folder("word")).distinct().collect()]  # at most FOLDERS
    found = index.where(F.col("folder").isin(folders)).join(asked.select("word").distinct(), "word", "left_semi")
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    slowed = F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    weighted = asked.join(holding, "word").select(query_id, "word", rarity.alias("rarity"))
    hits = found.join(weighted, "word").groupBy(query_id, "doc").agg(
        F.sum(F.col("rarity") * (SATURATION + 1) * F.col("times") / slowed).alias("score")
    )
    # Titles are looked up only for documents that can be among the best, ties included.
    best = Window.partitionBy(query_id).orderBy(F.round("score", 9).desc())
    near = hits.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= most).drop("_rank")
    named = near.join(documents.select("doc", "title", "link"), "doc")
    order = Window.partitionBy(query_id).orderBy(F.round("score", 9).desc(), "title", "link")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(query_id, F.col("rank").cast("long").alias("rank"), "title", "link", "score")
