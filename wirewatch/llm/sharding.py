"""Contiguous shards of equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.operators.ordering import ordered_slices

SHARDS = 8


def balanced_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal the documents, in doc_id order, to shards 0 .. ``shards`` - 1 of nearly equal bytes.

    Rows are range-partitioned by doc_id; each partition's total shifts the
    running sums of the next ones, and a row belongs to the shard in whose
    equal share of the bytes its middle lies. So a shard misses its target by at
    most one row. Only ids, sizes and checksums are shuffled.

    Returns doc_id, size (UTF-8 bytes + 1; a NULL text has none), text_crc32,
    law ("bytes"), shard, slot (0-based place in the shard) and grown_shard
    (NULL: the law moves rows between shards when their number changes). Rows
    without a doc_id come first."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = ordered_slices(sized, [F.col("doc_id"), F.col("text_crc32")])
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_slice").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = totals.select(
        "_slice",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows"),
        F.sum("bytes").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    before = Window.partitionBy("_slice").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_bytes") + F.col("_sum") - F.col("size") / 2
    placed = (
        rows.withColumn("_sum", F.sum("size").over(before))
        .join(F.broadcast(starts), "_slice")  # a row per partition
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int"))
        .withColumn("_row", F.col("_rows") + F.col("_pos"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # a row per shard
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("_row") - F.col("_first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents in eight shards."""
    return balanced_shards(spark.read.parquet(f"{base_dir}/documents.parquet"))
