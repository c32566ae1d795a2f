"""Readers for the stored Parquet tables, always with a declared schema."""

from __future__ import annotations

import os
import re
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wirewatch import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, spread: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    ``spread`` deals the rows out to that many partitions, for a small file
    whose few row groups would leave cores idle; it shuffles every row."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))
    return df.repartition(spread) if spread else df


def _is_sound(spark: SparkSession, file: str) -> bool:
    try:
        rows = spark.read.parquet(file)
        rows.agg(F.bit_xor(F.xxhash64(*rows.columns))).collect()
        return True
    except Exception:  # whatever is wrong with it, the file can't be read
        return False


def _tolerant(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true").parquet(path)


def latest_day(spark: SparkSession, path: str, schema: StructType, by: str = "collected_date") -> date | None:
    """The last day of a table that can be read."""
    return _tolerant(spark, path, schema).agg(F.max(by)).first()[0]


def read_days(spark: SparkSession, path: str, schema: StructType, as_of=None, days: int = 7, by: str = "collected_date") -> tuple[DataFrame, DataFrame]:
    """Rows of the days ``as_of`` - ``days`` .. ``as_of`` (default: the last readable one),
    and the files (``by``, file) that kept a day out.

    In a table partitioned by day, a day with a missing, damaged or cut off file is left
    out as a whole. To find such files, the window is read once more than its use needs:
    a file is sound if all rows that its footer states can be read. Other days are never
    opened. A table without day folders is read as it is."""
    table = spark.read.schema(schema).parquet(path)
    tolerant = _tolerant(spark, path, schema)
    as_of = as_of or latest_day(spark, path, schema, by)
    if as_of is None:
        return table, spark.createDataFrame([], f"{by} date, file string")
    in_window = F.col(by).between(F.date_sub(F.lit(as_of), days), F.lit(as_of))
    day = re.compile(f"/{by}=([^/]+)/")
    last = str(as_of)
    first = str(date.fromisoformat(last) - timedelta(days))
    files = {f: m[1] for f in map(unquote, table.inputFiles()) if (m := day.search(f)) and first <= m[1] <= last}
    nothing = spark.createDataFrame([], f"{by} date, file string")
    if not files:
        return table.where(in_window), nothing
    window = tolerant.where(in_window).withColumn("_file", F.col("_metadata.file_path"))
    # Without a data column, only the footers are read.
    stated = window.groupBy("_file").agg(F.count(F.lit(1)).alias("stated"))
    values = F.bit_xor(F.xxhash64(*[c for c in schema.names if c != by]))
    found = window.groupBy("_file").agg(F.count(F.lit(1)).alias("found"), values.alias("values"))
    sound = stated.join(found, "_file").where("stated = found AND values IS NOT NULL")
    listed = spark.createDataFrame(list(files.items()), "file string, day string")
    doubtful = listed.join(sound, F.col("file") == F.col("_file"), "left_anti").join(stated, F.col("file") == F.col("_file"), "left").collect()
    # Files without rows are in neither count; only reading them tells them from damaged ones.
    bad = {r.file: r.day for r in doubtful if r.stated or not _is_sound(spark, r.file)}
    if not bad:
        return table.where(in_window), nothing
    skipped = spark.createDataFrame([(d, f) for f, d in bad.items()], "day string, file string").select(F.col("day").cast("date").alias(by), "file")
    return tolerant.where(in_window & ~F.col(by).cast("string").isin(sorted(set(bad.values())))), skipped
