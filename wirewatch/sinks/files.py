"""Named exports: spreadsheet-ready CSV files and texts.

Spark writes each export as one ordered part file, which is then renamed
through the Hadoop FileSystem API; that works the same on local disk, HDFS or
object stores.
The UTF-8 byte-order mark is written as the first character of the header.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

_CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
    "lineSep": "\n",
}


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _single_file(spark: SparkSession, staging: str, target: str) -> str:
    """Move the one part file Spark wrote under ``staging`` to ``target``, in place
    of an earlier export of that name, then drop the staging folder."""
    fs, stage_p, jvm = filesystem(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_p) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file under {staging}, found {len(parts)}")
    target_p = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target))
    fs.mkdirs(target_p.getParent())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(parts[0]), target_p, options)
    fs.delete(stage_p, True)
    return target


def export_csv_ordered(df: DataFrame, order_col: str, columns: list[str], folder: str, file_name: str) -> str:
    """Write ``columns`` as ``folder/file_name``: UTF-8 with byte-order mark, a
    header, rows in ``order_col`` order. Fields with commas, quotes or line breaks
    are quoted with inner quotes doubled; NULL and '' are both empty fields. An
    empty frame still gets its header."""
    spark = df.sparkSession
    out = df.select(F.col(order_col).alias("_order"), *[F.col(c).alias(BOM + c if i == 0 else c) for i, c in enumerate(columns)])
    staging = f"{folder.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    out.repartition(1).sortWithinPartitions("_order").drop("_order").write.options(**_CSV_WRITE).csv(staging)
    return _single_file(spark, staging, f"{folder.rstrip('/')}/{file_name}")


def read_export_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a named export back: every value a string, empty fields as '',
    ``row_no`` the 1-based position of the record in the file."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.schema(schema).options(header="true", multiLine="true", quote='"', escape='"', encoding="UTF-8").csv(path)
    # One file read with multiLine is one partition, so ids follow file order.
    df = df.withColumn("row_no", F.monotonically_increasing_id() + 1)
    return df.select("row_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def export_each(rows: DataFrame, by: str, headers: dict[str, str], names: dict[str, str], folder: str) -> list[str]:
    """Write one CSV per value of ``by``, named by ``names``, in the format of
    ``export_csv_ordered``; a value without rows gets a file with the header.

    ``headers`` maps the columns to write, which also order the rows, to their
    headings. One Spark job writes all files, a task per file; only the renames run
    one by one."""
    spark = rows.sparkSession
    staging = f"{folder.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    marks = spark.createDataFrame([(k,) for k in names], "_by string")
    # The heading is an ordinary first record, so that files without rows have one too.
    titles = [F.lit(BOM + h if i == 0 else h).alias(c) for i, (c, h) in enumerate(headers.items())]
    heading = marks.select("_by", F.lit(0).alias("_rank"), *titles)
    records = rows.select(F.col(by).cast("string").alias("_by"), F.lit(1).alias("_rank"), *headers)
    (
        heading.unionByName(records).repartition("_by").sortWithinPartitions("_by", "_rank", *headers).drop("_rank")
        .write.partitionBy("_by").options(**{**_CSV_WRITE, "header": "false"}).csv(staging)
    )
    return _named_files(spark, staging, names, folder)


def export_texts(rows: DataFrame, by: str, text_col: str, names: dict, folder: str) -> list[str]:
    """Write the text of every row as a UTF-8 file named ``names[<value of by>]``."""
    staging = f"{folder.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    out = rows.select(F.col(by).cast("string").alias("_by"), F.col(text_col).alias("value")).repartition("_by")
    out.write.partitionBy("_by").option("lineSep", "\n").text(staging)
    return _named_files(rows.sparkSession, staging, names, folder)


def _named_files(spark: SparkSession, staging: str, names: dict, folder: str) -> list[str]:
    """Move the file of each ``_by=<key>`` folder to its name, then drop the staging folder."""
    done = [
        _single_file(spark, f"{staging}/_by={key}", f"{folder.rstrip('/')}/{name}") for key, name in names.items()
    ]
    fs, stage_p, _ = filesystem(spark, staging)
    fs.delete(stage_p, True)
    return done


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = filesystem(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
