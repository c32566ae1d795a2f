"""Writers for stored tables: the daily store, the report store, quarantines.

A table is a folder of ``version=N`` folders. Spark leaves its ``_SUCCESS``
marker in a folder once the whole write is in place, and readers only open
folders that have it. So a rewrite replaces a table, every day of it included,
in one step, and a stopped write changes nothing; running it again completes
it. Old versions stay until the folder's owner removes them. A table has one
writer at a time.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wirewatch import schemas
from wirewatch.operators.ordering import first_per_key
from wirewatch.session import ensure_checkpoint_dir, store_table
from wirewatch.sinks.files import filesystem


def _versions(spark: SparkSession, path: str) -> tuple[list[int], int]:
    """The complete versions of a table, ascending, and the next free number."""
    fs, folder, jvm = filesystem(spark, path)
    if not fs.exists(folder):
        return [], 1
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("version=")]
    numbers = {int(p.getName().split("=")[1]): p for p in found}
    complete = [n for n, p in numbers.items() if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(complete), max(numbers, default=0) + 1


def replace_table(rows: DataFrame, path: str, by: str | None = None, gather: bool = False) -> DataFrame:
    """Write ``rows`` as the table's new version, partitioned ``by`` a column, and read it back.

    ``gather`` brings the rows of a partition together first, for rows that every
    task holds some of; Spark splits partitions that grow too large for a task."""
    spark = rows.sparkSession
    _, number = _versions(spark, path)
    if gather:
        rows = rows.hint("rebalance", F.col(by))
    writer = rows.write.partitionBy(by) if by else rows.write
    writer.parquet(f"{path}/version={number}")
    return read_table_version(spark, path, rows.schema)


def read_table_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete version of a table; no rows if it was never written."""
    complete, _ = _versions(spark, path)
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={complete[-1]}").select(*schema.names)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table has a complete version."""
    return bool(_versions(spark, path)[0])


def _file_states(spark: SparkSession, path: str) -> list[str]:
    fs, folder, _ = filesystem(spark, path)
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def stored_model(spark: SparkSession, name: str, learned_from: list[str], train: Callable[[], DataFrame]) -> DataFrame:
    """A trained model kept as a table in the shared work folder.

    ``train`` runs if none is stored yet for the present state of ``learned_from``, the
    paths of its training tables: the names, sizes and times of all their files."""
    state = "\n".join(line for path in learned_from for line in _file_states(spark, path))
    path = f"{ensure_checkpoint_dir(spark)}/wirewatch-models/{name}-{hashlib.sha256(state.encode()).hexdigest()[:16]}"
    if not table_exists(spark, path):
        replace_table(train(), path)
    complete, _ = _versions(spark, path)
    return spark.read.parquet(f"{path}/version={complete[-1]}")


# ---------------------------------------------------------------- daily store


def new_store_rows(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New rows whose (collected_date, title, link with NULL as '') is not
    stored yet. Comparison is exact; stored titles are not re-cleaned."""
    keys = stored.select("collected_date", F.col("title").alias("_t"), F.coalesce("link", F.lit("")).alias("_l"))
    cand = new_rows.withColumn("link", F.coalesce("link", F.lit("")))
    cond = [cand.collected_date == keys.collected_date, cand.title.eqNullSafe(keys._t), cand.link == keys._l]
    return cand.join(keys, cond, "left_anti")


def upsert_daily(new_rows: DataFrame, path: str, schema: StructType = schemas.DAILY_ARTICLES) -> dict[date, int]:
    """Merge a run into the daily store and return the rows added per collection day.

    Stored rows win; only new keys are appended to their collected_date folders, so
    a run that is repeated, or was stopped halfway, adds what is missing and no
    more. An empty run writes nothing. The run is computed once, and only the days
    it covers are read from the store."""
    spark = new_rows.sparkSession
    run = store_table(new_rows.select(*schema.names), "daily-run")
    first, last = run.agg(F.min("collected_date"), F.max("collected_date")).first()
    if first is None:
        return {}
    complete, number = _versions(spark, path)
    if complete:
        number = complete[-1]
        days = F.col("collected_date").between(F.lit(first), F.lit(last))
        run = new_store_rows(read_table_version(spark, path, schema).where(days), run)
    added = {r["collected_date"]: r["count"] for r in run.groupBy("collected_date").count().collect()}
    if added:
        run.hint("rebalance", F.col("collected_date")).write.mode("append").partitionBy("collected_date").parquet(
            f"{path}/version={number}"
        )
    return added


# ------------------------------------------------------------ several writers


def merge_rows(rows: DataFrame, path: str, name: str, by: str) -> None:
    """Add one writer's rows, partitioned ``by`` a column, to a table that others may be writing to.

    Each merge has a folder named after it and a version of its own there, so writers
    never touch each other's files. Readers see it once it is complete. A merge that is
    repeated under its name, even at the same time, takes the place of the earlier one.
    Which row a reader gets for a key that several merges hold is up to ``read_merges``."""
    rows.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(f"{path}/merge={name}/version={time.time_ns()}")


def read_merges(spark: SparkSession, path: str, schema: StructType, keys: list[str], order: list[str]) -> DataFrame:
    """The first row per key by ``order`` of all finished merges, whichever finished first."""
    rows = read_tables_under(spark, path, schema)
    return first_per_key(rows, keys, [F.col(c).asc_nulls_first() for c in order])


# --------------------------------------------------------------- report store


def write_reports(rows: DataFrame, path: str) -> DataFrame:
    """Store weekly reports keyed by report_date, each replacing an earlier report
    of its date, and return the reports written. No rows, no write."""
    rows = store_table(rows, "reports")
    if not rows.isEmpty():
        _, number = _versions(rows.sparkSession, path)
        rows.write.partitionBy("report_date").parquet(f"{path}/version={number}")
    return rows


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Every stored report: for each report_date the rows of its newest version."""
    complete, _ = _versions(spark, path)
    if not complete:
        return spark.createDataFrame([], schemas.STORED_REPORTS)
    versions = [f"{path}/version={n}" for n in complete]
    schema = StructType([*schemas.STORED_REPORTS.fields]).add("version", "integer")
    every = spark.read.schema(schema).option("basePath", path).parquet(*versions)
    newest = every.groupBy("report_date").agg(F.max("version").alias("version"))
    return every.join(newest, ["report_date", "version"], "left_semi").select(*schemas.STORED_REPORTS.names)


def read_tables_under(spark: SparkSession, path: str, schema: StructType, depth: int = 1) -> DataFrame:
    """The newest complete versions of all tables ``depth`` folders below ``path``.

    Folders named ``key=value`` on the way give the columns of those names."""
    fs, pattern, _ = filesystem(spark, path.rstrip("/") + "/*" * depth + "/version=*/_SUCCESS")
    newest: dict[str, int] = {}
    for status in fs.globStatus(pattern) or []:
        version = status.getPath().getParent()
        table = version.getParent().toString()
        newest[table] = max(newest.get(table, 0), int(version.getName().split("=")[1]))
    if not newest:
        return spark.createDataFrame([], schema)
    folders = [f"{table}/version={n}" for table, n in newest.items()]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)
