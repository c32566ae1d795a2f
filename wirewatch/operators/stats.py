"""Exact order statistics that scale past one task per group.

``percentile`` buffers a whole group in one task's memory. These helpers rank
values with the range-partitioned numbering of ``number_rows`` instead, so a
hot group (one feed holding a third of all rows) is split across tasks, and
then pick the middle ranks with equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirewatch.operators.ordering import number_rows


def exact_median(df: DataFrame, value: str, by: Sequence[str], name: str = "median") -> DataFrame:
    """Median of non-NULL ``value`` per ``by`` group; the mean of the two middle
    values when the count is even. One row per group with any value."""
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    ranked = number_rows(vals, [F.col("_v")], by=list(by), name="_r")
    counts = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2).cast("long")
    hi = F.ceil((F.col("_n") + 1) / 2).cast("long")
    mids = counts.select(*by, F.explode(F.array_distinct(F.array(lo, hi))).alias("_r"))
    return ranked.join(mids, [*by, "_r"]).groupBy(*by).agg(F.avg("_v").alias(name))


def consecutive_gaps(df: DataFrame, value: str, by: Sequence[str], name: str = "gap") -> DataFrame:
    """Differences between consecutive distinct values of ``value`` within each
    group, in ascending order. Pairs are matched by rank with an equi-join,
    so no group has to sit in a single window task."""
    distinct = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v")).distinct()
    ranked = number_rows(distinct, [F.col("_v")], by=list(by), name="_r")
    prev = ranked.select(*by, (F.col("_r") + 1).alias("_r"), F.col("_v").alias("_pv"))
    return ranked.join(prev, [*by, "_r"]).select(*by, F.col("_pv").alias("prev"), F.col("_v").alias("value"))
