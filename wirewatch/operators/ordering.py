"""First-arrival deduplication and distributed row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirewatch.session import store_table

# Low 33 bits of monotonically_increasing_id() hold the row's position within
# its partition; the high bits hold the partition index.
_POS_BITS = 33


def first_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key by ``order`` (ascending, NULLs first unless
    the columns say otherwise).

    Written as ``row_number() == 1`` so Catalyst plans a partial
    WindowGroupLimit before the shuffle: each map task forwards at most one
    row per key, which keeps a hot key from flooding a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rn", F.row_number().over(w)).where(F.col("_first_rn") == 1).drop("_first_rn")


def ordered_slices(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partition by ``order`` and add ``_slice`` (in order) and ``_pos`` (0-based within the slice).

    The rows are stored before use: plans that read them twice would otherwise
    sample different range bounds for each read."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    return store_table(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.shiftright(mid, _POS_BITS))
        .withColumn("_pos", mid.bitwiseAND(F.lit((1 << _POS_BITS) - 1))),
        "slices",
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "article_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position within each ``by`` group following ``order``.

    A window per group would put a whole report in one task. Instead the rows
    are range-partitioned on (by, order) so every task holds a contiguous slice,
    each slice is numbered locally, and a small table of slice sizes (one row
    per partition and group) gives each slice its offset. ``order`` must be a
    total order for the numbering to be deterministic.
    """
    ranged = _with_offsets(ordered_slices(df, [F.col(c) for c in by] + list(order), num_partitions), by, F.count(F.lit(1)))
    number = (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).cast("long")
    return ranged.select(*[F.col(c) for c in df.columns if c != name], number.alias(name))


def running_total(df: DataFrame, value: str, order: Sequence[Column], by: Sequence[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over each row and all rows before it in its ``by`` group.

    Works slice by slice like ``number_rows``, so no task holds a whole group."""
    ranged = _with_offsets(ordered_slices(df, [F.col(c) for c in by] + list(order)), by, F.sum(value))
    so_far = Window.partitionBy("_slice", *by).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return ranged.select(*df.columns, (F.col("_offset") + F.sum(value).over(so_far)).cast("long").alias(name))


def _with_offsets(ranged: DataFrame, by: Sequence[str], amount: Column) -> DataFrame:
    """Add to each row of ``ordered_slices`` the ``amount`` of its group in earlier
    slices (``_offset``) and the position where its group starts (``_first_pos``)."""
    names = [f"_by{i}" for i in range(len(by))]
    sizes = ranged.groupBy(F.col("_slice").alias("_s"), *[F.col(c).alias(n) for c, n in zip(by, names)]).agg(
        amount.alias("_n"), F.min("_pos").alias("_first_pos")
    )
    before = Window.partitionBy(*names).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_s", *names, "_first_pos", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    same = F.col("_slice") == F.col("_s")
    for c, n in zip(by, names):
        same = same & F.col(c).eqNullSafe(F.col(n))
    return ranged.join(offsets, same)
