"""Running sums and ranks inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uniform(*keys: Column, seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) for the given keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) / F.lit(float(1 << 53))


def running_sum(rows: DataFrame, group: str, position: str, group_rows: str,
                ties: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier.

    Rows of a ``group`` are ordered by ``position``, evenly spread numbers in
    [0, 1), then by ``ties``. A group of n rows (``group_rows``) is cut into
    about sqrt(n) ranges of positions; sums of whole ranges are added to sums
    inside a range, so no task ever holds a whole group.
    """
    cut = rows.withColumn("_range", F.floor(F.col(position) * F.ceil(F.sqrt(F.col(group_rows)))))
    whole = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (cut.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(whole), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy(group, "_range").orderBy(position, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.join(ranges, [group, "_range"])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_range", "_before"))
