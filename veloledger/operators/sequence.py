"""Ordered per-key sequences without one task per key.

Many questions about station readings look at a station's readings in time
order: the previous reading, where a run of empty readings starts and ends,
how many readings a run holds. A window partitioned by station alone would
send all readings of a station to one task, and a single busy station (or a
long history) could hold a large share of all rows.

Here every window is partitioned by ``(key, time bucket)`` instead, so the
work of one key is spread over as many tasks as it has buckets. What crosses
a bucket boundary (the last row of the previous bucket, the running count up
to the bucket) comes from a per-bucket summary table, which is small (one row
per key and bucket) and joined back on ``(key, bucket)`` — the partitioning
the big side already has after its window, so the big side is not shuffled
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veloledger.functions.timefn import epoch_bucket

BUCKET = "_bucket"
DEFAULT_BUCKET_SECONDS = 86400


def _with_bucket(df: DataFrame, order: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn(BUCKET, epoch_bucket(order, bucket_seconds))


def with_previous(df: DataFrame, keys: list[str], order: str, cols: list[str],
                  out: str = "prev", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add a struct column ``out`` holding the previous row's ``order`` and ``cols``.

    "Previous" is the row of the same key with the greatest ``order`` below
    this row's; NULL for the key's first row. ``order`` must be unique
    within a key.
    """
    packed = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in cols])
    d = _with_bucket(df, order, bucket_seconds)
    local = d.withColumn("_local_prev", F.lag(packed).over(
        Window.partitionBy(*keys, BUCKET).orderBy(order)))
    last = d.groupBy(*keys, BUCKET).agg(F.max_by(packed, F.col(order)).alias("_last"))
    carry = last.select(*keys, BUCKET, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"))
    joined = local.join(carry, [*keys, BUCKET], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_local_prev"), F.col("_carry")))
            .drop("_local_prev", "_carry", BUCKET))


def running_count(df: DataFrame, keys: list[str], order: str, flag: str, out: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the number of rows of the same key, up to and including this
    one in ``order`` order, whose boolean column ``flag`` is true."""
    d = _with_bucket(df, order, bucket_seconds)
    inc = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0)).cast("long")
    local = d.withColumn("_local", F.sum(inc).over(
        Window.partitionBy(*keys, BUCKET).orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = d.groupBy(*keys, BUCKET).agg(F.sum(inc).alias("_total"))
    offsets = totals.select(*keys, BUCKET, F.coalesce(F.sum("_total").over(
        Window.partitionBy(*keys).orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [*keys, BUCKET], "left")
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_local", "_offset", BUCKET)


def state_intervals(df: DataFrame, key: str, order: str, state: Column,
                    greatest: dict[str, Column] | None = None,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive rows (per key, in ``order``) where ``state`` holds.

    Returns ``key, started_at, ended_at, minutes, readings`` plus the greatest
    value of each column of ``greatest`` over the run's rows: ``started_at`` is
    the run's first ``order`` value, ``ended_at`` the first following row's
    (NULL when the run reaches the key's last row), ``minutes`` their difference.

    Rows are read and shuffled once: each bucket gives its pieces of runs, with
    the row that ends them. Only pieces that touch a bucket's first or last row
    can belong together; they are put in order per key, at most three a bucket,
    while all others stay spread by bucket.
    """
    greatest = greatest or {}
    d = _with_bucket(df, order, bucket_seconds).select(
        key, BUCKET, order, F.coalesce(state, F.lit(False)).alias("_in"), *[c.alias(name) for name, c in greatest.items()])
    in_bucket = Window.partitionBy(key, BUCKET).orderBy(order)
    d = d.withColumn("_prev", F.lag("_in").over(in_bucket))
    starts = F.when(F.col("_in") & ~F.coalesce("_prev", F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("long")
    d = d.withColumn("_piece", F.sum(starts).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A bucket's first row may end a run of the bucket before.
    d = d.where(F.col("_in") | F.coalesce("_prev", F.lit(True)))
    pieces = d.groupBy(key, BUCKET, "_piece").agg(
        F.min(F.when(F.col("_in"), F.col(order))).alias("started_at"),
        F.min(F.when(~F.col("_in"), F.col(order))).alias("ended_at"),
        F.count(F.when(F.col("_in"), F.lit(1))).alias("readings"),
        F.max(F.col("_prev").isNull()).alias("_first"),
        *[F.max(F.when(F.col("_in"), F.col(name))).alias(name) for name in greatest])
    whole = ~F.col("_first") & F.col("ended_at").isNotNull()
    pieces = pieces.withColumn("_lane", F.when(whole, F.col(BUCKET)))
    in_lane = Window.partitionBy(key, "_lane").orderBy(BUCKET, "_piece")
    goes_on = F.col("_first") & F.lag(F.col("ended_at").isNull(), 1, False).over(in_lane)
    pieces = pieces.withColumn("_begins", F.when((F.col("readings") > 0) & ~goes_on, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    runs = (pieces.withColumn("_run", F.sum("_begins").over(in_lane.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(key, "_lane", "_run")
            .agg(F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at"),
                 F.sum("readings").alias("readings"), *[F.max(name).alias(name) for name in greatest])
            .where(F.col("readings") > 0))
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(60_000_000.0)
    return runs.select(key, "started_at", "ended_at", minutes.alias("minutes"), "readings", *greatest)
