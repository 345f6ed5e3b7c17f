"""Ordered computations per group that stay spread out when one group is huge.

A per-feed window (``row_number``, a running count, the previous row) puts the
whole feed in one task; a feed holding a third of all runs would then be
processed by one core. These helpers compute the same values in two levels:

1. the group's rows are cut into ordered *slices* ``(group, bucket)``, where
   ``bucket`` is a column that sorts the same way as the order's leading key
   (for runs, the day they started). Each slice is a separate window
   partition, so a hot group spreads over as many tasks as it has slices;
2. a window over **one summary row per slice** carries what came before each
   slice (a row count, a running sum, the last value seen) into it.

The slice-level window still holds a whole group, but only one narrow row per
slice (for example one per day), never one per item or run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket of rows whose ordering timestamp is null (they sort first).
NULL_BUCKET = -(2 ** 31)


def day_bucket(ts: Column, nulls_first: bool = True) -> Column:
    """Days since the epoch of ``ts``, for slicing rows ordered by ``ts`` ascending."""
    null_day = NULL_BUCKET if nulls_first else 2 ** 31 - 1
    return F.coalesce(F.unix_date(F.to_date(ts)), F.lit(null_day))


def _slices(group: Sequence[str]) -> list[str]:
    return [*group, "_bucket"]


def running_sum_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       bucket: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to this one, in ``order``."""
    g = list(group)
    sliced = df.withColumn("_bucket", bucket).withColumn("_v", value)
    local = Window.partitionBy(*_slices(g)).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(*_slices(g)).agg(F.sum("_v").alias("_slice_sum"))
               .select(*_slices(g),
                       F.coalesce(F.sum("_slice_sum").over(before), F.lit(0)).alias("_off")))
    return (sliced.withColumn("_local", F.sum("_v").over(local))
            .join(offsets, _slices(g))
            .withColumn(name, F.col("_off") + F.col("_local"))
            .drop("_bucket", "_v", "_local", "_off"))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], bucket: Column,
                name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order``."""
    return running_sum_within(df, group, order, bucket, F.lit(1).cast("long"), name)


def last_seen_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                     bucket: Column, value: Column, name: str,
                     include_current: bool = True) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the group's rows up to this one.

    With ``include_current=False`` only rows strictly before this one count (the
    previous row's value, for a column never null).
    """
    g = list(group)
    sliced = df.withColumn("_bucket", bucket).withColumn("_v", value)
    end = 0 if include_current else -1
    local = Window.partitionBy(*_slices(g)).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end)
    in_slice = Window.partitionBy(*_slices(g)).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = (sliced.withColumn("_slice_last", F.last("_v", ignorenulls=True).over(in_slice))
               .groupBy(*_slices(g)).agg(F.first("_slice_last").alias("_slice_last"))
               .select(*_slices(g),
                       F.last("_slice_last", ignorenulls=True).over(before).alias("_carried")))
    return (sliced.withColumn("_local", F.last("_v", ignorenulls=True).over(local))
            .join(summary, _slices(g))
            .withColumn(name, F.coalesce("_local", "_carried"))
            .drop("_bucket", "_v", "_local", "_carried"))
