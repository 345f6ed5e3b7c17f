"""The sliced ordered helpers give what a plain per-group window gives.

The rows are made up for the test: one hot group holding most rows, spread over
many days, plus small groups, null timestamps and values.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.operators.ordering import (
    day_bucket,
    last_seen_within,
    rank_within,
    running_sum_within,
)


def _rows():
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    out = []
    for i in range(600):
        group = "hot" if i % 5 else f"g{i % 7}"
        ts = None if i % 53 == 0 else base + dt.timedelta(hours=rng.randrange(24 * 40))
        value = None if i % 3 == 0 else rng.randrange(10)
        out.append((group, ts, f"id{i:04d}", value))
    return out


def test_helpers_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "g string, ts timestamp, id string, v int")
    order = [F.col("ts").asc_nulls_first(), F.col("id").asc()]
    bucket = day_bucket(F.col("ts"))
    upto = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("pos"),
        F.sum(F.coalesce("v", F.lit(0))).over(upto).alias("total"),
        F.last("v", ignorenulls=True).over(upto).alias("last_v"),
        F.last("id", ignorenulls=True).over(before).alias("prev_id"))
    got = rank_within(df, ["g"], order, bucket, "pos")
    got = running_sum_within(got, ["g"], order, bucket, F.coalesce("v", F.lit(0)), "total")
    got = last_seen_within(got, ["g"], order, bucket, F.col("v"), "last_v")
    got = last_seen_within(got, ["g"], order, bucket, F.col("id"), "prev_id",
                           include_current=False)
    cols = ["id", "pos", "total", "last_v", "prev_id"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())
