"""Sliced ordered scans equal plain whole-key windows, whatever the slice length."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fluxline.operators.ordered import add_time_slice, number_rows, running


def _rows(n=400, keys=("a", "b", "hot"), seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.5 else rnd.choice(keys)
        out.append((k, float(rnd.randint(0, 300)), i, rnd.choice([None, rnd.random()])))
    return out


@pytest.mark.parametrize("slice_seconds", [1.0, 7.0, 1000.0])
def test_number_rows_and_lags_match_plain_windows(spark, slice_seconds):
    df = spark.createDataFrame(_rows(), "k string, t double, seq long, v double")
    staged = add_time_slice(df, "t", slice_seconds, is_timestamp=False)
    got = number_rows(staged, ["k"], ["t", "seq"], lag_cols=["v", "seq"], lags=(1, 4))
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.select(
        "seq",
        F.row_number().over(w).alias("row_no"),
        F.lag("v", 1).over(w).alias("v_lag1"),
        F.lag("seq", 4).over(w).alias("seq_lag4"),
    )
    a = {r.seq: (r.row_no, r.v_lag1, r.seq_lag4) for r in got.select("seq", "row_no", "v_lag1", "seq_lag4").collect()}
    b = {r.seq: (r.row_no, r.v_lag1, r.seq_lag4) for r in want.collect()}
    assert a == b


@pytest.mark.parametrize("slice_seconds", [1.0, 13.0])
def test_running_max_and_sum_match_plain_windows(spark, slice_seconds):
    df = spark.createDataFrame(_rows(seed=11), "k string, t double, seq long, v double")
    staged = add_time_slice(df, "t", slice_seconds, is_timestamp=False)
    got = running(
        staged,
        ["k"],
        ["t", "seq"],
        {"mx": ("max", F.col("v")), "n": ("sum", F.when(F.col("v").isNull(), 1).otherwise(0)),
         "last": ("max", F.when(F.col("v").isNotNull(), F.struct("t", "seq", "v")))},
    )
    before = running(staged, ["k"], ["t", "seq"], {"prev_mx": ("max", F.col("v"))}, inclusive=False)
    w = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, 0)
    w_ex = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "seq",
        F.max("v").over(w).alias("mx"),
        F.sum(F.when(F.col("v").isNull(), 1).otherwise(0)).over(w).alias("n"),
        F.max(F.when(F.col("v").isNotNull(), F.struct("t", "seq", "v"))).over(w).alias("last"),
        F.max("v").over(w_ex).alias("prev_mx"),
    )
    a = {r.seq: (r.mx, r.n, r["last"]) for r in got.collect()}
    b = {r.seq: (r.mx, r.n, r["last"]) for r in want.collect()}
    assert a == b
    a2 = {r.seq: r.prev_mx for r in before.collect()}
    b2 = {r.seq: r.prev_mx for r in want.collect()}
    assert a2 == b2
