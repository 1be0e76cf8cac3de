"""The sliced throttle equals a plain sequential scan of each channel."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fluxline.operators import throttle as throttling
from fluxline.operators.ordered import SLICE, add_time_slice
from fluxline.operators.throttle import _scanner, _summariser, throttle


def brute_force(rows, interval):
    last, out = {}, set()
    for key, ts, seq in sorted(rows, key=lambda r: (r[0], r[2])):
        if key not in last or ts - last[key] >= interval:
            last[key] = ts
            out.add(seq)
    return out


def _run(spark, rows, interval, slice_seconds):
    df = spark.createDataFrame(rows, "k string, ts double, seq long")
    df = df.withColumn("arrival", F.col("seq").cast("double"))
    df = add_time_slice(df, "arrival", slice_seconds, is_timestamp=False).withColumn("_iv", F.lit(interval))
    return {r.seq for r in throttle(df, ["k"], ["seq"], "ts", "_iv").collect()}


def test_clock_moves_only_on_emission(spark):
    rows = [("u", 104.0, 1), ("u", 105.0, 2), ("u", 109.0, 3), ("u", 110.0, 4)]
    assert _run(spark, rows, 5.0, 1000.0) == {1, 3}


@pytest.mark.parametrize("slice_seconds", [3.0, 17.0, 1000.0])
def test_matches_sequential_scan_with_late_rows(spark, slice_seconds):
    rnd = random.Random(3)
    rows, t = [], 0.0
    for seq in range(300):
        t += rnd.choice([0.3, 0.7, 1.0, 2.5])
        late = rnd.random() < 0.1
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b"])
        rows.append((key, t - (rnd.uniform(5, 40) if late else 0.0), seq))
    assert _run(spark, rows, 5.0, slice_seconds) == brute_force(rows, 5.0)


def test_one_call_scans_many_slices():
    """Python is called for shares of the candidates, not for every slice of every channel."""
    frame = pd.DataFrame({"k": ["b", "a", None, "a"], SLICE: [1, 1, 1, 1], "seq": [1, 3, 4, 2], "ts": [7.0, 9.0, 1.0, 5.0], "_iv": 5.0})
    group = ["k", SLICE]
    summary = _summariser(group, ["seq"], "ts", "_iv")(frame.assign(_reach=math.nan))
    assert sorted(summary["_rec_ts"]) == [[1.0], [5.0], [7.0]]
    emitted = _scanner(group, ["seq"], "ts", "_iv")(frame.assign(_in=[math.nan, 4.0, math.nan, 4.0]))
    assert sorted(emitted["seq"]) == [1, 3, 4]


@pytest.mark.parametrize("share_rows", [7, 10_000])
def test_shares_change_nothing(spark, monkeypatch, share_rows):
    monkeypatch.setattr(throttling, "SHARE_ROWS", share_rows)
    rows = [(f"u{i % 7}", i * 0.9 - (30 if i % 11 == 0 else 0), i) for i in range(200)]
    assert _run(spark, rows, 9.0, 20.0) == brute_force(rows, 9.0)
