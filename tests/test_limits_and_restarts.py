"""Very large and odd numbers, tables stored as folders, and streams that go on after a stop."""

from __future__ import annotations

import math

import pytest

from fluxline.functions.time import epoch_to_second
from fluxline.operators.ordered import SLICE, add_time_slice
from fluxline.operators.windows import window_stats
from fluxline.plans import streams


def test_means_take_large_values_and_infinity(spark):
    columns = "event_time timestamp, reactor_id string, neutron_flux_pct double, pressure_mpa double, temp_hot_c double, radiation_usvh double, power_mwe double"
    row = lambda x: (None, "u", 1.0, x, x, math.nan, None)
    readings = spark.createDataFrame([row(1e13), row(1.0)], columns)
    at = "timestamp '2024-01-01 00:00:01'"
    found = window_stats(readings.selectExpr(f"{at} as event_time", *readings.columns[1:])).first()
    assert (found.avg_pressure, found.max_pressure, found.avg_radiation, found.events_count) == (5000000000000.5, 1e13, None, 2)
    endless = spark.createDataFrame([row(math.inf), row(1.0)], columns)
    found = window_stats(endless.selectExpr(f"{at} as event_time", *readings.columns[1:])).first()
    assert found.avg_pressure == found.max_pressure == math.inf and found.min_pressure == 1.0


def test_far_times(spark):
    times = spark.createDataFrame([(0.5,), (9.5e12,), (1.7e15,), (math.nan,)], "t double")
    assert [r[0] is not None for r in times.select(epoch_to_second(times.t)).collect()] == [True, False, False, False]
    assert [r[SLICE] is not None for r in add_time_slice(times, "t", 60.0, is_timestamp=False).collect()] == [True, True, True, False]


@pytest.mark.parametrize("job", [streams.stream_feed_dedup, streams.stream_score_append, streams.window_report_stream, streams.stream_safety_controller])
def test_stream_resumes_over_a_folder_of_files(spark, small_tables, tmp_path, job):
    """Half the feed, a stop, the other half: the sink then equals one run over the whole table."""
    feed = spark.read.parquet(f"{small_tables}/plant_feed.parquet").orderBy("broker_ts", "kafka_partition", "kafka_offset")
    half = feed.count() // 2
    folder = f"{tmp_path}/tables/plant_feed.parquet"
    for table in ("risk_rules",):
        spark.read.parquet(f"{small_tables}/{table}.parquet").write.parquet(f"{tmp_path}/tables/{table}.parquet")
    first = feed.limit(half).coalesce(1)
    first.write.parquet(folder)
    drop = lambda df: sorted(map(str, df.drop("received_at").collect()))
    job(spark, f"{tmp_path}/tables", root=f"{tmp_path}/out")
    feed.offset(half).coalesce(1).write.mode("append").parquet(folder)
    resumed = drop(job(spark, f"{tmp_path}/tables", root=f"{tmp_path}/out"))
    assert resumed == drop(job(spark, small_tables))
    assert resumed == drop(job(spark, f"{tmp_path}/tables", root=f"{tmp_path}/out"))
