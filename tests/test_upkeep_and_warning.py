"""The filed score history keeps every row through merges; the learned warning beats a constant chance."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fluxline.operators.early_warning import HORIZON_S, middle_value
from fluxline.operators.trend import breaches, trend_readings
from fluxline.plans import risk, trend
from fluxline.session import fresh_folder
from fluxline.sources.feed import decode_messages, read_feed
from fluxline.streaming.filing import DAY, FiledHistory
from tests.compare import same_rows


def test_upkeep_counts_every_reading(spark, small_tables):
    report = risk.score_history_upkeep(spark, small_tables).collect()
    per_day = decode_messages(read_feed(spark, small_tables)).groupBy(F.to_date("broker_ts").alias("day")).count().collect()
    assert {r.arrival_day: r.readings for r in report} == {r.day: r["count"] for r in per_day}
    assert all(1 == r.files_after <= r.files_before for r in report)
    alerts = risk.feed_risk_distribution(spark, small_tables).where("risk_level in ('HIGH', 'CRITICAL')").agg(F.sum("readings")).first()[0]
    assert sum(r.alerts for r in report) == alerts


def test_merges_keep_rows_also_for_open_readers(spark):
    """Appends, repeated appends and merges; a reader opened before a merge can finish after it."""
    rows = spark.range(400).selectExpr("id", "id * 2 as twice", f"date_add(date '2024-01-01', cast(id % 3 as int)) as {DAY}")
    history = FiledHistory(spark, fresh_folder(spark, "filing-test"), rows.drop(DAY).schema, rows_per_file=50)
    ids = lambda df: sorted(r.id for r in df.select("id").collect())
    for number in range(1, 5):
        part = rows.where(F.col("id") % 4 == number - 1)
        history.append(part, number)
        history.append(part, number)  # a stopped append runs again
        open_reader = history.read()
        history.merge()
        history.merge()
        wanted = [i for i in range(400) if i % 4 < number]
        assert ids(open_reader) == ids(history.read()) == wanted
    assert 3 <= history.read().select("file").distinct().count() <= 3 * math.ceil(134 / 50)


def test_middle_value(spark):
    for values in ([3.0], [1.0, 2.0], [5.0, 1.0, 1.0, 1.0], [0.1 * i * i for i in range(1001)], [-1e300, 7.0, 1e300], [math.inf, 1.0, 2.0]):
        rows = spark.createDataFrame([(v,) for v in values], "x double")
        assert middle_value(rows, "x", parts=7) == sorted(values)[(len(values) + 1) // 2 - 1]
    assert middle_value(rows.limit(0), "x") is None


def test_early_warning(spark, medium_tables):
    root = fresh_folder(spark, "warning-test")
    first = trend.breach_early_warning(spark, medium_tables, root)
    found = first.collect()
    readings = trend_readings(read_feed(spark, medium_tables)).withColumn("hit", F.size(breaches(F.col("pressure_mpa"), F.col("temp_hot_c"))) > 0).collect()
    hits: dict[str, list[float]] = {}
    for r in readings:
        if r.hit:
            hits.setdefault(r.reactor_id, []).append(r.ts_epoch)
    assert len(found) == sum(not r.hit for r in readings)
    times = sorted(r.ts_epoch for r in found)
    middle = times[(len(times) + 1) // 2 - 1]
    assert all(r.is_test == (r.ts_epoch > middle) for r in found)
    assert all(r.breach_ahead == any(0 < t - r.ts_epoch <= HORIZON_S for t in hits.get(r.reactor_id, [])) for r in found)
    past, test = ([r for r in found if r.is_test == x] for x in (False, True))
    share = sum(r.breach_ahead for r in past) / len(past)
    loss = lambda chance: sum((chance(r) - r.breach_ahead) ** 2 for r in test) / len(test)
    print("loss", loss(lambda r: r.chance), "constant", loss(lambda r: share), len(test), share)
    assert all(0 <= r.chance <= 1 for r in found) and loss(lambda r: r.chance) < 0.85 * loss(lambda r: share)
    ok, why = same_rows(found, trend.breach_early_warning(spark, medium_tables, root).collect())
    assert ok, why
