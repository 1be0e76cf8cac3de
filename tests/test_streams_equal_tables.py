"""Streaming forms give the rows of their table forms, and restarts add nothing."""

from __future__ import annotations


from fluxline.plans import streams, trend
from fluxline.session import fresh_folder
from tests.compare import same_rows


def test_stream_trend_equals_table(spark, medium_tables):
    cols = ["reactor_id", "kafka_partition", "kafka_offset", "signal", "kind"]
    table = trend.trend_alert_monitor(spark, medium_tables).select(*cols).collect()
    stream = streams.stream_trend_alerts(spark, medium_tables).select(*cols).collect()
    ok, why = same_rows(table, stream)
    assert ok, why


def test_score_history_restart_does_not_append_twice(spark, small_tables):
    root = fresh_folder(spark, "restart-test")
    first = streams.stream_score_append(spark, small_tables, root=root).collect()
    assert first
    again = streams.stream_score_append(spark, small_tables, root=root).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))


def test_stream_dedup_equals_batch_dedup(spark, small_tables):
    from fluxline.plans import feed

    a = streams.stream_feed_dedup(spark, small_tables).select("kafka_partition", "kafka_offset").collect()
    b = feed.dedup_replays(spark, small_tables).select("kafka_partition", "kafka_offset").collect()
    ok, why = same_rows(a, b)
    assert ok, why


def test_window_report_stream_equals_table(spark, small_tables):
    from fluxline.plans import feed

    a = streams.window_report_stream(spark, small_tables).collect()
    b = feed.window_stats(spark, small_tables).collect()
    ok, why = same_rows(a, b)
    assert ok, why


def test_running_stats_match_distribution(spark, small_tables):
    from fluxline.plans import risk

    stats = streams.running_stats_stream(spark, small_tables).first()
    dist = {r.risk_level: r.readings for r in risk.feed_risk_distribution(spark, small_tables).collect()}
    assert stats.total_events == sum(dist.values())
    assert (stats.low, stats.medium, stats.high, stats.critical) == (
        dist["LOW"], dist["MEDIUM"], dist["HIGH"], dist["CRITICAL"]
    )
