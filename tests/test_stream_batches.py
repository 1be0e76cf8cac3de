"""Results hold for any split into micro-batches or merges, and after a stop half-way."""

from __future__ import annotations

import pytest

from fluxline.plans import feed, streams
from fluxline.session import fresh_folder
from fluxline.sources.feed import decode_messages
from fluxline.streaming.source import landed_columns


def rows(df) -> list[str]:
    return sorted(map(str, df.drop("received_at").select(sorted(set(df.columns) - {"received_at"})).collect()))


def land(spark, tables: str, target: str, parts: int) -> None:
    """Store the feed as ``parts`` files that land in order of arrival, beside the rules."""
    messages = spark.read.parquet(f"{tables}/plant_feed.parquet").orderBy("broker_ts", "kafka_partition", "kafka_offset")
    size = messages.count() // parts + 1
    for i in range(parts):
        messages.offset(i * size).limit(size).coalesce(1).write.mode("append").parquet(f"{target}/plant_feed.parquet")
    spark.read.parquet(f"{tables}/risk_rules.parquet").write.parquet(f"{target}/risk_rules.parquet")


@pytest.fixture(scope="module")
def landed(spark, small_tables, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("landed"))
    land(spark, small_tables, folder, 6)
    return folder


@pytest.mark.parametrize("job", [
    streams.stream_safety_controller, streams.stream_trend_alerts, streams.stream_quarantine, streams.feed_decode_stream,
])
def test_any_number_of_batches(spark, small_tables, landed, job):
    whole = rows(job(spark, small_tables))
    assert whole
    for files in (1, 4):
        assert rows(job(spark, landed, files_per_batch=files)) == whole


def test_late_rows_are_dropped_only_behind_the_watermark(spark, small_tables, landed):
    """One batch sees no row as late; several do, and leave windows with fewer readings or none."""
    counted = {(r.window_start, r.reactor_id): r.events_count for r in feed.window_stats(spark, small_tables).collect()}
    kept = streams.window_stats_late_drop(spark, landed, files_per_batch=1).collect()
    assert 0 < sum(r.events_count for r in kept) < sum(counted.values())
    assert all(r.events_count <= counted[r.window_start, r.reactor_id] for r in kept)


def test_merged_windows_are_the_newest_updates(spark, small_tables, landed):
    assert rows(streams.window_stats_upsert(spark, small_tables)) == rows(feed.window_stats(spark, small_tables))
    newest: dict[tuple, int] = {}
    for r in streams.window_stats_late_drop(spark, landed, mode="update", files_per_batch=1).collect():
        key = r.window_start, r.reactor_id
        newest[key] = max(newest.get(key, 0), r.events_count)
    merged = streams.window_stats_upsert(spark, landed, files_per_batch=1).collect()
    assert len(merged) == len(newest)
    assert {(r.window_start, r.reactor_id): r.events_count for r in merged} == newest


def test_window_merge_repeated_after_a_stop(spark, small_tables):
    """A batch that wrote its version but was not recorded runs again and changes nothing."""
    windows = feed.window_stats(spark, small_tables)
    early, late = windows.filter("minute(window_start) < 40"), windows.filter("minute(window_start) >= 20")
    folder = fresh_folder(spark, "merge-test")
    merge = streams.merge_window_rows(folder)
    for batch_id, batch in [(0, early), (0, early), (1, late), (1, late), (2, windows.limit(0))]:
        merge(batch, batch_id)
    schema = spark.read.parquet(f"{folder}/updates/batch=0").schema
    assert rows(streams.window_table(spark, f"{folder}/table", schema).drop("window_date")) == rows(windows)


def test_overlapping_merges_keep_each_reading_once(spark, small_tables):
    messages = spark.read.parquet(f"{small_tables}/plant_feed.parquet")
    table = fresh_folder(spark, "readings-test")
    for part in ("kafka_offset % 3 < 2", "kafka_offset % 3 > 0", "false", "kafka_offset % 3 > 0"):
        feed.merge_readings(spark, decode_messages(messages.filter(part)), table)
    assert rows(feed.readings_upsert(spark, small_tables, table)) == rows(feed.decode_messages(spark, small_tables))


def test_outputs_share_one_decode_and_resume(spark, small_tables, landed):
    root = fresh_folder(spark, "outputs-test")
    history = rows(streams.multi_output_stream_restart(spark, landed, root, files_per_batch=2))
    assert history == rows(streams.stream_score_append(spark, small_tables))
    assert rows(streams.multi_output_stream_restart(spark, landed, root)) == history
    assert rows(streams.stored_windows(spark, root)) == rows(feed.window_stats(spark, small_tables))
    assert spark.read.parquet(f"{root}/display").count() == len(history)


def test_stop_between_two_outputs(spark, small_tables, monkeypatch):
    """The history fails once, after display and windows were written; the next run completes it and repeats nothing."""
    root = fresh_folder(spark, "stopped-outputs-test")
    whole = streams.scored_stream

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(streams, "scored_stream", stopped)
    with pytest.raises(Exception, match="stopped"):
        streams.multi_output_stream_restart(spark, small_tables, root)
    monkeypatch.setattr(streams, "scored_stream", whole)
    history = rows(streams.multi_output_stream_restart(spark, small_tables, root))
    assert history == rows(streams.stream_score_append(spark, small_tables))
    assert rows(streams.stored_windows(spark, root)) == rows(feed.window_stats(spark, small_tables))


@pytest.mark.parametrize("job", [streams.feed_decode_stream, streams.window_report_stream, streams.stream_safety_controller])
def test_jobs_take_any_stream_of_messages(spark, small_tables, tmp_path, job):
    """Files with a topic reader's columns stand for the live topic."""
    topic = spark.read.parquet(f"{small_tables}/plant_feed.parquet").selectExpr(
        "msg_key key", "msg_value value", "topic", "kafka_partition partition", "kafka_offset offset",
        "broker_ts timestamp", "timestamp_type timestampType",
    )
    topic.write.parquet(f"{tmp_path}/topic")
    live = landed_columns(spark.readStream.schema(topic.schema).parquet(f"{tmp_path}/topic"))
    assert rows(job(spark, "nowhere", feed=live)) == rows(job(spark, small_tables))
