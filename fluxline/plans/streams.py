"""Structured Streaming jobs over the telemetry topic.

Each job reads the topic as a stream (here a replay of the landed table,
processing everything available and then stopping), writes to its own sink
with its own checkpoint, and returns the sink's whole content.  Both lie under
``root``, by default a new folder.  Running a job again with the same root
resumes where it stopped: messages already processed are neither re-read nor
re-written.

``feed`` may be any stream with the landed table's columns, such as a live topic
from :func:`fluxline.streaming.source.read_topic`; it then takes the table's place.
``files_per_batch`` bounds how many of the table's files a micro-batch takes.
Jobs whose result follows the order of arrival take all files at once unless
it is given; give it where files land in that order, as from a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fluxline.config import SafetyPolicy, TrendLimits, WindowSpec
from fluxline.operators.safety import CONTROLLER_MEASURES
from fluxline.operators.scoring import load_rules, score_events
from fluxline.operators.windows import (
    WINDOW_COLUMNS, WINDOW_MEASURES, finish_window_columns, merge_window_partials, window_partials,
)
from fluxline.session import fresh_folder, path_exists
from fluxline.sources.encode import encode_readings
from fluxline.sources.feed import FLAT_COLUMNS, MESSAGE_ID, parse_feed
from fluxline.streaming import sinks
from fluxline.streaming.source import replay_table
from fluxline.streaming.stateful import run_controller, run_trend
from fluxline.streaming.versions import is_complete, newest_parts


# Files in a micro-batch of the jobs that take messages in any order.
FILES_PER_BATCH = 256


def messages(spark: SparkSession, data_dir: str, feed: DataFrame | None, files_per_batch: int | None) -> DataFrame:
    """The given stream of messages, or else a replay of the landed table."""
    return replay_table(spark, data_dir, max_files_per_trigger=files_per_batch) if feed is None else feed


def distinct_stream(stream: DataFrame, within: str | None = None) -> DataFrame:
    """Pass each topic message once, whichever micro-batch a copy arrives in.

    Seen message ids are kept in the query's state store and survive
    restarts.  With ``within`` (a delay on broker time) the state is bounded:
    copies arriving later than that after the original are no longer caught.
    """
    if within:
        return stream.withWatermark("broker_ts", within).dropDuplicatesWithinWatermark(MESSAGE_ID)
    return stream.dropDuplicates(MESSAGE_ID)


def decoded_stream(stream: DataFrame, measures=None, metadata=None) -> DataFrame:
    """Each readable message once, decoded to the fields a job needs.

    Copies of a message decode alike, so they are dropped after decoding:
    only narrow rows are shuffled, never the raw messages.
    """
    return distinct_stream(parse_feed(stream, measures=measures, metadata=metadata).filter("is_object"))


def _run(stream: DataFrame, mode: str, name: str, sink_factory, spark: SparkSession, root: str | None = None):
    """Run into ``root``/out with its checkpoint beside it; a later call with the same root goes on from there."""
    folder = root or fresh_folder(spark, name)
    sinks.run_available(stream, mode, f"{folder}/checkpoint", sink_factory(f"{folder}/out"))
    return f"{folder}/out"


def feed_decode_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Decode and flatten every distinct message, printing each micro-batch with its id.

    A value that is not a JSON object yields a row whose reading columns are null.
    """
    parsed = parse_feed(messages(spark, data_dir, feed, files_per_batch), metadata=["timestamp", "reactor_id", "status"])
    out = _run(distinct_stream(parsed).select(*FLAT_COLUMNS), "append", "decoded", sinks.show_batches_sink, spark, root)
    return spark.read.parquet(out).select(*FLAT_COLUMNS)


def stream_feed_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Each topic message once, remembered across micro-batches and restarts."""
    distinct = distinct_stream(messages(spark, data_dir, feed, files_per_batch))
    return spark.read.parquet(_run(distinct, "append", "dedup", sinks.parquet_sink, spark, root))


def stream_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Malformed messages routed to a quarantine sink; readable ones go on elsewhere."""
    parsed = parse_feed(
        messages(spark, data_dir, feed, files_per_batch), measures=[], metadata=[],
        keep=[*MESSAGE_ID, "broker_ts", "msg_key", "msg_value"],
    )
    rejects = distinct_stream(parsed.filter(~F.col("is_object"))).select(
        "kafka_partition", "kafka_offset", "broker_ts",
        F.col("msg_key").cast("string").alias("msg_key"), F.col("msg_value").cast("string").alias("raw_value"),
    )
    return spark.read.parquet(_run(rejects, "append", "quarantine-stream", sinks.parquet_sink, spark, root))


def window_aggregates(readings: DataFrame, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Window aggregates of a decoded stream, with the lateness allowance declared on event time."""
    grouped = (
        readings.filter(F.col("event_time").isNotNull()).withWatermark("event_time", spec.lateness)
        .groupBy(F.window("event_time", spec.duration).alias("_w"), "reactor_id")
        .agg(*window_partials())
    )
    return grouped.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "reactor_id",
        *finish_window_columns(spec), "events_count",
    )


def window_stream(spark: SparkSession, data_dir: str, feed: DataFrame | None, files_per_batch: int | None) -> DataFrame:
    stream = messages(spark, data_dir, feed, files_per_batch)
    return window_aggregates(decoded_stream(stream, WINDOW_MEASURES, ["timestamp", "reactor_id"]))


def window_report_stream(spark: SparkSession, data_dir: str, root: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Window aggregates kept current, the whole table re-emitted each trigger (late rows counted)."""
    out = _run(window_stream(spark, data_dir, feed, FILES_PER_BATCH), "complete", "windows", sinks.latest_table_sink, spark, root)
    return spark.read.parquet(out).select(*WINDOW_COLUMNS)


def window_stats_late_drop(
    spark: SparkSession, data_dir: str, mode: str = "append", root: str | None = None, files_per_batch: int | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Window aggregates in append (or update) mode: rows behind the watermark are dropped."""
    windows = window_stream(spark, data_dir, feed, files_per_batch)
    sink = sinks.parquet_sink if mode == "append" else sinks.batch_table_sink
    out = _run(windows, mode, "windows-final", sink, spark, root)
    return spark.read.schema(windows.schema).parquet(out).select(*WINDOW_COLUMNS)


def window_table(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The stored windows: each day's newest version, of those written by batches before ``before``."""
    return newest_parts(spark, path, schema, "window_date", before)


def merge_window_rows(folder: str):
    """foreachBatch function merging updated window rows into a table keyed by window and unit.

    A batch writes a new version of the days it touches, and reads only
    versions of earlier batches.  A batch that is stopped at any point and
    repeated therefore finds the same table and loses no window.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = ["window_date", "window_start", "reactor_id"]
        staged, table = f"{folder}/updates/batch={batch_id}", f"{folder}/table"
        dated = batch.select(*WINDOW_COLUMNS, F.to_date("window_start").alias("window_date"))
        dated.write.mode("overwrite").parquet(staged)
        merged = updates = spark.read.schema(dated.schema).parquet(staged)
        if path_exists(spark, table):
            days = [r.window_date for r in updates.select("window_date").distinct().collect()]
            current = window_table(spark, table, dated.schema, before=batch_id).filter(F.col("window_date").isin(days))
            same = [current[k].eqNullSafe(updates[k]) for k in keys]
            merged = current.join(updates, same, "left_anti").unionByName(updates)
        merged.write.mode("overwrite").partitionBy("window_date").parquet(f"{table}/batch={batch_id}")

    return merge


def window_stats_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Keep a stored window table current by merging each micro-batch's updated windows.

    Readings behind the watermark of an earlier micro-batch no longer count.
    """
    folder = root or fresh_folder(spark, "window-table")
    windows = window_stream(spark, data_dir, feed, files_per_batch)
    sinks.run_available(windows, "update", f"{folder}/checkpoint", lambda w: w.foreachBatch(merge_window_rows(folder)))
    schema = StructType([*windows.select(*WINDOW_COLUMNS).schema.fields, StructField("window_date", DateType())])
    return window_table(spark, f"{folder}/table", schema).select(*WINDOW_COLUMNS)


HISTORY_COLUMNS = [
    "kafka_partition", "kafka_offset", "reactor_id", "score", "risk_level", "triggered_rules",
    "pressure_mpa", "temp_hot_c", "radiation_usvh", "flow_pct", "is_alert", "received_at",
]


def scored_measures(rules) -> list[str]:
    """The measures that the rules test or the history keeps."""
    return sorted(set(rules.measures) | {"pressure_mpa", "temp_hot_c", "radiation_usvh", "flow_pct"})


def scored_stream(readings: DataFrame, rules) -> DataFrame:
    """Score each reading of a decoded stream."""
    named = readings.withColumn("reactor_id", F.coalesce(F.col("reactor_id"), F.lit("UNKNOWN")))
    return score_events(named, rules).withColumn("received_at", F.current_timestamp())


def stream_score_append(spark: SparkSession, data_dir: str, root: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Score the stream and append each result to the history once, also across restarts."""
    rules = load_rules(spark, data_dir)
    stream = messages(spark, data_dir, feed, FILES_PER_BATCH)
    scored = scored_stream(decoded_stream(stream, scored_measures(rules), ["reactor_id"]), rules).select(*HISTORY_COLUMNS)
    out = _run(scored, "append", "history", sinks.parquet_sink, spark, root)
    return spark.read.parquet(out).select(*HISTORY_COLUMNS)


def score_feed_to_history(spark: SparkSession, data_dir: str, root: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Score every decoded reading and append it to the append-only score history."""
    return stream_score_append(spark, data_dir, root, feed)


def running_stats(scored: DataFrame, rules) -> DataFrame:
    """One row of score statistics, kept current over a scored stream."""
    fired = F.create_map(*[
        x for r in rules.rules for x in (F.lit(r.rule_id), F.count_if(F.array_contains("triggered_rules", r.rule_id)))
    ])
    return scored.agg(
        F.count(F.lit(1)).alias("total_events"),
        *[F.count_if(F.col("risk_level") == lvl).alias(lvl.lower()) for lvl in ("LOW", "MEDIUM", "HIGH", "CRITICAL")],
        F.sum(F.col("score").cast("long")).alias("sum_score"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
        fired.alias("rule_fired"),
    )


def running_stats_stream(spark: SparkSession, data_dir: str, root: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Totals, level counts, score extremes and per-rule counts, in complete mode."""
    rules = load_rules(spark, data_dir)
    stream = messages(spark, data_dir, feed, FILES_PER_BATCH)
    stats = running_stats(scored_stream(decoded_stream(stream, scored_measures(rules), ["reactor_id"]), rules), rules)
    out = _run(stats, "complete", "running-stats", sinks.latest_table_sink, spark, root)
    return spark.read.parquet(out).select(
        F.coalesce("total_events", F.lit(0)).alias("total_events"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("low", "medium", "high", "critical", "sum_score")],
        "max_score", "min_score", "rule_fired",
    )


def complete_readings(stream: DataFrame, measures: list[str]) -> DataFrame:
    """Decoded readings of known units whose time and measures are all numbers."""
    numbers = ["ts_epoch", *measures]
    known = F.col("reactor_id").isNotNull()
    for c in numbers:
        known = known & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    readings = decoded_stream(stream, measures=measures, metadata=["timestamp", "reactor_id"])
    return readings.filter(known).select("reactor_id", "kafka_partition", "kafka_offset", "broker_ts", *numbers)


def stream_safety_controller(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Run the controller per unit over the stream, writing one command record per change."""
    stream = messages(spark, data_dir, feed, files_per_batch)
    changes = run_controller(complete_readings(stream, CONTROLLER_MEASURES), SafetyPolicy())
    return spark.read.parquet(_run(changes, "append", "commands", sinks.parquet_sink, spark, root))


def stream_trend_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Run the whole trend analyser per unit over the stream, carrying its state across batches."""
    stream = messages(spark, data_dir, feed, files_per_batch)
    alerts = run_trend(complete_readings(stream, ["pressure_mpa", "temp_hot_c"]), TrendLimits())
    return spark.read.parquet(_run(alerts, "append", "trend-alerts", sinks.parquet_sink, spark, root))


WINDOW_INPUT = ", ".join(["event_time timestamp", "reactor_id string", *(f"{m} double" for m in WINDOW_MEASURES)])
WINDOW_KEYS = ["window_date", "window_start", "window_end", "reactor_id"]


def window_parts(readings: DataFrame, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Partial aggregates of every window that the readings fall in, with the window's day."""
    grouped = readings.filter(F.col("event_time").isNotNull()).groupBy(F.window("event_time", spec.duration).alias("_w"), "reactor_id")
    parts = grouped.agg(*window_partials())
    return parts.select(
        F.to_date("_w.start").alias("window_date"), F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "reactor_id", *parts.columns[2:],
    )


def write_outputs(folder: str, rules, rows_shown: int = 20):
    """foreachBatch function writing one decoded batch to the display, the window table and the score history.

    The batch is stored once, as the display's rows, and the other outputs read
    it from there.  A repeated batch stores the same rows again, which also
    completes the record of seen messages.  The folder that each other output
    has for the batch tells whether it was written, so a batch that was stopped
    between two outputs goes on with the missing ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = {name: f"{folder}/{name}/batch={batch_id}" for name in ("display", "windows", "history")}
        batch.write.mode("overwrite").parquet(at["display"])
        readings = spark.read.schema(batch.schema).parquet(at["display"])
        if not is_complete(spark, at["windows"]):
            parts = window_parts(readings)
            if path_exists(spark, f"{folder}/windows"):
                days = [r.window_date for r in parts.select("window_date").distinct().collect()]
                stored = window_table(spark, f"{folder}/windows", parts.schema, before=batch_id)
                parts = merge_window_partials(parts.unionByName(stored.where(F.col("window_date").isin(days))), WINDOW_KEYS)
            parts.write.mode("overwrite").partitionBy("window_date").parquet(at["windows"])
        if not is_complete(spark, at["history"]):
            scored_stream(readings, rules).select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(at["history"])
        print(f"-------- batch {batch_id}: {readings.count()} rows --------")
        readings.show(rows_shown, truncate=False)

    return write


def stored_windows(spark: SparkSession, root: str) -> DataFrame:
    """The window report over all batches that :func:`multi_output_stream_restart` wrote under ``root``."""
    schema = window_parts(spark.createDataFrame([], WINDOW_INPUT)).schema
    return window_table(spark, f"{root}/windows", schema).select(
        "window_start", "window_end", "reactor_id", *finish_window_columns(), "events_count"
    )


def multi_output_stream_restart(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH,
    feed: DataFrame | None = None,
) -> DataFrame:
    """One decoded stream feeding a batch display, a window table and the score history at once.

    Messages are read, decoded and freed of replays once for all outputs.  After
    a stop each output goes on behind the last batch it wrote.  The returned
    rows are the score history, which holds each message once.
    """
    rules = load_rules(spark, data_dir)
    folder = root or fresh_folder(spark, "outputs")
    measures = sorted({*scored_measures(rules), *WINDOW_MEASURES})
    readings = decoded_stream(messages(spark, data_dir, feed, files_per_batch), measures, ["timestamp", "reactor_id"]).drop("topic", "is_object")
    sinks.run_available(readings, "append", f"{folder}/checkpoint", lambda w: w.foreachBatch(write_outputs(folder, rules)))
    history = scored_stream(readings, rules).select(*HISTORY_COLUMNS)
    return spark.read.schema(history.schema).parquet(f"{folder}/history").select(*HISTORY_COLUMNS)


def publish_readings(spark: SparkSession, data_dir: str, root: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Encode decoded readings as keyed messages and publish them.

    With a broker, :func:`fluxline.streaming.source.write_topic` sends them to
    a topic.  Here the messages are published to a topic-shaped Parquet
    folder (key, value) through the same streaming path, then read back.
    """
    stream = messages(spark, data_dir, feed, FILES_PER_BATCH)
    flat = decoded_stream(stream, metadata=["timestamp", "reactor_id", "status"])
    encoded = encode_readings(flat.filter(F.col("reactor_id").isNotNull())).select(
        F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"),
        "kafka_partition", "kafka_offset",
    )
    out = _run(encoded, "append", "published", sinks.parquet_sink, spark, root)
    return spark.read.parquet(out)
