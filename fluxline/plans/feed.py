"""Jobs over the landed feed itself: decoding, quarantine, quality, delays and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.functions.time import epoch_to_second
from fluxline.operators import quality as ql
from fluxline.plans.sql_parts import FEED_READINGS
from fluxline.operators.windows import WINDOW_MEASURES, window_stats as window_aggregate
from fluxline.session import fresh_folder, path_exists
from fluxline.sources import feed as fd
from fluxline.sources.encode import encode_readings as encode
from fluxline.sources.feed import MESSAGE_ID, feed_readings, read_feed

# All columns of each distinct topic message (DuckDB).
DEDUP_REPLAYS_SQL = "SELECT DISTINCT * FROM plant_feed"

# Consecutive readings of a unit, in event-time order, more than 10 s apart (DuckDB).
READING_GAPS_SQL = f"""
WITH {FEED_READINGS},
ordered AS (
  SELECT unit, ts_epoch,
         lag(ts_epoch) OVER (PARTITION BY unit ORDER BY ts_epoch, kafka_partition, kafka_offset) AS prev
  FROM readings WHERE unit IS NOT NULL AND ts_epoch IS NOT NULL AND NOT isnan(ts_epoch)
)
SELECT unit AS reactor_id, prev AS gap_start, ts_epoch AS gap_end, ts_epoch - prev AS gap_s
FROM ordered WHERE ts_epoch - prev > 10
"""

def _mean_sql(col: str, places: int) -> str:
    """Exact decimal mean of ``col`` rounded half away from zero, in integer arithmetic."""
    q = f"sum(TRY_CAST(round({col} * 1e6) AS BIGINT)) FILTER (WHERE NOT isnan({col}))"
    d = f"(count({col}) FILTER (WHERE NOT isnan({col})) * {10 ** (6 - places)})"
    return (
        f"CASE WHEN {d} > 0 THEN sign({q}) * ((2 * abs({q}) + {d}) // (2 * {d})) / {10.0 ** places} END"
    )


def _extreme_sql(fn: str, col: str, places: int) -> str:
    return f"round({fn}({col}) FILTER (WHERE NOT isnan({col})), {places})"


# Ten aggregates per unit and 30-second event-time window (DuckDB).
WINDOW_STATS_SQL = f"""
WITH {FEED_READINGS},
timed AS (
  SELECT *, to_timestamp(floor(ts_epoch)) AS event_time FROM readings
  WHERE ts_epoch IS NOT NULL AND NOT isnan(ts_epoch)
)
SELECT time_bucket(INTERVAL 30 SECONDS, event_time) AS window_start,
       time_bucket(INTERVAL 30 SECONDS, event_time) + INTERVAL 30 SECONDS AS window_end,
       unit AS reactor_id,
       {_mean_sql("neutron_flux_pct", 2)} AS avg_flux,
       {_mean_sql("pressure_mpa", 3)} AS avg_pressure,
       {_extreme_sql("max", "pressure_mpa", 3)} AS max_pressure,
       {_extreme_sql("min", "pressure_mpa", 3)} AS min_pressure,
       {_mean_sql("temp_hot_c", 2)} AS avg_temp_hot,
       {_extreme_sql("max", "temp_hot_c", 2)} AS max_temp_hot,
       {_mean_sql("radiation_usvh", 4)} AS avg_radiation,
       {_extreme_sql("max", "radiation_usvh", 4)} AS max_radiation,
       {_mean_sql("power_mwe", 2)} AS avg_power_mwe,
       CAST(count(unit) AS BIGINT) AS events_count
FROM timed GROUP BY 1, 2, 3
"""

# Readings more than 5 s behind the newest event time seen earlier in arrival order (DuckDB).
LATE_ARRIVALS_SQL = f"""
WITH {FEED_READINGS},
seen AS (
  SELECT kafka_partition, kafka_offset, unit AS reactor_id, ts_epoch, broker_ts,
         max(ts_epoch) OVER (ORDER BY broker_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM readings WHERE ts_epoch IS NOT NULL AND NOT isnan(ts_epoch)
)
SELECT *, newest_seen - ts_epoch AS lag_s FROM seen WHERE newest_seen - ts_epoch > 5
"""

# Relative accuracy requested from the approximate distinct count.
DISTINCT_RSD = 0.01
# Sketch accuracy of the approximate percentiles (rank error about 1/accuracy).
PERCENTILE_ACCURACY = 10_000


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.decode_messages(read_feed(spark, data_dir))


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not JSON objects, written to a quarantine table and read back."""
    rejects = fd.quarantine_malformed(read_feed(spark, data_dir))
    target = fresh_folder(spark, "quarantine")
    rejects.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.dedup_replays(read_feed(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.feed_quality(read_feed(spark, data_dir))


def _timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_readings(read_feed(spark, data_dir), measures=[], numeric=["ts_epoch"]).drop("topic")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    late = ql.late_arrivals(_timed_readings(spark, data_dir))
    return late.select("kafka_partition", "kafka_offset", "reactor_id", "ts_epoch", "broker_ts", "newest_seen", "lag_s")


def window_late_rows(spark: SparkSession, data_dir: str, duration: str = "30 seconds") -> DataFrame:
    """Per event-time window and unit, readings that arrived after the lateness allowance."""
    late = ql.late_arrivals(_timed_readings(spark, data_dir)).withColumn(
        "_w", F.window(epoch_to_second(F.col("ts_epoch")), duration)
    )
    agg = late.groupBy("_w", "reactor_id").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lag_s").alias("max_lag_s")
    )
    return agg.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "reactor_id",
        "late_rows", "max_lag_s",
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = feed_readings(
        read_feed(spark, data_dir), measures=[], require=["reactor_id"], numeric=["ts_epoch"]
    ).drop("topic")
    return ql.reading_gaps(readings)


def active_units_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: approximate distinct units and the exact number of readings."""
    readings = feed_readings(
        read_feed(spark, data_dir), measures=[], require=["reactor_id", "event_time"]
    )
    hourly = readings.withColumn("hour_start", F.date_trunc("hour", "event_time"))
    return hourly.groupBy("hour_start").agg(
        F.approx_count_distinct("reactor_id", DISTINCT_RSD).alias("units"),
        F.count(F.lit(1)).alias("readings"),
    )


def pressure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: reading count and approximate median, 95th and 99th percentile of pressure."""
    readings = feed_readings(
        read_feed(spark, data_dir), measures=["pressure_mpa"], require=["reactor_id"], numeric=["pressure_mpa"]
    )
    agg = readings.groupBy("reactor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pressure_mpa", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("_q"),
    )
    return agg.select("reactor_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = fd.decode_messages(read_feed(spark, data_dir)).filter(F.col("reactor_id").isNotNull())
    return encode(readings)


def window_stats(spark: SparkSession, data_dir: str, duration: str = "30 seconds") -> DataFrame:
    """Ten aggregates per unit and tumbling event-time window over the stored feed."""
    from fluxline.config import WindowSpec

    parsed = fd.parse_feed(
        read_feed(spark, data_dir), measures=WINDOW_MEASURES, metadata=["timestamp", "reactor_id"]
    ).filter("is_object")
    return window_aggregate(parsed, WindowSpec(duration=duration), dedup_keys=MESSAGE_ID)


def merge_readings(spark: SparkSession, new_rows: DataFrame, table_path: str) -> None:
    """Insert readings whose (partition, offset) key is not yet in the table.

    ``new_rows`` hold each message once, as :func:`decode_messages` gives them.
    Merging a message already present leaves its row unchanged, so replays,
    re-runs over overlapping input and a repeated half-finished merge never
    duplicate or lose a reading.  The table is divided by the day of arrival,
    which is the same for every copy of a message, and a merge reads only the
    days of its new rows.
    """
    staged = fresh_folder(spark, "new-readings")
    dated = new_rows.withColumn("arrival_date", F.to_date("broker_ts"))
    dated.write.parquet(staged)
    fresh = spark.read.schema(dated.schema).parquet(staged)
    if path_exists(spark, table_path):
        day = F.col("arrival_date")
        days = [r.arrival_date for r in fresh.select(day).distinct().collect()]
        stored = spark.read.schema(dated.schema).parquet(table_path).filter(day.isin(days) | day.isNull())
        keys = ["kafka_partition", "kafka_offset"]
        fresh = fresh.join(stored.select(*keys), on=keys, how="left_anti")
    fresh.write.mode("append").partitionBy("arrival_date").parquet(table_path)


def readings_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the decoded feed into a keyed readings table, by default a new one, and return its content."""
    table = table or fresh_folder(spark, "readings")
    decoded = fd.decode_messages(read_feed(spark, data_dir))
    merge_readings(spark, decoded, table)
    return spark.read.schema(decoded.schema).parquet(table).select(*fd.FLAT_COLUMNS)
