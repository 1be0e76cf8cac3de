"""Trend analysis jobs over the landed feed: limits, slopes, forecasts and throttled alerts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.config import TrendLimits
from fluxline.operators import early_warning as ew
from fluxline.operators import trend as tr
from fluxline.operators.ordered import SLICE, add_time_slice, number_rows
from fluxline.operators.throttle import throttle
from fluxline.plans.sql_parts import FEED_READINGS
from fluxline.session import checkpoint_root, fresh_folder, path_exists
from fluxline.sources.feed import ARRIVAL_ORDER, read_feed

LIMITS = TrendLimits()

_TREND_READINGS = f"""{FEED_READINGS},
trend AS (
  SELECT unit AS reactor_id, kafka_partition, kafka_offset, broker_ts, ts_epoch, pressure_mpa, temp_hot_c
  FROM readings
  WHERE unit IS NOT NULL AND ts_epoch IS NOT NULL AND NOT isnan(ts_epoch)
    AND pressure_mpa IS NOT NULL AND NOT isnan(pressure_mpa) AND temp_hot_c IS NOT NULL AND NOT isnan(temp_hot_c)
)"""

# Readings reaching a hard limit, with every limit reached in fixed order (DuckDB).
LIMIT_BREACHES_SQL = f"""
WITH {_TREND_READINGS},
marked AS (
  SELECT *, list_filter([CASE WHEN pressure_mpa <= 13 THEN 'PRESSURE_LOW' END,
                         CASE WHEN pressure_mpa >= 17 THEN 'PRESSURE_HIGH' END,
                         CASE WHEN temp_hot_c >= 320 THEN 'TEMP_HIGH' END], lambda x: x IS NOT NULL) AS breaches
  FROM trend
)
SELECT reactor_id, kafka_partition, kafka_offset, ts_epoch, pressure_mpa, temp_hot_c, breaches
FROM marked WHERE len(breaches) > 0
"""

# Position in arrival order and end-to-end slopes over the last five readings (DuckDB).
TRAILING_SLOPE_SQL = f"""
WITH {_TREND_READINGS},
w AS (
  SELECT *, CAST(row_number() OVER u AS BIGINT) AS row_no, lag(ts_epoch, 4) OVER u AS ts4,
         lag(pressure_mpa, 4) OVER u AS p4, lag(temp_hot_c, 4) OVER u AS t4
  FROM trend WINDOW u AS (PARTITION BY reactor_id ORDER BY broker_ts, kafka_partition, kafka_offset)
)
SELECT reactor_id, kafka_partition, kafka_offset, row_no, ts_epoch,
       CASE WHEN row_no >= 5 THEN ts_epoch - ts4 END AS dt,
       CASE WHEN row_no >= 5 AND ts_epoch - ts4 > 0 THEN (pressure_mpa - p4) / (ts_epoch - ts4) END AS pressure_slope,
       CASE WHEN row_no >= 5 AND ts_epoch - ts4 > 0 THEN (temp_hot_c - t4) / (ts_epoch - ts4) END AS temp_slope
FROM w
"""
ID = ["reactor_id", "kafka_partition", "kafka_offset"]


_ELIGIBLE = f"""{_TREND_READINGS},
w AS (
  SELECT *, row_number() OVER u AS row_no, lag(ts_epoch, 4) OVER u AS ts4,
         lag(pressure_mpa, 4) OVER u AS p4, lag(temp_hot_c, 4) OVER u AS t4
  FROM trend WINDOW u AS (PARTITION BY reactor_id ORDER BY broker_ts, kafka_partition, kafka_offset)
),
e AS (
  SELECT reactor_id, kafka_partition, kafka_offset, ts_epoch, pressure_mpa, temp_hot_c,
         pressure_mpa - 15.07 AS pd, temp_hot_c - 305.40 AS td,
         (pressure_mpa - p4) / (ts_epoch - ts4) AS ps, (temp_hot_c - t4) / (ts_epoch - ts4) AS ts_
  FROM w
  WHERE row_no >= 5 AND ts_epoch - ts4 > 0
    AND pressure_mpa > 13 AND pressure_mpa < 17 AND temp_hot_c < 320
),
d AS (
  SELECT *,
       CASE WHEN abs(pd) <= 0.05 THEN 'IN_ZONE'
            WHEN (pd > 0 AND ps > 0.001) OR (pd < 0 AND ps < -0.001) THEN 'DIVERGING'
            WHEN (pd > 0 AND ps < -0.001) OR (pd < 0 AND ps > 0.1) THEN 'CONVERGING'
            ELSE 'STEADY' END AS pressure_dir,
       CASE WHEN abs(td) <= 0.5 THEN 'IN_ZONE'
            WHEN (td > 0 AND ts_ > 0.005) OR (td < 0 AND ts_ < -0.1) THEN 'DIVERGING'
            WHEN (td > 0 AND ts_ < -0.005) OR (td < 0 AND ts_ > 0.005) THEN 'CONVERGING'
            ELSE 'STEADY' END AS temp_dir
  FROM e
)"""

# Eligible readings with setpoint deviations and per-signal direction (DuckDB).
TREND_DIRECTION_SQL = f"""
WITH {_ELIGIBLE}
SELECT reactor_id, kafka_partition, kafka_offset, ts_epoch, pd AS pressure_dev, pressure_dir,
       td AS temp_dev, temp_dir
FROM d
"""

# Diverging pressure: time to the low or high limit, graded RAPID or CREEPING (DuckDB).
PRESSURE_FORECASTS_SQL = f"""
WITH {_ELIGIBLE},
f AS (
  SELECT *, CASE WHEN ps < 0 THEN 13.0 ELSE 17.0 END AS limit_value FROM d
  WHERE pressure_dir = 'DIVERGING' AND ps <> 0
),
g AS (
  SELECT *, (limit_value - pressure_mpa) / ps AS eta_s FROM f
)
SELECT reactor_id, kafka_partition, kafka_offset, ts_epoch, pressure_mpa AS value, ps AS slope,
       limit_value, eta_s,
       CASE WHEN eta_s > 0 AND eta_s < 30 AND (ps <= -0.05 OR ps >= 0.05) THEN 'RAPID'
            ELSE 'CREEPING' END AS kind
FROM g
WHERE (eta_s > 0 AND eta_s < 30 AND (ps <= -0.05 OR ps >= 0.05))
   OR (eta_s > 0 AND eta_s < 90 AND ((ps > -0.05 AND ps <= -0.01) OR (ps >= 0.01 AND ps < 0.05)))
"""

# Rising temperature: time to 320, graded RAPID or CREEPING (DuckDB).
TEMPERATURE_FORECASTS_SQL = f"""
WITH {_ELIGIBLE},
g AS (
  SELECT *, 320.0 AS limit_value, (320.0 - temp_hot_c) / ts_ AS eta_s FROM d
  WHERE temp_dir = 'DIVERGING' AND ts_ > 0
)
SELECT reactor_id, kafka_partition, kafka_offset, ts_epoch, temp_hot_c AS value, ts_ AS slope,
       limit_value, eta_s,
       CASE WHEN ts_ >= 0.4 AND eta_s > 0 AND eta_s < 30 THEN 'RAPID' ELSE 'CREEPING' END AS kind
FROM g
WHERE (ts_ >= 0.4 AND eta_s > 0 AND eta_s < 30) OR (ts_ >= 0.05 AND ts_ < 0.4 AND eta_s > 0 AND eta_s < 90)
"""

# Eligible readings per signal moving back toward the setpoint (DuckDB).
RECOVERY_CANDIDATES_SQL = f"""
WITH {_ELIGIBLE}
SELECT reactor_id, kafka_partition, kafka_offset, ts_epoch, 'pressure' AS signal, pressure_mpa AS value,
       pd AS dev, ps AS slope
FROM d WHERE pressure_dir = 'CONVERGING'
UNION ALL
SELECT reactor_id, kafka_partition, kafka_offset, ts_epoch, 'temperature', temp_hot_c, td, ts_
FROM d WHERE temp_dir = 'CONVERGING'
"""


def _sloped(spark: SparkSession, data_dir: str, extra_lags=()) -> DataFrame:
    return tr.with_trailing_slope(tr.trend_readings(read_feed(spark, data_dir)), LIMITS, extra_lags=extra_lags)


def _eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.eligible_with_direction(_sloped(spark, data_dir), LIMITS)


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that reach a hard pressure or temperature limit, with every limit reached."""
    readings = tr.trend_readings(read_feed(spark, data_dir))
    marked = readings.withColumn("breaches", tr.breaches(F.col("pressure_mpa"), F.col("temp_hot_c"), LIMITS))
    return marked.filter(F.size("breaches") > 0).select(
        *ID, "ts_epoch", "pressure_mpa", "temp_hot_c", "breaches"
    )


def trailing_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: position in the unit's arrival order and the five-reading slopes."""
    return _sloped(spark, data_dir).select(
        *ID, "row_no", "ts_epoch", "dt", "pressure_slope", "temp_slope"
    )


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible readings with setpoint deviations and per-signal direction."""
    return _eligible(spark, data_dir).select(
        *ID, "ts_epoch", "pressure_dev", "pressure_dir", "temp_dev", "temp_dir"
    )


def pressure_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.pressure_forecasts(_eligible(spark, data_dir), LIMITS).select(*tr.FORECAST_COLUMNS)


def temperature_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.temperature_forecasts(_eligible(spark, data_dir), LIMITS).select(*tr.FORECAST_COLUMNS)


def recovery_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.recovery_candidates(_eligible(spark, data_dir)).select(
        *ID, "ts_epoch", "signal", "value", "dev", "slope"
    )


def zone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.zone_entries(_eligible(spark, data_dir)).select(*ID, "ts_epoch", "signal", "value")


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.breach_episodes(_sloped(spark, data_dir, extra_lags=(1,)))


def _breach_alerts(readings: DataFrame) -> DataFrame:
    cands = readings.withColumn("breaches", tr.breaches(F.col("pressure_mpa"), F.col("temp_hot_c"), LIMITS))
    cands = cands.filter(F.size("breaches") > 0)
    cands = cands.withColumn("_interval", F.lit(LIMITS.breach_interval_s))
    cands = cands.select(*ID, "broker_ts", "ts_epoch", "pressure_mpa", "temp_hot_c", "breaches", "_interval")
    return throttle(cands, ["reactor_id"], ARRIVAL_ORDER, "ts_epoch", "_interval", slice_time_col="broker_ts").drop(
        SLICE, "_interval"
    )


def breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach alerts per unit, at least three event-time seconds apart once emitted."""
    alerts = _breach_alerts(tr.trend_readings(read_feed(spark, data_dir)))
    return alerts.select(*ID, "ts_epoch", "pressure_mpa", "temp_hot_c", "breaches")


def throttled_forecasts(elig: DataFrame) -> DataFrame:
    cols = [*ID, "broker_ts", "ts_epoch", "value", "slope", "limit_value", "eta_s", "kind"]
    press = tr.pressure_forecasts(elig, LIMITS).select(*cols).withColumn("channel", F.lit("pressure"))
    temp = tr.temperature_forecasts(elig, LIMITS).select(*cols).withColumn("channel", F.lit("temperature"))
    cands = press.unionByName(temp).withColumn("_interval", F.lit(LIMITS.forecast_interval_s))
    return throttle(
        cands, ["reactor_id", "channel"], ARRIVAL_ORDER, "ts_epoch", "_interval", slice_time_col="broker_ts"
    ).drop(SLICE, "_interval")


def forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast alerts after the five-second throttle shared by RAPID and CREEPING per signal."""
    alerts = throttled_forecasts(_eligible(spark, data_dir))
    return alerts.select(
        "reactor_id", "kafka_partition", "kafka_offset", "channel", "ts_epoch", "value", "slope",
        "limit_value", "eta_s", "kind",
    )


def _recovery_alerts(elig: DataFrame) -> DataFrame:
    cands = tr.recovery_candidates(elig).select(
        *ID, "broker_ts", "ts_epoch", "signal", "value", "dev", "slope"
    ).withColumn("_interval", F.lit(LIMITS.recovery_interval_s))
    return throttle(
        cands, ["reactor_id", "signal"], ARRIVAL_ORDER, "ts_epoch", "_interval", slice_time_col="broker_ts"
    ).drop(SLICE, "_interval")


def recovery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery notices after a ten-second throttle per signal."""
    return _recovery_alerts(_eligible(spark, data_dir)).select(
        *ID, "ts_epoch", "signal", "value", "dev", "slope"
    )


ALERT_COLUMNS = [
    "reactor_id", "kafka_partition", "kafka_offset", "ts_epoch", "signal", "kind", "value", "slope",
    "limit_value", "eta_s", "breaches",
]


def all_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every emitted trend alert as a typed row.

    The sloped readings are computed once and checkpointed, since breach,
    forecast, recovery and zone-entry alerts all derive from them.
    """
    checkpoint_root(spark)
    sloped = _sloped(spark, data_dir).checkpoint()
    elig = tr.eligible_with_direction(sloped, LIMITS)
    breach = _breach_alerts(sloped.select(*ID, "broker_ts", "ts_epoch", "pressure_mpa", "temp_hot_c")).select(
        *ID, "ts_epoch", F.lit("any").alias("signal"), F.lit("BREACH").alias("kind"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("slope"),
        F.lit(None).cast("double").alias("limit_value"), F.lit(None).cast("double").alias("eta_s"), "breaches",
    )
    fc = throttled_forecasts(elig).select(
        *ID, "ts_epoch", F.col("channel").alias("signal"), "kind", "value", "slope", "limit_value", "eta_s",
        F.lit(None).cast("array<string>").alias("breaches"),
    )
    rec = _recovery_alerts(elig).select(
        *ID, "ts_epoch", "signal", F.lit("RECOVERING").alias("kind"), "value", "slope",
        F.lit(None).cast("double").alias("limit_value"), F.lit(None).cast("double").alias("eta_s"),
        F.lit(None).cast("array<string>").alias("breaches"),
    )
    zone = tr.zone_entries(elig).select(
        *ID, "ts_epoch", "signal", F.lit("ZONE_ENTERED").alias("kind"), "value",
        F.lit(None).cast("double").alias("slope"), F.lit(None).cast("double").alias("limit_value"),
        F.lit(None).cast("double").alias("eta_s"), F.lit(None).cast("array<string>").alias("breaches"),
    )
    return reduce(lambda a, b: a.unionByName(b), [breach, fc, rec, zone])


def trend_alert_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttled breach, forecast, recovery and zone-entry alerts per unit."""
    return all_trend_alerts(spark, data_dir).select(*ALERT_COLUMNS)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and alert type: emitted alerts, first and last alert time."""
    alerts = all_trend_alerts(spark, data_dir)
    kind = F.when(F.col("kind") == "BREACH", F.lit("BREACH")).otherwise(
        F.upper(F.concat_ws("_", F.col("signal"), F.col("kind")))
    )
    return alerts.withColumn("alert_type", kind).groupBy("reactor_id", "alert_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("ts_epoch").alias("first_epoch"),
        F.max("ts_epoch").alias("last_epoch"),
    )


def unit_throttle_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and alert channel: candidates, emitted and suppressed alerts, and the longest quiet gap."""
    checkpoint_root(spark)
    sloped = _sloped(spark, data_dir).checkpoint()
    elig = tr.eligible_with_direction(sloped, LIMITS)
    marked = sloped.withColumn("breaches", tr.breaches(F.col("pressure_mpa"), F.col("temp_hot_c"), LIMITS))
    recovery = F.when(F.col("signal") == "pressure", "PRESS_OK").otherwise("TEMP_OK").alias("channel")
    warning = F.when(F.col("channel") == "pressure", "PRESS_WARN").otherwise("TEMP_WARN").alias("channel")
    breach = F.lit("BREACH_ALERT").alias("channel")
    unite = lambda parts: reduce(DataFrame.unionByName, parts)
    candidates = unite([
        marked.filter(F.size("breaches") > 0).select("reactor_id", breach),
        tr.pressure_forecasts(elig, LIMITS).select("reactor_id", F.lit("PRESS_WARN").alias("channel")),
        tr.temperature_forecasts(elig, LIMITS).select("reactor_id", F.lit("TEMP_WARN").alias("channel")),
        tr.recovery_candidates(elig).select("reactor_id", recovery),
    ]).groupBy("reactor_id", "channel").agg(F.count("*").alias("candidates"))
    place = ["reactor_id", *ARRIVAL_ORDER, "ts_epoch"]
    alerts = unite([
        _breach_alerts(sloped).select(*place, breach),
        throttled_forecasts(elig).select(*place, warning),
        _recovery_alerts(elig).select(*place, recovery),
    ])
    key = ["reactor_id", "channel"]
    numbered = number_rows(add_time_slice(alerts, "broker_ts", 3600.0), key, ARRIVAL_ORDER, lag_cols=["ts_epoch"], lags=(1,))
    emitted = numbered.groupBy(key).agg(
        F.count("*").alias("emitted"), F.max(F.col("ts_epoch") - F.col("ts_epoch_lag1")).alias("longest_gap_s")
    )
    return candidates.join(emitted, key).select(
        *key, "candidates", "emitted", (F.col("candidates") - F.col("emitted")).alias("suppressed"), "longest_gap_s"
    )


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast alert with whether, and after how long, its limit was reached within its horizon."""
    checkpoint_root(spark)
    sloped = _sloped(spark, data_dir).checkpoint()
    found = tr.next_breach(throttled_forecasts(tr.eligible_with_direction(sloped, LIMITS)), sloped, LIMITS)
    return found.select(
        "kafka_partition", "kafka_offset", "channel", "reactor_id", "kind", "limit_value", "eta_s", "actual_s",
        F.col("actual_s").isNotNull().alias("came_true"),
    )


def breach_early_warning(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The learned chance that a unit reaches a hard limit within 30 seconds of a reading.

    The model learns from the earlier half of the readings by event time and is
    kept under ``root``; called again with the same root, it judges all readings
    without learning again.
    """
    checkpoint_root(spark)
    rows = ew.warning_features(tr.trend_readings(read_feed(spark, data_dir)), LIMITS).checkpoint()
    middle = ew.middle_value(rows, "ts_epoch")
    rows = rows.withColumn("is_test", F.col("ts_epoch") > F.lit(middle))
    stored = f"{root or fresh_folder(spark, 'early-warning')}/model"
    past, usual = rows.where(~F.col("is_test")), 0.0
    if path_exists(spark, stored):
        model = ew.RandomForestClassificationModel.load(stored)
    elif model := ew.learn_warning(past):
        model.save(stored)
    else:
        usual = past.agg(F.avg(F.col("breach_ahead").cast("double"))).first()[0] or 0.0
    return ew.with_chance(rows, model, usual).select(*ID, "ts_epoch", "breach_ahead", "is_test", "chance")
