"""The trend analyser: hard limits, slopes, directions, forecasts and zone entries.

Per unit, readings are taken in arrival order.  The slope is end to end over
the last ``window_rows`` readings (not a regression).  A reading that
reaches a hard limit is a breach and is not analysed further, though it
still counts in later slopes.  The remaining readings with a defined slope
are classified per signal as in zone, diverging, converging or steady.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxline.config import TrendLimits
from fluxline.operators.ordered import SLICE, add_time_slice, materialize_columns, number_rows, running
from fluxline.sources.feed import ARRIVAL_ORDER, feed_readings

TREND_MEASURES = ["pressure_mpa", "temp_hot_c"]


def trend_readings(feed: DataFrame) -> DataFrame:
    """Distinct readable messages with a unit and numeric, non-NaN time, pressure and temperature."""
    return feed_readings(
        feed,
        measures=TREND_MEASURES,
        require=["reactor_id"],
        numeric=["ts_epoch", *TREND_MEASURES],
    ).drop("topic")


def breaches(p: Column, t: Column, lim: TrendLimits = TrendLimits()) -> Column:
    """Hard limits reached, in fixed order; limits are inclusive."""
    return F.array_compact(
        F.array(
            F.when(p <= lim.pressure_low, F.lit("PRESSURE_LOW")),
            F.when(p >= lim.pressure_high, F.lit("PRESSURE_HIGH")),
            F.when(t >= lim.temp_high, F.lit("TEMP_HIGH")),
        )
    )


def with_trailing_slope(
    readings: DataFrame,
    lim: TrendLimits = TrendLimits(),
    slice_seconds: float = 60.0,
    extra_lags: tuple[int, ...] = (),
) -> DataFrame:
    """Add slice, row_no, dt, pressure_slope, temp_slope, breaches and is_breach.

    ``dt`` and the slopes are null for the first ``window_rows - 1`` rows of a
    unit; slopes are also null when ``dt`` is not positive.
    """
    k = lim.window_rows - 1
    staged = add_time_slice(readings, "broker_ts", slice_seconds)
    staged = staged.withColumn("breaches", breaches(F.col("pressure_mpa"), F.col("temp_hot_c"), lim))
    staged = staged.withColumn("is_breach", F.size("breaches") > 0)
    numbered = number_rows(
        staged,
        ["reactor_id"],
        ARRIVAL_ORDER,
        lag_cols=["ts_epoch", "pressure_mpa", "temp_hot_c", "is_breach"],
        lags=(k, *extra_lags),
    )
    dt = F.when(F.col("row_no") > k, F.col("ts_epoch") - F.col(f"ts_epoch_lag{k}"))
    out = numbered.withColumn("dt", dt)
    for signal, col in (("pressure_slope", "pressure_mpa"), ("temp_slope", "temp_hot_c")):
        out = out.withColumn(
            signal, F.when(F.col("dt") > 0, F.try_divide(F.col(col) - F.col(f"{col}_lag{k}"), F.col("dt")))
        )
    return materialize_columns(out)


def pressure_direction(dev: Column, s: Column, lim: TrendLimits = TrendLimits()) -> Column:
    m, r = lim.pressure_moving_slope, lim.pressure_rebound_slope
    return (
        F.when(F.abs(dev) <= lim.pressure_zone, F.lit("IN_ZONE"))
        .when(((dev > 0) & (s > m)) | ((dev < 0) & (s < -m)), F.lit("DIVERGING"))
        .when(((dev > 0) & (s < -m)) | ((dev < 0) & (s > r)), F.lit("CONVERGING"))
        .otherwise(F.lit("STEADY"))
    )


def temp_direction(dev: Column, s: Column, lim: TrendLimits = TrendLimits()) -> Column:
    m, f = lim.temp_moving_slope, lim.temp_falling_slope
    return (
        F.when(F.abs(dev) <= lim.temp_zone, F.lit("IN_ZONE"))
        .when(((dev > 0) & (s > m)) | ((dev < 0) & (s < -f)), F.lit("DIVERGING"))
        .when(((dev > 0) & (s < -m)) | ((dev < 0) & (s > m)), F.lit("CONVERGING"))
        .otherwise(F.lit("STEADY"))
    )


def eligible_with_direction(sloped: DataFrame, lim: TrendLimits = TrendLimits()) -> DataFrame:
    """Readings fit for trend analysis (slopes defined, no breach) with deviations and directions."""
    elig = sloped.filter(
        F.col("pressure_slope").isNotNull() & F.col("temp_slope").isNotNull() & ~F.col("is_breach")
    )
    pdev = F.col("pressure_mpa") - F.lit(lim.pressure_setpoint)
    tdev = F.col("temp_hot_c") - F.lit(lim.temp_setpoint)
    elig = elig.withColumn("pressure_dev", pdev).withColumn("temp_dev", tdev)
    return materialize_columns(
        elig.withColumn(
            "pressure_dir", pressure_direction(F.col("pressure_dev"), F.col("pressure_slope"), lim)
        ).withColumn("temp_dir", temp_direction(F.col("temp_dev"), F.col("temp_slope"), lim))
    )


def _grade(eta: Column, rapid: Column, creeping: Column, lim: TrendLimits) -> Column:
    return (
        F.when((eta > 0) & (eta < lim.rapid_horizon_s) & rapid, F.lit("RAPID"))
        .when((eta > 0) & (eta < lim.creeping_horizon_s) & creeping, F.lit("CREEPING"))
    )


FORECAST_COLUMNS = ["reactor_id", "kafka_partition", "kafka_offset", "ts_epoch", "value", "slope", "limit_value", "eta_s", "kind"]


def pressure_forecasts(elig: DataFrame, lim: TrendLimits = TrendLimits()) -> DataFrame:
    """Diverging pressure: time to the low or high limit, graded RAPID or CREEPING."""
    s, p = F.col("pressure_slope"), F.col("pressure_mpa")
    limit = F.when(s < 0, F.lit(lim.pressure_low)).when(s > 0, F.lit(lim.pressure_high))
    d = elig.filter(F.col("pressure_dir") == "DIVERGING").withColumn("limit_value", limit)
    d = d.withColumn("eta_s", F.try_divide(F.col("limit_value") - p, s))
    rapid = (s <= -lim.pressure_rapid_slope) | (s >= lim.pressure_rapid_slope)
    creeping = ((s > -lim.pressure_rapid_slope) & (s <= -lim.pressure_creeping_slope)) | (
        (s >= lim.pressure_creeping_slope) & (s < lim.pressure_rapid_slope)
    )
    d = d.withColumn("kind", _grade(F.col("eta_s"), rapid, creeping, lim)).filter(F.col("kind").isNotNull())
    return d.withColumn("value", p).withColumn("slope", s)


def temperature_forecasts(elig: DataFrame, lim: TrendLimits = TrendLimits()) -> DataFrame:
    """Rising temperature: time to the high limit, graded RAPID or CREEPING."""
    s, t = F.col("temp_slope"), F.col("temp_hot_c")
    d = elig.filter((F.col("temp_dir") == "DIVERGING") & (s > 0)).withColumn("limit_value", F.lit(lim.temp_high))
    d = d.withColumn("eta_s", F.try_divide(F.col("limit_value") - t, s))
    rapid = s >= lim.temp_rapid_slope
    creeping = (s >= lim.temp_creeping_slope) & (s < lim.temp_rapid_slope)
    d = d.withColumn("kind", _grade(F.col("eta_s"), rapid, creeping, lim)).filter(F.col("kind").isNotNull())
    return d.withColumn("value", t).withColumn("slope", s)


def recovery_candidates(elig: DataFrame) -> DataFrame:
    """One row per eligible reading and signal moving back toward its setpoint."""
    items = F.array(
        F.when(
            F.col("pressure_dir") == "CONVERGING",
            F.struct(F.lit("pressure").alias("signal"), F.col("pressure_mpa").alias("value"),
                     F.col("pressure_dev").alias("dev"), F.col("pressure_slope").alias("slope")),
        ),
        F.when(
            F.col("temp_dir") == "CONVERGING",
            F.struct(F.lit("temperature").alias("signal"), F.col("temp_hot_c").alias("value"),
                     F.col("temp_dev").alias("dev"), F.col("temp_slope").alias("slope")),
        ),
    )
    keep = [c for c in elig.columns if c not in ("value", "dev", "slope", "signal")]
    return elig.select(*keep, F.inline(F.array_compact(items)))


def zone_entries(elig: DataFrame) -> DataFrame:
    """One row per eligible reading and signal entering its stable zone.

    An entry is an in-zone reading whose previous eligible reading of the
    unit was not in zone (or which is the unit's first eligible reading);
    breaching and other ineligible readings neither set nor clear the flag.
    """
    flagged = elig.withColumn("_p_in", F.col("pressure_dir") == "IN_ZONE").withColumn(
        "_t_in", F.col("temp_dir") == "IN_ZONE"
    )
    numbered = number_rows(
        flagged.drop("row_no"), ["reactor_id"], ARRIVAL_ORDER, lag_cols=["_p_in", "_t_in"], lags=(1,),
        row_col="_elig_no",
    )
    items = F.array(
        F.when(F.col("_p_in") & ~F.coalesce(F.col("_p_in_lag1"), F.lit(False)),
               F.struct(F.lit("pressure").alias("signal"), F.col("pressure_mpa").alias("value"))),
        F.when(F.col("_t_in") & ~F.coalesce(F.col("_t_in_lag1"), F.lit(False)),
               F.struct(F.lit("temperature").alias("signal"), F.col("temp_hot_c").alias("value"))),
    )
    return numbered.select(
        "reactor_id", "kafka_partition", "kafka_offset", "broker_ts", "ts_epoch", SLICE,
        F.inline(F.array_compact(items)),
    )


def breach_episodes(sloped: DataFrame) -> DataFrame:
    """Maximal runs of consecutive breaching readings per unit (in arrival order).

    ``sloped`` must come from :func:`with_trailing_slope` with lag 1 of
    ``is_breach`` available.
    """
    start = F.col("is_breach") & ~F.coalesce(F.col("is_breach_lag1"), F.lit(False))
    marked = sloped.withColumn("_start", F.when(start, F.col("row_no")))
    scanned = running(marked, ["reactor_id"], ARRIVAL_ORDER, {"_episode": ("max", F.col("_start"))})
    inside = scanned.filter("is_breach")
    first = F.min(F.struct("row_no", "kafka_partition", "kafka_offset", "ts_epoch"))
    last = F.max(F.struct("row_no", "ts_epoch"))
    agg = inside.groupBy("reactor_id", "_episode").agg(
        first.alias("_first"),
        last.alias("_last"),
        F.count(F.lit(1)).alias("readings"),
        F.min("pressure_mpa").alias("min_pressure"),
        F.max("pressure_mpa").alias("max_pressure"),
        F.max("temp_hot_c").alias("max_temp"),
    )
    return agg.select(
        "reactor_id",
        F.col("_first.kafka_partition").alias("first_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
        F.col("_first.ts_epoch").alias("start_epoch"),
        F.col("_last.ts_epoch").alias("end_epoch"),
        "readings",
        "min_pressure",
        "max_pressure",
        "max_temp",
    )


def next_breach(alerts: DataFrame, readings: DataFrame, lim: TrendLimits = TrendLimits(), slice_seconds: float = 600.0) -> DataFrame:
    """Add ``actual_s``: seconds from a forecast alert to the next reading, by event time, that reaches its limit.

    Null when no reading does so within the forecast's horizon.  Alerts and
    readings at a limit are merged per unit and limit and scanned from the
    newest to the oldest event time, so that the latest reading seen is the
    next one after the alert.  At equal times alerts come first.
    """
    p, t = F.col("pressure_mpa"), F.col("temp_hot_c")
    reached = F.array_compact(F.array(
        F.when(p <= lim.pressure_low, lim.pressure_low), F.when(p >= lim.pressure_high, lim.pressure_high),
        F.when(t >= lim.temp_high, lim.temp_high),
    ))
    hits = readings.select("reactor_id", F.explode(reached).alias("limit_value"), (-F.col("ts_epoch")).alias("_back"), F.lit(1).alias("_hit"))
    asked = alerts.withColumns({"_back": -F.col("ts_epoch"), "_hit": F.lit(0)})
    merged = add_time_slice(asked.unionByName(hits, allowMissingColumns=True), "_back", slice_seconds, is_timestamp=False)
    seen = running(
        merged, ["reactor_id", "limit_value"], ["_back", "_hit"], {"_next": ("max", F.when(F.col("_hit") == 1, F.col("_back")))}
    )
    after = -F.col("_next") - F.col("ts_epoch")
    horizon = F.when(F.col("kind") == "RAPID", lim.rapid_horizon_s).otherwise(lim.creeping_horizon_s)
    return seen.filter("_hit = 0").withColumn("actual_s", F.when(after <= horizon, after)).select(*alerts.columns, "actual_s")
