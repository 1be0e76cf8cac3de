"""The four-state protective-action controller, as running scans over a table.

Per unit, readings are taken in arrival order.  The first ``warmup_rows``
decide nothing.  From then on the first matching line wins: SCRAM on lost
flow or an over-hot leg; STEAM_DUMP on high or fast-rising pressure with low
radiation; EMERGENCY_BORON on falling pressure with radiation, or very low
pressure; STEAM_DUMP is released when pressure falls back, EMERGENCY_BORON
when flux falls back; otherwise the state holds.  SCRAM has no release but
another trigger replaces it.

No per-row state machine is needed on a table.  The state after a reading
is NONE when no trigger has fired yet, or when some trigger-free reading
since the last trigger met that trigger's release condition; otherwise it is
the last trigger.  "Last trigger" and "last release reading" are running
maxima, which the sliced scans compute in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxline.config import SafetyPolicy
from fluxline.operators.ordered import add_time_slice, materialize_columns, number_rows, running
from fluxline.sources.feed import ARRIVAL_ORDER, feed_readings

CONTROLLER_MEASURES = ["pressure_mpa", "temp_hot_c", "flow_pct", "neutron_flux_pct", "radiation_usvh"]


def controller_readings(feed: DataFrame, extra_measures: list[str] | None = None) -> DataFrame:
    """Distinct readable messages with a unit and numeric, non-NaN time and controller inputs."""
    measures = CONTROLLER_MEASURES + [m for m in (extra_measures or []) if m not in CONTROLLER_MEASURES]
    return feed_readings(
        feed, measures=measures, require=["reactor_id"], numeric=["ts_epoch", *CONTROLLER_MEASURES]
    ).drop("topic")


def with_guarded_slope(readings: DataFrame, policy: SafetyPolicy = SafetyPolicy(), slice_seconds: float = 60.0) -> DataFrame:
    """Add slice, row_no and the controller's pressure and temperature slopes.

    The slope spans the last ``window_rows`` readings and is 0.0 unless the
    buffer is full and the span is at least ``min_dt_s`` seconds.
    """
    k = policy.window_rows - 1
    staged = add_time_slice(readings, "broker_ts", slice_seconds)
    numbered = number_rows(
        staged, ["reactor_id"], ARRIVAL_ORDER, lag_cols=["ts_epoch", "pressure_mpa", "temp_hot_c"], lags=(k,)
    )
    dt = F.col("ts_epoch") - F.col(f"ts_epoch_lag{k}")
    ok = (F.col("row_no") > k) & (dt >= policy.min_dt_s)
    out = numbered.withColumn("_gdt", F.when(ok, dt))
    for name, col in (("pressure_slope", "pressure_mpa"), ("temp_slope", "temp_hot_c")):
        slope = F.try_divide(F.col(col) - F.col(f"{col}_lag{k}"), F.col("_gdt"))
        out = out.withColumn(name, F.coalesce(F.when(F.col("_gdt").isNotNull(), slope), F.lit(0.0)))
    return materialize_columns(out.drop("_gdt"))


def trigger(policy: SafetyPolicy = SafetyPolicy()) -> tuple[Column, Column]:
    """The action a reading calls for (first matching line) and a short reason."""
    f, t, p = F.col("flow_pct"), F.col("temp_hot_c"), F.col("pressure_mpa")
    r, s = F.col("radiation_usvh"), F.col("pressure_slope")
    scram = (f < policy.scram_flow_below) | (t > policy.scram_temp_above)
    dump = ((p > policy.dump_pressure_above) | (s > policy.dump_slope_above)) & (r < policy.dump_radiation_below)
    boron = ((s <= policy.boron_slope_at_most) & (r >= policy.boron_radiation_at_least)) | (
        p < policy.boron_pressure_below
    )
    action = (
        F.when(scram, F.lit("SCRAM"))
        .when(dump, F.lit("STEAM_DUMP"))
        .when(boron, F.lit("EMERGENCY_BORON"))
    )
    reason = (
        F.when(scram, F.format_string("flow %.2f%% or hot leg %.2f C out of bounds", f, t))
        .when(dump, F.format_string("pressure %.3f MPa rising at %+.4f MPa/s, radiation %.4f", p, s, r))
        .when(boron, F.format_string("pressure %.3f MPa falling at %+.4f MPa/s, radiation %.4f", p, s, r))
    )
    return action, reason


def with_state(guarded: DataFrame, policy: SafetyPolicy = SafetyPolicy(), keys: tuple[str, ...] = ("reactor_id",)) -> DataFrame:
    """Add ``trigger``, ``trigger_reason``, ``state`` and ``previous``: the action in force after and before each reading.

    The state before a reading follows from the same maxima without that reading,
    so one scan gives both.  Thresholds of ``policy`` may be columns that are fixed per ``keys``.
    """
    action, reason = trigger(policy)
    warm = F.col("row_no") > policy.warmup_rows
    staged = guarded.withColumn("trigger", F.when(warm, action)).withColumn(
        "trigger_reason", F.when(warm, reason)
    )
    quiet = warm & F.col("trigger").isNull()
    dump_release = quiet & (F.col("pressure_mpa") <= policy.dump_release_pressure_at_most)
    boron_release = quiet & (F.col("neutron_flux_pct") <= policy.boron_release_flux_at_most)
    latest = {
        "trigger": F.when(F.col("trigger").isNotNull(), F.struct(F.col("row_no").alias("at"), F.col("trigger").alias("v"))),
        "dump": F.when(dump_release, F.col("row_no")),
        "boron": F.when(boron_release, F.col("row_no")),
    }
    aggs = {f"_{when}_{name}": ("max", value) for when in ("now", "past") for name, value in latest.items()}
    scanned = running(staged, list(keys), ARRIVAL_ORDER, aggs, before=tuple(x for x in aggs if x.startswith("_past")))

    def state(when: str) -> Column:
        at, kind = F.col(f"_{when}_trigger.at"), F.col(f"_{when}_trigger.v")
        released = ((kind == "STEAM_DUMP") & (F.col(f"_{when}_dump") > at)) | ((kind == "EMERGENCY_BORON") & (F.col(f"_{when}_boron") > at))
        return F.when(kind.isNull() | F.coalesce(released, F.lit(False)), F.lit("NONE")).otherwise(kind)

    kind = F.col("_now_trigger.v")
    release_reason = (
        F.when(kind == "STEAM_DUMP", F.format_string("pressure back to %.3f MPa", F.col("pressure_mpa")))
        .when(kind == "EMERGENCY_BORON", F.format_string("flux back to %.3f %%", F.col("neutron_flux_pct")))
    )
    out = scanned.withColumns({"state": state("now"), "previous": state("past"), "_release_reason": release_reason})
    return materialize_columns(out.drop(*aggs))


def transitions(states: DataFrame) -> DataFrame:
    """Readings after which the action changed, with the reason for the change."""
    changed = states.filter(F.col("state") != F.col("previous"))
    reason = F.when(F.col("trigger") == F.col("state"), F.col("trigger_reason")).otherwise(F.col("_release_reason"))
    return changed.withColumn("reason", reason)
