"""Signals of trouble put together: incidents per unit, reactions to faults, trouble across the fleet.

A signal is a unit, an event time and what was raised then.  All orders here
are orders of event time and are cut into time slices (see ``ordered``), so a
unit with very many signals is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxline.functions.time import LARGEST_SECOND, epoch_seconds
from fluxline.operators.ordered import add_time_slice, number_rows, running
from fluxline.operators.scoring import RuleSet
from fluxline.operators.settings import COMMAND_ORDER, settings_as_of

# Kinds of signals: risk alerts, readings at a hard limit, forecast alerts, protective actions.
KINDS = ("risk", "breach", "forecast", "action")


def incidents(signals: DataFrame, rules: RuleSet, quiet_s: float = 30.0, slice_seconds: float = 3600.0) -> DataFrame:
    """One row per incident: a unit's signals with at most ``quiet_s`` seconds between neighbours.

    ``signals`` has ``reactor_id``, ``ts_epoch``, ``kind`` and, for risk alerts,
    ``score`` and ``triggered_rules``.  Signals of one moment are combined first,
    then the first moment after each silence starts an incident.
    """
    bits = sum((F.when(F.array_contains("triggered_rules", r.rule_id), 1 << i).otherwise(0) for i, r in enumerate(rules.rules)), F.lit(0))
    totals = lambda count: [count(k).alias(k) for k in KINDS]
    moments = signals.withColumn("fired", bits.cast("long")).groupBy("reactor_id", "ts_epoch").agg(
        *totals(lambda k: F.count_if(F.col("kind") == k)), F.max("score").alias("score"), F.bit_or("fired").alias("fired")
    )
    sliced = add_time_slice(moments, "ts_epoch", slice_seconds, is_timestamp=False)
    numbered = number_rows(sliced, ["reactor_id"], ["ts_epoch"], lag_cols=["ts_epoch"], lags=(1,))
    first = F.col("ts_epoch_lag1").isNull() | (F.col("ts_epoch") - F.col("ts_epoch_lag1") > quiet_s)
    inside = running(numbered, ["reactor_id"], ["ts_epoch"], {"start_epoch": ("max", F.when(first, F.col("ts_epoch")))})
    found = inside.groupBy("reactor_id", "start_epoch").agg(
        F.max("ts_epoch").alias("end_epoch"), *totals(F.sum), F.max("score").alias("peak_score"), F.bit_or("fired").alias("fired")
    )
    fired = F.array_compact(F.array(*(F.when(F.col("fired").bitwiseAND(F.lit(1 << i)) != 0, r.rule_id) for i, r in enumerate(rules.rules))))
    return found.select(
        "reactor_id", "start_epoch", "end_epoch", F.col("risk").alias("risk_alerts"), F.col("breach").alias("breaches"),
        F.col("forecast").alias("forecasts"), F.col("action").alias("actions"), "peak_score", fired.alias("triggered_rules"),
    )


def fault_drills(settings: DataFrame, none: str = "NONE", slice_seconds: float = 3600.0) -> DataFrame:
    """The stretches of one commanded fault per unit, with start and end (null while open).

    ``settings`` are the settings after every command.  Stretches without a fault are rows too.
    """
    unit = ["reactor_id"]
    rows = settings.select("reactor_id", *COMMAND_ORDER, "fault")
    numbered = number_rows(add_time_slice(rows, "written_at", slice_seconds), unit, COMMAND_ORDER, lag_cols=["fault"], lags=(1,))
    changes = numbered.where(F.col("fault") != F.coalesce("fault_lag1", F.lit(none))).select("reactor_id", *COMMAND_ORDER, "fault")
    # Counted from the last change, the row before is the next change.
    back = changes.withColumns({"_back": -F.unix_micros("written_at"), "_id": -F.col("cmd_id"), "_time": -epoch_seconds(F.col("written_at"))})
    back = number_rows(add_time_slice(back, "_time", slice_seconds, is_timestamp=False), unit, ["_back", "_id"], lag_cols=["written_at"], lags=(1,))
    return back.select("cmd_id", "reactor_id", "fault", F.col("written_at").alias("started_at"), F.col("written_at_lag1").alias("ended_at"))


def drill_reactions(drills: DataFrame, readings: DataFrame, signals: DataFrame, none: str = "NONE") -> DataFrame:
    """Per drill, its readings and the seconds until the first signal of each kind.

    Readings and signals are assigned to the drill in force at their time by one
    as-of scan; drills without any stay.
    """
    events = readings.select("reactor_id", "ts_epoch", F.lit("reading").alias("kind")).unionByName(signals.select("reactor_id", "ts_epoch", "kind"))
    blank = lambda kind: F.lit(None).cast(kind)
    asked = drills.select(
        "reactor_id", F.col("started_at").alias("written_at"), "cmd_id", blank("double").alias("rods_out"), blank("double").alias("boron"),
        "fault", blank("string").alias("safety_system"),
    )
    placed = settings_as_of(events, asked).where("cmd_id is not null").groupBy("cmd_id").agg(
        F.count_if(F.col("kind") == "reading").alias("readings"), *(F.min(F.when(F.col("kind") == k, F.col("ts_epoch"))).alias(k) for k in KINDS)
    )
    delays = [(F.col(k) - epoch_seconds(F.col("started_at"))).alias(f"{k}_delay_s") for k in KINDS]
    return drills.where(F.col("fault") != none).join(placed, "cmd_id", "left").select(
        *drills.columns, F.coalesce("readings", F.lit(0)).alias("readings"), *delays
    )


def fleet_trouble(incidents: DataFrame, slice_seconds: float = 60.0) -> DataFrame:
    """Per hour, the units in trouble, most at one moment, and the seconds with at least one and two.

    Units are equal when their ids are after trimming and upper-casing.  Incidents
    are cut at full hours, merged per unit and hour, and their ends are then
    counted up and down in order of time.  Both ends of an incident belong to it.
    Times that no timestamp can hold are in no hour.
    """
    incidents = incidents.where((F.abs("start_epoch") < LARGEST_SECOND) & (F.abs("end_epoch") < LARGEST_SECOND))
    start, end = F.col("start_epoch"), F.col("end_epoch")
    hours = F.explode(F.sequence(F.floor(start / 3600), F.floor(end / 3600)))
    cut = incidents.select(F.upper(F.trim("reactor_id")).alias("unit"), "start_epoch", "end_epoch", hours.alias("hour"))
    cut = cut.select("hour", "unit", F.greatest(start, F.col("hour") * 3600.0).alias("start"), F.least(end, (F.col("hour") + 1) * 3600.0).alias("end"))
    cut = cut.groupBy("hour", "unit", "start").agg(F.max("end").alias("end"))
    key = ["hour", "unit"]
    sliced = lambda df, time: add_time_slice(df, time, slice_seconds, is_timestamp=False)
    reached = running(sliced(cut, "start"), key, ["start"], {"reached": ("max", F.col("end"))}, inclusive=False)
    first = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    merged = running(reached, key, ["start"], {"first": ("max", F.when(first, F.col("start")))})
    merged = merged.groupBy("hour", "unit", F.col("first").alias("start")).agg(F.max("end").alias("end"))

    # Of one moment, all starts count before the ends: its peak is what was open plus the starts.
    ends = merged.select("hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    ))).groupBy("hour", "at").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    numbered = number_rows(sliced(ends, "at"), ["hour"], ["at"], lag_cols=["at"], lags=(1,))
    counted = running(numbered, ["hour"], ["at"], {"open": ("sum", F.col("up") - F.col("down"))}, inclusive=False)
    since = F.col("at") - F.col("at_lag1")
    spent = lambda units: F.coalesce(F.sum(F.when(F.col("open") >= units, since)), F.lit(0.0))
    per_hour = counted.groupBy("hour").agg(F.max(F.col("open") + F.col("up")).alias("peak_units"), spent(1).alias("trouble_s"), spent(2).alias("shared_s"))
    units = merged.groupBy("hour").agg(F.count_distinct("unit").alias("units"))
    return per_hour.join(units, "hour").select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "units", "peak_units", "trouble_s", "shared_s")


def differing_stretches(demands: DataFrame, commands: DataFrame, spans: DataFrame, none: str = "NONE", slice_seconds: float = 3600.0) -> DataFrame:
    """Stretches in which a unit's demanded and commanded value differ and both stay the same.

    ``demands`` and ``commands`` have ``reactor_id``, ``at`` (microseconds), ``value``
    and ``place`` (an array of numbers), by which the last row of one moment is found.  ``spans`` has each
    unit's compared time as ``low`` and ``high``.
    """
    latest = lambda side: F.max(F.when(F.col("side") == side, F.struct("place", "value")))["value"].alias(side)
    edge = lambda name: spans.select("reactor_id", F.col(name).alias("at"), F.lit("edge").alias("side"))
    sides = demands.withColumn("side", F.lit("demanded")).select("reactor_id", "at", "side", "value", "place")
    sides = sides.unionByName(commands.select("reactor_id", "at", F.lit("commanded").alias("side"), "value", "place"))
    moments = sides.unionByName(edge("low").unionByName(edge("high")), allowMissingColumns=True)
    moments = moments.groupBy("reactor_id", "at").agg(latest("demanded"), latest("commanded")).join(spans, "reactor_id")

    order, both = ["at"], ("demanded", "commanded")
    sliced = lambda df: add_time_slice(df.withColumn("_time", F.col("at") / 1e6), "_time", slice_seconds, is_timestamp=False)
    changed = lambda side: F.when(F.col(side).isNotNull(), F.struct("at", side))
    aggs = {f"_{when}_{side}": ("max", changed(side)) for when in ("now", "past") for side in both}
    scanned = running(sliced(moments), ["reactor_id"], order, aggs, before=("_past_demanded", "_past_commanded"))
    value = lambda when, side: F.coalesce(F.col(f"_{when}_{side}")[side], F.lit(none))
    starts = (F.col("at") == F.col("low")) | (F.col("at") == F.col("high"))
    for side in both:
        starts = starts | (value("now", side) != value("past", side))
    kept = scanned.where(F.col("at").between(F.col("low"), F.col("high")) & starts).select("reactor_id", "at", *(value("now", s).alias(s) for s in both))
    # Each kept moment ends the stretch that the one before it began.
    numbered = number_rows(sliced(kept), ["reactor_id"], order, lag_cols=["at", *both], lags=(1,))
    return numbered.where("demanded_lag1 <> commanded_lag1").select(
        "reactor_id", F.timestamp_micros("at_lag1").alias("started_at"), F.timestamp_micros("at").alias("ended_at"),
        F.col("demanded_lag1").alias("demanded"), F.col("commanded_lag1").alias("commanded"), ((F.col("at") - F.col("at_lag1")) / 1e6).alias("seconds"),
    )
