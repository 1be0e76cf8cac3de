"""Regular series and hourly totals from units' uneven readings, in event-time order.

Readings have ``unit``, ``ts_epoch`` (finite), the message's ``kafka_partition`` and
``kafka_offset``, and measures.  When several share a time, the last by partition
and offset decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxline.operators.ordered import add_time_slice, number_rows, running

PLACE = ["ts_epoch", "kafka_partition", "kafka_offset"]


def energy_hours(readings: DataFrame, hold_s: float = 10.0, outage_below: float = 10.0, slice_seconds: float = 600.0) -> DataFrame:
    """Per unit and hour: energy produced, time covered by readings, and time without output.

    A reading's power holds until the next one, ``hold_s`` seconds at most, and
    is cut at full hours.  Hours without covered time are left out.
    """
    last = F.max(F.struct("kafka_partition", "kafka_offset", "power_mwe"))["power_mwe"].alias("power")
    moments = readings.groupBy("unit", "ts_epoch").agg(last).withColumn("_back", -F.col("ts_epoch"))
    # Counted from the latest reading, the row before is the next one.
    numbered = number_rows(
        add_time_slice(moments, "_back", slice_seconds, is_timestamp=False), ["unit"], ["_back"], lag_cols=["ts_epoch"], lags=(1,)
    )
    start = F.col("ts_epoch")
    held = numbered.withColumn("until", F.least(start + hold_s, F.coalesce("ts_epoch_lag1", start + hold_s)))
    cut = held.withColumn("hour", F.explode(F.sequence(F.floor(start / 3600), F.floor(F.col("until") / 3600))))
    spent = F.least("until", (F.col("hour") + 1) * 3600.0) - F.greatest(start, F.col("hour") * 3600.0)
    found = cut.withColumn("spent", spent).where("spent > 0").groupBy("unit", "hour").agg(
        (F.sum(F.col("power") * F.col("spent")) / 3600).alias("energy_mwh"), F.least(F.sum("spent"), F.lit(3600.0)).alias("covered_s"),
        F.least(F.coalesce(F.sum(F.when(F.col("power") < outage_below, F.col("spent"))), F.lit(0.0)), F.lit(3600.0)).alias("outage_s"),
    )
    return found.select("unit", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "energy_mwh", "covered_s", "outage_s")


def minute_series(readings: DataFrame, measures: list[str], silence_s: int = 3600, slice_seconds: float = 6 * 3600.0) -> DataFrame:
    """A row per unit and minute with each measure's last known value.

    Silent minutes carry the values on, except those that start more than
    ``silence_s`` after the unit's latest reading.  NaN counts as unknown.
    """
    known = lambda m: F.when(F.col(m).isNotNull() & ~F.isnan(m), F.struct(*PLACE, F.col(m).alias("value")))
    minutes = readings.groupBy("unit", F.floor(F.col("ts_epoch") / 60).alias("minute")).agg(
        F.count_distinct("ts_epoch").alias("readings"), F.max("ts_epoch").alias("latest"), *(F.max(known(m)).alias(f"_{m}") for m in measures)
    )
    sliced = add_time_slice(minutes, "latest", slice_seconds, is_timestamp=False)
    filled = running(sliced, ["unit"], ["minute"], {m: ("max", F.col(f"_{m}")) for m in measures})
    now = filled.select("unit", "minute", "_slice", "readings", F.struct("minute", "latest", *(F.col(f"{m}.value").alias(m) for m in measures)).alias("now"))
    numbered = number_rows(now, ["unit"], ["minute"], lag_cols=["now"], lags=(1,))
    past = F.col("now_lag1")
    silent_until = F.least(F.col("minute") - 1, F.floor((past["latest"] + silence_s) / 60))
    silent = numbered.where(silent_until > past["minute"]).select(
        "unit", F.explode(F.sequence(past["minute"] + 1, silent_until)).alias("minute"), F.lit(0).cast("long").alias("readings"), past.alias("now")
    )
    every = numbered.select("unit", "minute", "readings", "now").unionByName(silent)
    return every.select("unit", F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "readings", *(F.col(f"now.{m}").alias(m) for m in measures))
