"""Serialising flat readings back into keyed, nested JSON telemetry messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxline.config import PUBLISH_PLACES
from fluxline.sources.feed import READING_GROUPS

SENSOR_GROUP = "full_snapshot"


def _publishable(name: str):
    c = F.col(name)
    if name == "boron_ppm":
        return c
    value = F.when(~F.isnan(c), c)
    places = PUBLISH_PLACES.get(name)
    return F.bround(value, places) if places is not None else value


def encode_readings(readings: DataFrame, sensor_group: str = SENSOR_GROUP) -> DataFrame:
    """Key each reading by unit and serialise it as the producer does.

    Measures are rounded half to even to their published places; null and
    NaN fields are omitted from the JSON text.
    """
    groups = []
    meta = F.struct(
        F.when(~F.isnan("ts_epoch"), F.col("ts_epoch")).alias("timestamp"),
        F.lit(sensor_group).alias("sensor_group"),
        F.col("reactor_id").alias("reactor_id"),
        F.col("status").alias("status"),
    )
    groups.append(meta.alias("metadata"))
    for group, fields in READING_GROUPS.items():
        if group == "metadata":
            continue
        groups.append(F.struct(*[_publishable(n).alias(n) for n, _ in fields]).alias(group))
    return readings.select(
        "kafka_partition",
        "kafka_offset",
        F.col("reactor_id").alias("msg_key"),
        F.to_json(F.struct(*groups)).alias("msg_value"),
    )
