"""Event-time window aggregates of readings per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxline.config import WindowSpec
from fluxline.functions.numeric import number_or_null, round_half_away, rounded_mean

# The measures the window report summarises.
WINDOW_MEASURES = ["neutron_flux_pct", "pressure_mpa", "temp_hot_c", "radiation_usvh", "power_mwe"]

WINDOW_COLUMNS = [
    "window_start",
    "window_end",
    "reactor_id",
    "avg_flux",
    "avg_pressure",
    "max_pressure",
    "min_pressure",
    "avg_temp_hot",
    "max_temp_hot",
    "avg_radiation",
    "max_radiation",
    "avg_power_mwe",
    "events_count",
]

# Mean outputs and the measure each averages.
_MEANS = {
    "avg_flux": "neutron_flux_pct",
    "avg_pressure": "pressure_mpa",
    "avg_temp_hot": "temp_hot_c",
    "avg_radiation": "radiation_usvh",
    "avg_power_mwe": "power_mwe",
}
_EXTREMES = {
    "max_pressure": (F.max, "pressure_mpa"),
    "min_pressure": (F.min, "pressure_mpa"),
    "max_temp_hot": (F.max, "temp_hot_c"),
    "max_radiation": (F.max, "radiation_usvh"),
}


def window_partials() -> list:
    """Mergeable aggregates of each window; nulls and NaN are left out."""
    parts = []
    for out, m in _MEANS.items():
        value = number_or_null(F.col(m))
        parts += [F.sum(value).alias(f"_sum_{out}"), F.count(value).alias(f"_count_{out}")]
    for out, (fn, m) in _EXTREMES.items():
        parts.append(fn(number_or_null(F.col(m))).alias(f"_ext_{out}"))
    parts.append(F.count("reactor_id").alias("events_count"))
    return parts


def merge_window_partials(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Add up partial aggregates of disjoint readings, one row for each value of ``keys``."""
    def merged(c: str):
        extreme = _EXTREMES.get(c.removeprefix("_ext_"))
        return (extreme[0] if extreme else F.sum)(c).alias(c)

    return parts.groupBy(*keys).agg(*[merged(c) for c in parts.columns if c not in keys])


def finish_window_columns(spec: WindowSpec = WindowSpec()) -> list:
    """Final rounded columns computed from :func:`window_partials`."""
    cols = []
    for out in WINDOW_COLUMNS[3:-1]:
        places = spec.places[out]
        if out in _MEANS:
            mean = F.when(F.col(f"_count_{out}") > 0, F.col(f"_sum_{out}") / F.col(f"_count_{out}"))
            cols.append(rounded_mean(mean, places).alias(out))
        else:
            cols.append(round_half_away(F.col(f"_ext_{out}"), places).alias(out))
    return cols


def window_stats(readings: DataFrame, spec: WindowSpec = WindowSpec(), dedup_keys: list[str] | None = None) -> DataFrame:
    """Ten aggregates per tumbling event-time window and unit.

    Windows are half-open and aligned to the epoch; a null unit is its own
    group with ``events_count`` 0.  Means, maxima and minima skip null and
    NaN.  Means are rounded half away from zero.

    With ``dedup_keys`` the input may still hold repeated deliveries: they
    are dropped inside the same shuffle that groups the windows, since the
    copies of one message share its window and unit.
    """
    df = readings.filter(F.col("event_time").isNotNull()).withColumn(
        "_w", F.window("event_time", spec.duration)
    )
    if dedup_keys:
        df = df.repartition("_w", "reactor_id").dropDuplicates(["_w", "reactor_id", *dedup_keys])
    grouped = df.groupBy("_w", "reactor_id").agg(*window_partials())
    return grouped.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "reactor_id",
        *finish_window_columns(spec),
        "events_count",
    )
