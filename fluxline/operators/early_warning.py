"""A learned chance that a unit reaches a hard limit soon.

The label looks ahead in event time; everything the model sees is the reading
itself and what arrived before it.  A forest of shallow trees learns on the
executors, and can be stored to judge later readings without learning again.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxline.config import TrendLimits
from fluxline.operators.ordered import add_time_slice, running
from fluxline.operators.trend import with_trailing_slope
from fluxline.sources.feed import ARRIVAL_ORDER

HORIZON_S = 30.0
FEATURES = ["pressure_margin", "temp_margin", "pressure", "temp", "pressure_moves", "temp_moves", "since_breach", "was_breach", "pressure_soon", "temp_soon"]


def _within(value: Column, low: float, high: float, missing: float) -> Column:
    """A number between ``low`` and ``high``; null and NaN become ``missing``."""
    return F.when(value.isNull() | F.isnan(value), missing).otherwise(F.least(F.greatest(value, F.lit(low)), F.lit(high)))


def warning_features(readings: DataFrame, lim: TrendLimits = TrendLimits(), slice_seconds: float = 600.0) -> DataFrame:
    """Readings at no limit, with ``breach_ahead`` and the features of the model."""
    sloped = with_trailing_slope(readings, lim, extra_lags=(1,))
    seen = running(
        add_time_slice(sloped, "broker_ts", slice_seconds), ["reactor_id"], ARRIVAL_ORDER,
        {"_last": ("max", F.when(F.col("is_breach"), F.struct(*ARRIVAL_ORDER, "ts_epoch")))}, inclusive=False,
    )
    # From the newest event time back, the latest breach seen is the next one; at equal times breaches come last.
    ahead = running(
        add_time_slice(seen.withColumn("_back", -F.col("ts_epoch")), "_back", slice_seconds, is_timestamp=False),
        ["reactor_id"], ["_back", "is_breach"], {"_next": ("max", F.when(F.col("is_breach"), F.col("_back")))},
    )
    p, t = F.col("pressure_mpa"), F.col("temp_hot_c")
    features = {
        "pressure_margin": _within(F.least(p - lim.pressure_low, lim.pressure_high - p), 0.0, 10.0, 10.0),
        "temp_margin": _within(lim.temp_high - t, 0.0, 400.0, 400.0),
        "pressure": _within(p, 0.0, 30.0, 0.0),
        "temp": _within(t, 0.0, 500.0, 0.0),
        "pressure_moves": _within(F.col("pressure_slope"), -10.0, 10.0, 0.0),
        "temp_moves": _within(F.col("temp_slope"), -100.0, 100.0, 0.0),
        "since_breach": _within(F.col("ts_epoch") - F.col("_last.ts_epoch"), -600.0, 3600.0, 3600.0),
        "was_breach": F.coalesce(F.col("is_breach_lag1"), F.lit(False)).cast("double"),
    }
    # How far from the limits the present slopes lead within the horizon.
    later, hotter = (features[x] + HORIZON_S * features[f"{x}_moves"] for x in ("pressure", "temp"))
    features["pressure_soon"] = F.least(later - lim.pressure_low, lim.pressure_high - later)
    features["temp_soon"] = lim.temp_high - hotter
    gap = -F.col("_next") - F.col("ts_epoch")
    return ahead.filter(~F.col("is_breach")).select(
        "reactor_id", "kafka_partition", "kafka_offset", "ts_epoch",
        F.coalesce((gap > 0) & (gap <= HORIZON_S), F.lit(False)).alias("breach_ahead"), *[c.alias(name) for name, c in features.items()],
    )


def middle_value(rows: DataFrame, column: str, parts: int = 1000) -> float | None:
    """The value at place ceil(n / 2) of a numeric column in ascending order; null for no rows.

    Each pass counts the values in ``parts`` equal ranges and goes on inside
    the one that holds the place, so no task sorts or gathers all values.
    """
    value = F.col(column)
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    place = (n + 1) // 2
    inside = rows.select(value)
    while n and low < high:
        width = high / parts - low / parts
        part = F.least(F.floor((value - low) / width), F.lit(parts - 1)) if 0 < width < float("inf") else (value > low).cast("long")
        counts = sorted(inside.groupBy(part.alias("part")).agg(F.count("*"), F.min(value), F.max(value)).collect())
        for _, count, low, high in counts:
            if place <= count:
                break
            place -= count
        inside = inside.where(value.between(low, high))
    return low


def learn_warning(rows: DataFrame, trees: int = 40, depth: int = 7) -> RandomForestClassificationModel | None:
    """Learn from rows of :func:`warning_features`; None if they don't hold both outcomes."""
    if rows.select("breach_ahead").distinct().count() < 2:
        return None
    labelled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("features", F.col("breach_ahead").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=20, seed=7).fit(labelled)


def with_chance(rows: DataFrame, model: RandomForestClassificationModel | None, usual: float) -> DataFrame:
    """Add ``chance``: the model's probability of a breach ahead, or ``usual`` where there is no model."""
    if model is None:
        return rows.withColumn("chance", F.lit(float(usual)))
    judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    return judged.withColumn("chance", vector_to_array("probability")[1])
