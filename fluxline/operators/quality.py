"""Feed health: replays, malformed messages, arrival delays and reporting gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxline.config import GAP_THRESHOLD_S, LATENESS_ALLOWANCE_S
from fluxline.functions.time import epoch_seconds
from fluxline.operators.ordered import add_time_slice, number_rows, running
from fluxline.sources.feed import ARRIVAL_ORDER, MEASURES, MESSAGE_ID, parse_feed


def _any(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out


def feed_quality(feed: DataFrame, allowance_s: float = LATENESS_ALLOWANCE_S) -> DataFrame:
    """Per message key: rows, messages, replays and counts of each defect among messages.

    Two aggregations, both with map-side partial aggregation: first per
    message (collapsing copies), then per key.  A hot key is pre-aggregated
    in every partition before its single final merge.
    """
    parsed = parse_feed(
        feed,
        measures=MEASURES,
        metadata=["timestamp", "reactor_id"],
        keep=[*MESSAGE_ID, "broker_ts", "msg_key"],
    )
    key = F.col("msg_key").cast("string")
    obj = F.col("is_object")
    rid = F.col("reactor_id")
    flags = parsed.select(
        *MESSAGE_ID,
        key.alias("msg_key"),
        (~obj).alias("malformed"),
        (obj & F.col("ts_epoch").isNull()).alias("missing_time"),
        (obj & (rid.isNull() | ~rid.eqNullSafe(key))).alias("id_mismatch"),
        (obj & _any([F.col(m).isNull() for m in MEASURES])).alias("null_measure"),
        (obj & _any([F.isnan(F.col(m)) for m in MEASURES])).alias("nan_measure"),
        (obj & F.coalesce(~F.isnan("ts_epoch") & (epoch_seconds(F.col("broker_ts")) - F.col("ts_epoch") > allowance_s), F.lit(False)))
        .alias("slow_arrival"),
    )
    flag_names = ["malformed", "missing_time", "id_mismatch", "null_measure", "nan_measure", "slow_arrival"]
    per_message = flags.groupBy(*MESSAGE_ID, "msg_key").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(f).alias(f) for f in flag_names]
    )
    per_key = per_message.groupBy("msg_key").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(f).alias(f) for f in flag_names],
    )
    return per_key.select(
        "msg_key", "rows", "messages", (F.col("rows") - F.col("messages")).alias("replays"), *flag_names
    )


def late_arrivals(readings: DataFrame, allowance_s: float = LATENESS_ALLOWANCE_S, slice_seconds: float = 10.0) -> DataFrame:
    """Readings arriving more than the allowance behind the newest event time already seen.

    ``newest_seen`` is the largest event time among readings strictly earlier
    in arrival order over the whole feed.  It is a global running maximum,
    computed per arrival-time slice with the maxima of earlier slices carried
    in, so no task sees more than one slice.
    """
    staged = add_time_slice(readings, "broker_ts", slice_seconds)
    scanned = running(staged, [], ARRIVAL_ORDER, {"newest_seen": ("max", F.col("ts_epoch"))}, inclusive=False)
    lagged = scanned.withColumn("lag_s", F.col("newest_seen") - F.col("ts_epoch"))
    return lagged.filter(F.col("lag_s") > allowance_s)


def reading_gaps(readings: DataFrame, threshold_s: float = GAP_THRESHOLD_S, slice_seconds: float = 600.0) -> DataFrame:
    """Consecutive readings of a unit (in event-time order) more than ``threshold_s`` apart."""
    staged = add_time_slice(readings, "ts_epoch", slice_seconds, is_timestamp=False)
    numbered = number_rows(
        staged, ["reactor_id"], ["ts_epoch", "kafka_partition", "kafka_offset"], lag_cols=["ts_epoch"], lags=(1,)
    )
    gaps = numbered.withColumn("gap_s", F.col("ts_epoch") - F.col("ts_epoch_lag1")).filter(F.col("gap_s") > threshold_s)
    return gaps.select(
        "reactor_id", F.col("ts_epoch_lag1").alias("gap_start"), F.col("ts_epoch").alias("gap_end"), "gap_s"
    )
