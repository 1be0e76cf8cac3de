"""Alert throttling: emit a candidate only if its channel has been quiet long enough.

A candidate is emitted when nothing was emitted on its channel before, or
when its event time is at least the interval after the last *emitted*
candidate's; suppressed candidates do not move that clock.  Whether a
candidate fires therefore depends on the whole emission history of its
channel, which no window function or time bucketing reproduces.

The scan is split into time slices per channel, and the clock each slice
inherits is found without ever scanning a channel in one task:

1. Per slice (many in one pandas call), summarise the slice's end clock as a
   function of the incoming clock.  The first emission is always at a
   "record" candidate (later than every earlier one in the slice), and only
   records that the incoming clock can still reach matter: those whose
   predecessors all lie below ``G + interval``, where ``G`` is the latest
   candidate time of the channel's earlier slices.  Later emissions are
   records too, so one pass from the last record to the first gives the end
   clock for each.
2. Per channel, fold the small one-row-per-slice summaries in slice order
   to get every slice's true incoming clock.
3. Per slice (again many in one call), scan once more with the true incoming clock and keep the
   emitted candidates.

The result is exact for any slicing.  Step 2 touches one row per slice,
steps 1 and 3 hold a bounded share of the slices at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fluxline.operators.ordered import SLICE, add_time_slice
from fluxline.session import checkpoint_root, ship_library


# About how many candidates one call into Python gets.
SHARE_ROWS = 20_000


def _records(ts: np.ndarray) -> np.ndarray:
    """Positions of candidates later than all before them; no other candidate can be emitted in a slice."""
    top = np.maximum.accumulate(ts)
    return np.flatnonzero(np.append(True, top[1:] > top[:-1]))


def _next_emission(times: np.ndarray, clock: np.ndarray, gap: float) -> np.ndarray:
    """For each clock, the first of the rising ``times`` at least ``gap`` after it (their number if none)."""
    found = np.searchsorted(times, clock + gap)
    # The sum may round differently from the difference, which decides.
    found -= (found > 0) & (times[found - 1] - clock >= gap)
    last = len(times) - 1
    return found + ((found <= last) & (times[np.minimum(found, last)] - clock < gap))


def _in_groups(pdf: pd.DataFrame, group: list[str], order: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The rows group by group, in order inside each, and where every group starts and ends."""
    numbered = pdf.assign(_group=pdf.groupby(group, sort=False, dropna=False).ngroup()).sort_values(["_group", *order])
    starts = np.flatnonzero(np.diff(numbered["_group"].to_numpy(), prepend=-1))
    return numbered.drop(columns="_group"), starts, np.append(starts[1:], len(numbered))


def _summariser(group: list[str], order: list[str], ts_col: str, interval_col: str):
    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, starts, ends = _in_groups(pdf, group, order)
        ts, gaps, reaches = (pdf[c].to_numpy(dtype=float) for c in (ts_col, interval_col, "_reach"))
        rec_ts, rec_end = [], []
        for first, last in zip(starts, ends):
            times, gap, reach = ts[first:last], gaps[first], reaches[first]
            times = times[_records(times)]
            end = times.copy()
            following = _next_emission(times, times, gap)
            for i in reversed(np.flatnonzero(following < len(times))):
                end[i] = end[following[i]]
            # The first record, and those that an incoming clock can hold back all earlier ones of.
            kept = 1 if np.isnan(reach) else 1 + np.searchsorted(times[:-1], reach + gap, side="right")
            rec_ts.append(times[:kept].tolist())
            rec_end.append(end[:kept].tolist())
        return pdf[group].iloc[starts].assign(_gap=gaps[starts], _rec_ts=rec_ts, _rec_end=rec_end)

    return summarise


def _folder(keys: list[str]):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(SLICE, kind="mergesort")
        clock, incoming = None, []
        for gap, rec_ts, rec_end in zip(pdf["_gap"], pdf["_rec_ts"], pdf["_rec_end"]):
            incoming.append(np.nan if clock is None else clock)
            for t, end in zip(rec_ts, rec_end):
                if clock is None or t - clock >= gap:
                    clock = float(end)
                    break
        out = pdf[[*keys, SLICE]].copy()
        out["_in"] = incoming
        return out

    return fold


def _scanner(group: list[str], order: list[str], ts_col: str, interval_col: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, starts, ends = _in_groups(pdf, group, order)
        ts, gaps, clocks = (pdf[c].to_numpy(dtype=float) for c in (ts_col, interval_col, "_in"))
        emit = np.zeros(len(pdf), dtype=bool)
        for first, last in zip(starts, ends):
            gap, incoming = gaps[first], clocks[first]
            places = _records(ts[first:last])
            times = ts[first:last][places]
            following = _next_emission(times, times, gap)
            at = 0 if np.isnan(incoming) else _next_emission(times, np.array([incoming]), gap)[0]
            while at < len(times):
                emit[first + places[at]] = True
                at = following[at]
        return pdf[emit]

    return run


def throttle(
    candidates: DataFrame,
    keys: list[str],
    order: list[str],
    ts_col: str,
    interval_col: str,
    slice_time_col: str | None = None,
    slice_seconds: float = 600.0,
) -> DataFrame:
    """Emitted candidates, per channel ``keys``, scanned in ``order``.

    ``interval_col`` holds the channel's interval (constant within a
    channel).  Candidates carry either the slice column (monotone in
    ``order``) or, with ``slice_time_col``, the timestamp it is cut from.
    Returns the emitted rows with the candidate columns.
    """
    if slice_time_col is not None:
        candidates = add_time_slice(candidates, slice_time_col, slice_seconds)
    spark = candidates.sparkSession
    checkpoint_root(spark)
    ship_library()
    group = [*keys, SLICE]
    base = candidates.checkpoint()
    # Slices are dealt over shares of bounded size, as one call into Python for each would cost more than its scan.
    shares = 1 + base.count() // SHARE_ROWS
    share = F.pmod(F.xxhash64(*group), F.lit(shares)).alias("_share")

    # Latest candidate time of the channel before each slice bounds the incoming clock.
    per_slice = base.groupBy(*group).agg(F.max(ts_col).alias("_top"))
    w = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    reach = per_slice.select(*group, F.max("_top").over(w).alias("_reach"))

    key_fields = [f for f in base.schema.fields if f.name in keys]
    summary_schema = StructType(
        key_fields
        + [
            StructField(SLICE, base.schema[SLICE].dataType),
            StructField("_gap", DoubleType()),
            StructField("_rec_ts", ArrayType(DoubleType())),
            StructField("_rec_end", ArrayType(DoubleType())),
        ]
    )
    summaries = (
        base.join(reach, on=group, how="left")
        .groupBy(share)
        .applyInPandas(_summariser(group, order, ts_col, interval_col), summary_schema)
    )
    incoming_schema = StructType(key_fields + [StructField(SLICE, base.schema[SLICE].dataType), StructField("_in", DoubleType())])
    incoming = summaries.groupBy(*keys).applyInPandas(_folder(keys), incoming_schema)

    return (
        base.join(incoming, on=group, how="left")
        .groupBy(share)
        .applyInPandas(_scanner(group, order, ts_col, interval_col), StructType([*base.schema.fields, StructField("_in", DoubleType())]))
        .select(*base.columns)
    )
