"""Per-key sequence operations that stay parallel when one key is huge.

Trend slopes, warm-up counts, zone flags and controller states are defined
over each unit's readings in arrival order.  A plain
``Window.partitionBy(unit)`` sends a unit's whole history to one task, so a
single busy unit would bound the whole job.  Here every ordered computation
is split into time slices: the order column is cut into fixed-length slices
that are monotone in the order, windows run per (key, slice), and what a
slice needs from its predecessors (a row count, the last few rows, a running
maximum) comes from a one-row-per-slice summary table.  That table is
aggregated from the windowed rows (so the big shuffle is reused, not
repeated) and joined back on (key, slice).  Every group a task holds is one
slice of one key, whatever the key's share of the data.

The slice length is the tuning knob: a task holds at most one slice of the
busiest key, and the summary table holds one row per non-empty key-slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def add_time_slice(df: DataFrame, time_col: str, slice_seconds: float, is_timestamp: bool = True) -> DataFrame:
    """Add the slice index of ``time_col`` (a timestamp or epoch seconds)."""
    if is_timestamp:
        width = max(int(slice_seconds * 1_000_000), 1)
        idx = F.floor(F.unix_micros(F.col(time_col)) / F.lit(width))
    else:
        t = F.col(time_col)
        # Times beyond any calendar share the outermost slices; their order inside stays.
        near = F.least(F.greatest(t, F.lit(-1e15)), F.lit(1e15))
        idx = F.floor(F.when(~F.isnan(t), near / F.lit(float(slice_seconds))))
    return df.withColumn(SLICE, idx.cast("long"))


def materialize_columns(df: DataFrame) -> DataFrame:
    """Stop the optimizer from inlining the columns computed so far into later expressions.

    Derived columns (lags, running values) are CASE expressions; without a
    barrier every later reference would repeat them, and the generated code
    of a long chain outgrows the JVM method limit.  A one-element generator
    keeps them as computed attributes at the cost of nothing but a pass.
    """
    return df.select("*", F.inline(F.array(F.struct(F.lit(0).alias("_keep"))))).drop("_keep")


def _local_window(keys: list[str], order: list[Column | str]) -> Window:
    return Window.partitionBy(*keys, SLICE).orderBy(*order)


def _slice_window(keys: list[str]) -> Window:
    if keys:
        return Window.partitionBy(*keys).orderBy(SLICE)
    # A keyless sequence (one global order) keeps one summary row per slice;
    # that table is small, so ordering it in one task is cheap.
    return Window.orderBy(SLICE)


def number_rows(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    lag_cols: list[str] | None = None,
    lags: tuple[int, ...] = (),
    row_col: str = "row_no",
) -> DataFrame:
    """Add the 1-based position ``row_col`` of each row within its key, in order.

    With ``lag_cols`` and ``lags`` it also adds ``{c}_lag{k}`` for each k in
    ``lags``: the value of ``c`` k rows earlier within the key (null when
    there is no such row).  ``df`` must carry the slice column.

    Within a slice the lag comes from a window ``lag``; the first rows of a
    slice take it from the carried tail: the last ``max(lags)`` rows of the
    key before the slice, gathered from at most that many earlier slices.
    """
    lag_cols = list(lag_cols or [])
    lags = tuple(sorted(set(lags))) if lag_cols else ()
    max_lag = max(lags) if lags else 0
    w = _local_window(keys, order)
    whole = Window.partitionBy(*keys, SLICE)
    local = df.withColumn("_n", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(whole))
    for k in lags:
        for c in lag_cols:
            local = local.withColumn(f"_l{k}_{c}", F.lag(c, k).over(w))
    aggs = [F.max("_cnt").alias("_scnt")]
    if lags:
        tail_item = F.struct(F.col(SLICE).alias("_s"), F.col("_n").alias("_i"), *[F.col(c) for c in lag_cols])
        aggs.append(
            F.collect_list(F.when(F.col("_cnt") - F.col("_n") < max_lag, tail_item)).alias("_stail")
        )
    summary = local.groupBy(*keys, SLICE).agg(*aggs)
    ws = _slice_window(keys)
    carry_cols = [
        *keys,
        SLICE,
        F.coalesce(F.sum("_scnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    ]
    if lags:
        prev = F.array_sort(F.flatten(F.collect_list("_stail").over(ws.rowsBetween(-max_lag, -1))))
        carry_cols.append(
            F.slice(prev, F.greatest(F.size(prev) - F.lit(max_lag) + 1, F.lit(1)), max_lag).alias("_prev")
        )
    carry = summary.select(*carry_cols)
    joined = local.join(carry, on=[*keys, SLICE], how="left")
    out = joined.withColumn(row_col, (F.col("_before") + F.col("_n")).cast("long"))
    drop = ["_n", "_cnt", "_before"]
    if lags:
        size = F.coalesce(F.size("_prev"), F.lit(0))
        for k in lags:
            # Position in the carried tail of the row k rows back, when it lies before the slice.
            out = out.withColumn(f"_i{k}", (size - (F.lit(k) - F.col("_n"))).cast("int"))
            drop.append(f"_i{k}")
        out = materialize_columns(out)
        for k in lags:
            idx = F.col(f"_i{k}")
            for c in lag_cols:
                carried = F.when((F.col("_n") <= k) & (idx >= 1), F.element_at("_prev", idx)[c])
                out = out.withColumn(f"{c}_lag{k}", F.coalesce(F.col(f"_l{k}_{c}"), carried))
                drop.append(f"_l{k}_{c}")
        drop.append("_prev")
    return materialize_columns(out.drop(*drop))


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    aggs: dict[str, tuple[str, Column]],
    inclusive: bool = True,
    before: tuple[str, ...] = (),
) -> DataFrame:
    """Add running aggregates per key in order.

    ``aggs`` maps an output name to ``("max" | "min" | "sum", expression)``.
    Running maxima of structs give "latest value so far" scans, e.g.
    ``("max", when(flag, struct(pos, value)))``.  With ``inclusive=False``
    the current row is left out, as it always is from the outputs in ``before``.
    ``df`` must carry the slice column.
    """
    fn = {"max": F.max, "min": F.min, "sum": F.sum}
    w = _local_window(keys, order)
    frame = lambda name: w.rowsBetween(Window.unboundedPreceding, 0 if inclusive and name not in before else -1)
    local = df
    for name, (kind, expr) in aggs.items():
        local = local.withColumn(f"_src_{name}", expr)
        local = local.withColumn(f"_loc_{name}", fn[kind](f"_src_{name}").over(frame(name)))
    summary = local.groupBy(*keys, SLICE).agg(
        *[fn[kind](f"_src_{name}").alias(f"_sum_{name}") for name, (kind, _) in aggs.items()]
    )
    ws = _slice_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        SLICE,
        *[fn[kind](f"_sum_{name}").over(ws).alias(f"_car_{name}") for name, (kind, _) in aggs.items()],
    )
    out = local.join(carry, on=[*keys, SLICE], how="left")
    drop = []
    for name, (kind, _) in aggs.items():
        loc, car = F.col(f"_loc_{name}"), F.col(f"_car_{name}")
        if kind == "sum":
            value = F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
        elif kind == "max":
            value = F.greatest(loc, car)
        else:
            value = F.least(loc, car)
        out = out.withColumn(name, value)
        drop += [f"_src_{name}", f"_loc_{name}", f"_car_{name}"]
    return materialize_columns(out.drop(*drop))
