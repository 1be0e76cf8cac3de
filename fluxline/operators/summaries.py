"""Small summary shapes: one row per risk level, ranked top-k lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxline.config import RISK_LEVELS


def level_rows(
    df: DataFrame,
    measures: dict[str, Callable[[str], Column]],
    levels=RISK_LEVELS,
    zero_fill: bool = True,
) -> DataFrame:
    """One row per level, listing levels with no rows too.

    ``measures`` maps an output column to a function of the level giving an
    aggregate.  All levels are computed in one global aggregation (partial
    per partition, one final row) and then unpivoted, so an empty input
    still yields every level.
    """
    aggs = []
    for i, lvl in enumerate(levels):
        for name, fn in measures.items():
            aggs.append(fn(lvl).alias(f"_{i}_{name}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(lvl).alias("risk_level"),
                 *[(F.coalesce(F.col(f"_{i}_{name}"), F.lit(0)) if zero_fill else F.col(f"_{i}_{name}"))
                   .cast("long").alias(name) for name in measures])
        for i, lvl in enumerate(levels)
    ])
    return one.select(F.inline(rows))


def top_k(df: DataFrame, k: int, order: list[tuple[str, bool]], columns: list[str], rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` (pairs of column and ascending flag) with a 1-based rank.

    The cut uses Spark's distributed top-k: each partition keeps its best k
    and one merge follows.  The at most k survivors are then packed into a
    single sorted array and numbered, so no unbounded set is ever gathered.
    Descending keys must be numeric.
    """
    spec = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    best = df.orderBy(*spec).limit(k)
    sort_key = F.struct(*[(F.col(c) if asc else -F.col(c)).alias(f"_k{i}") for i, (c, asc) in enumerate(order)])
    packed = best.select(F.struct(sort_key.alias("_key"), F.struct(*columns).alias("_row")).alias("_e"))
    one = packed.agg(F.array_sort(F.collect_list("_e")).alias("_all"))
    return one.select(F.posexplode("_all").alias("_pos", "_e")).select(
        (F.col("_pos") + 1).cast("int").alias(rank_col), *[F.col(f"_e._row.{c}").alias(c) for c in columns]
    )
