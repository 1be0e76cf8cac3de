"""Statistics over a score history: totals, levels, rule counts, top rules, latest entries.

Every report is a global or small keyed aggregation with map-side partial
aggregation.  The top-k and latest-n cuts use Spark's distributed top-k, so
no step gathers the history in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxline.config import RISK_LEVELS
from fluxline.operators.scoring import RuleSet
from fluxline.operators.summaries import level_rows, top_k


def score_summary(history: DataFrame) -> DataFrame:
    """One row: total, mean score rounded half to even at 2 places, maximum and minimum."""
    return history.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.bround(F.avg("score"), 2).alias("average_score"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )


def risk_distribution(history: DataFrame) -> DataFrame:
    """Entries per risk level, all four levels listed."""
    return level_rows(history, {"events": lambda lvl: F.count_if(F.col("risk_level") == lvl)})


def rule_counts(history: DataFrame, rules: RuleSet, order: list[str]) -> DataFrame:
    """Per fired rule: how many entries fired it and the first entry (in ``order``) that did.

    Output: rule_id, rule_order, fired, first_key (struct of ``order``).
    """
    key = F.struct(*[F.col(c) for c in order])
    aggs = []
    for i, r in enumerate(rules.rules):
        hit = F.array_contains("triggered_rules", r.rule_id)
        aggs.append(F.count_if(hit).alias(f"_n{i}"))
        aggs.append(F.min(F.when(hit, key)).alias(f"_f{i}"))
    one = history.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(r.rule_id).alias("rule_id"),
            F.lit(r.order).alias("rule_order"),
            F.col(f"_n{i}").alias("fired"),
            F.col(f"_f{i}").alias("first_key"),
        )
        for i, r in enumerate(rules.rules)
    ])
    return one.select(F.inline(rows)).filter(F.col("fired") > 0)


def top_rules(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most-fired rules; ties go to the rule that fired first, then to rule order."""
    flat = counts.select("rule_id", "rule_order", "fired", "first_key")
    return top_k(
        flat,
        k,
        [("fired", False), ("first_key", True), ("rule_order", True)],
        ["rule_id", "fired"],
    )


def latest(history: DataFrame, n: int, order: list[str], columns: list[str], position_col: str = "position") -> DataFrame:
    """The last n entries in ``order``, numbered from 1 (the oldest of them)."""
    spec = [F.col(c).desc() for c in order]
    best = history.orderBy(*spec).limit(n)
    packed = best.select(
        F.struct(F.struct(*[F.col(c) for c in order]).alias("_key"), F.struct(*columns).alias("_row")).alias("_e")
    )
    one = packed.agg(F.array_sort(F.collect_list("_e")).alias("_all"))
    return one.select(F.posexplode("_all").alias("_pos", "_e")).select(
        (F.col("_pos") + 1).cast("int").alias(position_col), *[F.col(f"_e._row.{c}").alias(c) for c in columns]
    )


def stitch(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row frames with disjoint columns into a single row, without a join."""
    columns = [c for f in frames for c in f.columns]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def summary_parts(history: DataFrame, rules: RuleSet, order: list[str], columns: list[str], n: int) -> DataFrame:
    """One row of statistics that :func:`merge_summaries` can add to others.

    It holds totals, extremes, the count of every level, each rule's count and
    first entry in ``order``, and the last ``n`` entries with ``columns``.
    """
    fired = []
    for r in rules.rules:
        hit = F.array_contains("triggered_rules", r.rule_id)
        fired += [F.count_if(hit).alias(f"fired_{r.rule_id}"), F.min(F.when(hit, F.struct(*order))).alias(f"first_{r.rule_id}")]
    totals = history.agg(
        F.count(F.lit(1)).alias("total_events"), F.sum(F.col("score").cast("long")).alias("sum_score"),
        F.max("score").alias("max_score"), F.min("score").alias("min_score"),
        *[F.count_if(F.col("risk_level") == level).alias(f"level_{level}") for level in RISK_LEVELS], *fired,
    )
    last = history.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return stitch([totals, last.agg(F.array_sort(F.collect_list(F.struct(*order, *columns))).alias("recent"))])


def merge_summaries(parts: DataFrame, n: int) -> DataFrame:
    """Add up rows of :func:`summary_parts` over disjoint entries; the order of the rows doesn't matter."""
    def merged(c: str) -> Column:
        if c == "recent":
            every = F.array_sort(F.flatten(F.collect_list(c)))
            return F.slice(every, F.greatest(F.size(every) - n + 1, F.lit(1)), n)
        return F.max(c) if c == "max_score" else F.min(c) if c == "min_score" or c.startswith("first_") else F.sum(c)

    return parts.agg(*[merged(c).alias(c) for c in parts.columns])


def statistics_report(summary: DataFrame, rules: RuleSet, columns: list[str], k: int) -> DataFrame:
    """The report of a summary row: mean, extremes, levels, the ``k`` most-fired rules and the latest entries.

    The mean is rounded half to even at 2 places.  Equally frequent rules stand in the order
    in which they first fired, then in rule order.
    """
    ranked = F.array_sort(F.filter(F.array(*[
        F.struct(
            (-F.col(f"fired_{r.rule_id}")).alias("less"), F.col(f"first_{r.rule_id}").alias("first"),
            F.lit(r.order).alias("place"), F.lit(r.rule_id).alias("rule_id"),
        ) for r in rules.rules
    ]), lambda e: e["less"] < 0))
    levels = F.create_map(*[x for level in RISK_LEVELS for x in (F.lit(level), F.col(f"level_{level}"))])
    return summary.select(
        "total_events",
        F.when(F.col("total_events") > 0, F.bround(F.col("sum_score") / F.col("total_events"), 2)).alias("average_score"),
        "max_score", "min_score", levels.alias("risk_distribution"),
        F.transform(F.slice(ranked, 1, k), lambda e: F.struct(e["rule_id"].alias("rule_id"), (-e["less"]).alias("count"))).alias("top_rules"),
        F.transform("recent", lambda e: F.struct(*[e[c].alias(c) for c in columns])).alias("recent_events"),
    )
