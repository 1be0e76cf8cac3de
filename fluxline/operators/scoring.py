"""Weighted band rules compiled to Spark column expressions.

A rule fires when its measure lies inside its band.  Rules live in a small
catalogue table (one row per rule); the catalogue is read once and turned
into a single projection, so scoring runs inside whole-stage code
generation with no Python at run time and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.config import ALERT_LEVELS, RISK_LEVEL_CEILINGS, RISK_LEVELS


@dataclass(frozen=True)
class Rule:
    """One weighted band rule."""

    order: int
    rule_id: str
    measure: str
    points: int
    lower: float | None = None
    lower_inclusive: bool | None = None
    upper: float | None = None
    upper_inclusive: bool | None = None
    default_value: float | None = None
    description: str = ""

    def fires(self, value: Column) -> Column:
        """Boolean column: the value is a number (not null, not NaN) inside the band."""
        cond = value.isNotNull() & ~F.isnan(value)
        if self.lower is not None:
            lo = F.lit(float(self.lower))
            cond = cond & ((value >= lo) if self.lower_inclusive else (value > lo))
        if self.upper is not None:
            hi = F.lit(float(self.upper))
            cond = cond & ((value <= hi) if self.upper_inclusive else (value < hi))
        return F.coalesce(cond, F.lit(False))


@dataclass(frozen=True)
class RuleSet:
    """An ordered rule catalogue."""

    rules: tuple[Rule, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "RuleSet":
        """Read a catalogue table with the rule columns into a rule set.

        The catalogue is a reference table of fixed size.
        """
        rules = [
            Rule(
                order=int(r["rule_order"]),
                rule_id=r["rule_id"],
                measure=r["measure"],
                points=int(r["points"]),
                lower=r["lower_bound"],
                lower_inclusive=r["lower_inclusive"],
                upper=r["upper_bound"],
                upper_inclusive=r["upper_inclusive"],
                default_value=r["default_value"],
                description=r["description"] or "",
            )
            for r in table.collect()
        ]
        return cls(tuple(sorted(rules, key=lambda x: x.order)))

    @property
    def measures(self) -> list[str]:
        seen: list[str] = []
        for r in self.rules:
            if r.measure not in seen:
                seen.append(r.measure)
        return seen

    def default_of(self, measure: str) -> float | None:
        """The nominal value of a measure, as its first rule states it."""
        return next(r.default_value for r in self.rules if r.measure == measure)

    def flags(self, measure_col=F.col) -> list[Column]:
        """One boolean column per rule, in rule order."""
        return [r.fires(measure_col(r.measure)) for r in self.rules]


def load_rules(spark: SparkSession, data_dir: str, table: str = "risk_rules") -> RuleSet:
    """The rule catalogue stored as Parquet under ``data_dir``."""
    return RuleSet.from_table(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def risk_level(score: Column, ceilings=RISK_LEVEL_CEILINGS, levels=RISK_LEVELS) -> Column:
    """Map a score to its level: up to 20 LOW, up to 40 MEDIUM, up to 70 HIGH, else CRITICAL."""
    expr = None
    for ceiling, level in zip(ceilings, levels):
        expr = (F.when(score <= ceiling, level) if expr is None else expr.when(score <= ceiling, level))
    return expr.otherwise(levels[len(ceilings)])


def score_columns(rules: RuleSet, measure_col=F.col, with_details: bool = False) -> dict[str, Column]:
    """Score, level, fired rule ids (and descriptions) as named columns."""
    flags = rules.flags(measure_col)
    points = [F.when(f, F.lit(r.points)).otherwise(F.lit(0)) for f, r in zip(flags, rules.rules)]
    score = reduce(lambda a, b: a + b, points, F.lit(0)).cast("int")
    out = {
        "score": score,
        "risk_level": risk_level(score),
        "triggered_rules": F.array_compact(
            F.array(*[F.when(f, F.lit(r.rule_id)) for f, r in zip(flags, rules.rules)])
        ),
    }
    if with_details:
        out["details"] = F.array_compact(
            F.array(*[F.when(f, F.lit(r.description)) for f, r in zip(flags, rules.rules)])
        )
    return out


def score_events(df: DataFrame, rules: RuleSet, with_details: bool = False) -> DataFrame:
    """Append score, risk_level, triggered_rules (and details) and is_alert.

    The measure columns named by the rules must be present.  A null or NaN
    measure fires nothing.  This is one stateless projection; it works the
    same on a table and on a stream.
    """
    cols = score_columns(rules, with_details=with_details)
    scored = df.withColumns(cols)
    return scored.withColumn("is_alert", F.col("risk_level").isin(*ALERT_LEVELS))


def fill_defaults(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Replace missing measures (null or NaN) by their nominal defaults.

    Adds ``defaulted``: the measures that took their default, in rule order.
    """
    missing = {m: F.col(m).isNull() | F.isnan(m) for m in rules.measures}
    values = {m: F.when(missing[m], F.lit(rules.default_of(m))).otherwise(F.col(m)) for m in rules.measures}
    return df.withColumns({
        **values,
        "defaulted": F.array_compact(F.array(*[F.when(missing[m], F.lit(m)) for m in rules.measures]).cast("array<string>")),
    })


def rule_impact(scored: DataFrame, rules: RuleSet) -> DataFrame:
    """Per rule: readings where it fired, and how many of them owe their level or alert to it alone.

    All counts come from one pass with partial aggregation; the single row of
    results is then turned into one row per rule.
    """
    def rank(score: Column) -> Column:
        return sum((F.when(score > c, 1).otherwise(0) for c in RISK_LEVEL_CEILINGS), F.lit(0))

    counts = []
    for r in rules.rules:
        fired = F.array_contains("triggered_rules", r.rule_id)
        without = F.col("score") - r.points
        counts.append(F.struct(
            F.lit(r.rule_id).alias("rule_id"),
            F.count_if(fired).alias("fired"),
            F.count_if(fired & (rank(without) < rank(F.col("score")))).alias("level_drops"),
            F.count_if(fired & F.col("is_alert") & ~risk_level(without).isin(*ALERT_LEVELS)).alias("alert_drops"),
            F.count_if(fired & (F.size("triggered_rules") == 1)).alias("fired_alone"),
        ))
    return scored.agg(F.array(*counts).alias("_rules")).select(F.inline("_rules"))


def rule_fired_counts(rules: RuleSet) -> list[Column]:
    """Aggregates counting, per rule, the rows whose ``triggered_rules`` holds it."""
    return [
        F.count_if(F.array_contains("triggered_rules", r.rule_id)).alias(r.rule_id) for r in rules.rules
    ]
