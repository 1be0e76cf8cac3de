"""Risk scoring of the landed telemetry feed and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.config import RISK_LEVELS
from fluxline.plans.sql_parts import FEED_READINGS, LEVELS, scored as scored_sql
from fluxline.operators.scoring import RuleSet, load_rules, rule_impact as impact_of_rules, score_events
from fluxline.operators.summaries import level_rows, top_k
from fluxline.operators.ordered import add_time_slice, number_rows
from fluxline.session import checkpoint_root, fresh_folder
from fluxline.sources.feed import ARRIVAL_ORDER, MESSAGE_ID, distinct_messages, feed_readings, parse_feed, read_feed
from fluxline.streaming.filing import DAY, FiledHistory

# Raw measures kept on every scored reading of the history.
HISTORY_MEASURES = ["pressure_mpa", "temp_hot_c", "radiation_usvh", "flow_pct"]


def scored_feed(
    feed: DataFrame,
    rules: RuleSet,
    extra: list[str] | None = None,
    metadata: list[str] | None = None,
    history: bool = True,
) -> DataFrame:
    """Score every distinct readable message of a landed feed.

    Readings whose value is not a JSON object are left out; repeated
    deliveries count once.  Only the narrow decoded measures cross the
    replay shuffle; the rules are applied after it.  ``reactor_id`` is the
    unit as sent, 'UNKNOWN' when null.
    """
    extra = list(extra or [])
    kept_measures = HISTORY_MEASURES if history else []
    measures = sorted(set(rules.measures) | set(kept_measures))
    meta = metadata if metadata is not None else ["reactor_id", "timestamp"]
    parsed = parse_feed(feed, measures=measures, metadata=meta).filter("is_object")
    unit = (
        [F.coalesce(F.col("reactor_id"), F.lit("UNKNOWN")).alias("reactor_id")]
        if "reactor_id" in parsed.columns
        else []
    )
    cols = [*MESSAGE_ID, "broker_ts", *unit, *measures, *[c for c in extra if c not in measures]]
    readings = distinct_messages(parsed.select(*cols))
    scored = score_events(readings, rules)
    return scored.drop(*[m for m in measures if m not in kept_measures and m not in extra])


def feed_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and score sum per risk level over the whole feed; all four levels listed."""
    scored = scored_feed(read_feed(spark, data_dir), load_rules(spark, data_dir), metadata=[], history=False)
    return level_rows(
        scored,
        {"readings": lambda lvl: F.count_if(F.col("risk_level") == lvl),
         "score_sum": lambda lvl: F.sum(F.when(F.col("risk_level") == lvl, F.col("score").cast("long")))},
        zero_fill=True,
    )


# Per rule: readings that owe their level, or their alert, to that rule alone (DuckDB).
RULE_IMPACT_SQL = f"""
WITH {FEED_READINGS},
{scored_sql("readings", ["kafka_partition", "kafka_offset"])},
hits AS (
  SELECT f.rule_id, s.score, s.score - f.points AS rest,
         count(*) OVER (PARTITION BY f.kafka_partition, f.kafka_offset) AS together
  FROM fired f JOIN scored s USING (kafka_partition, kafka_offset)
)
SELECT r.rule_id, count(h.score) AS fired,
       count(*) FILTER (WHERE (rest <= 20 AND score > 20) OR (rest <= 40 AND score > 40) OR (rest <= 70 AND score > 70)) AS level_drops,
       count(*) FILTER (WHERE score > 40 AND rest <= 40) AS alert_drops,
       count(*) FILTER (WHERE together = 1) AS fired_alone
FROM risk_rules r LEFT JOIN hits h USING (rule_id) GROUP BY r.rule_id
"""


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score history rows for every distinct readable message of the feed."""
    scored = scored_feed(read_feed(spark, data_dir), load_rules(spark, data_dir))
    return scored.select(
        "kafka_partition",
        "kafka_offset",
        "reactor_id",
        "score",
        "risk_level",
        "triggered_rules",
        *HISTORY_MEASURES,
        "is_alert",
        F.current_timestamp().alias("received_at"),
    )


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH and CRITICAL readings only, each with its fired rules and a readable message."""
    scored = scored_feed(read_feed(spark, data_dir), load_rules(spark, data_dir))
    alerts = scored.filter("is_alert")
    message = F.format_string(
        "%s alert for %s: score %d, rules %s",
        F.col("risk_level"),
        F.col("reactor_id"),
        F.col("score"),
        F.array_join("triggered_rules", ", "),
    )
    return alerts.select(
        "kafka_partition", "kafka_offset", "reactor_id", "score", "risk_level", "triggered_rules",
        message.alias("message"),
    )


def risk_by_unit_frame(scored: DataFrame) -> DataFrame:
    """Level counts, alerts, mean and peak score per unit (partial aggregation, skew-safe)."""
    counts = {lvl.lower(): F.count_if(F.col("risk_level") == lvl) for lvl in RISK_LEVELS}
    agg = scored.groupBy("reactor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *[c.alias(n) for n, c in counts.items()],
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )
    return agg.select(
        "reactor_id", "readings", "low", "medium", "high", "critical",
        (F.col("high") + F.col("critical")).alias("alerts"), "mean_score", "max_score",
    )


def risk_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: readings, counts per level, alerts, mean and maximum score."""
    scored = scored_feed(read_feed(spark, data_dir), load_rules(spark, data_dir))
    return risk_by_unit_frame(scored)


def unit_risk_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k units with the most CRITICAL readings (ties by unit id)."""
    per_unit = risk_by_unit(spark, data_dir).filter(F.col("critical") > 0)
    return top_k(per_unit, k, [("critical", False), ("reactor_id", True)],
                 ["reactor_id", "critical", "readings"])


def rule_counts_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and rule, the readings that fired the rule; pairs with no firing absent."""
    rules = load_rules(spark, data_dir)
    scored = scored_feed(read_feed(spark, data_dir), rules)
    per_unit = scored.groupBy("reactor_id").agg(
        *[F.count_if(F.array_contains("triggered_rules", r.rule_id)).alias(f"_r{i}")
          for i, r in enumerate(rules.rules)]
    )
    pairs = F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"_r{i}").alias("fired"))
                      for i, r in enumerate(rules.rules)])
    return (per_unit.select("reactor_id", F.inline(pairs))
            .filter(F.col("fired") > 0)
            .select("reactor_id", "rule_id", "fired"))


def hourly_unit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and event-time hour: readings, alerts and peak score."""
    scored = scored_feed(read_feed(spark, data_dir), load_rules(spark, data_dir), extra=["event_time"])
    hourly = scored.filter(F.col("event_time").isNotNull()).withColumn(
        "hour_start", F.date_trunc("hour", "event_time")
    )
    return hourly.groupBy("reactor_id", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("is_alert").alias("alerts"),
        F.max("score").alias("max_score"),
    )


def risk_level_changes(spark: SparkSession, data_dir: str, slice_seconds: float = 60.0) -> DataFrame:
    """Per unit in arrival order, readings whose level differs from the previous reading's.

    A unit's first reading counts as a change from LOW when it is not LOW.
    """
    scored = scored_feed(read_feed(spark, data_dir), load_rules(spark, data_dir), history=False)
    staged = add_time_slice(scored, "broker_ts", slice_seconds)
    numbered = number_rows(staged, ["reactor_id"], ARRIVAL_ORDER, lag_cols=["risk_level"], lags=(1,))
    prev = F.coalesce(F.col("risk_level_lag1"), F.lit("LOW"))
    changed = numbered.filter(F.col("risk_level") != prev)
    return changed.select(
        "reactor_id", "kafka_partition", "kafka_offset", "broker_ts", prev.alias("previous_level"),
        "risk_level", "score",
    )


# Readings and score sum per risk level over the whole feed (DuckDB).
FEED_RISK_DISTRIBUTION_SQL = f"""
WITH {FEED_READINGS},
{scored_sql("readings", ["kafka_partition", "kafka_offset"])}
SELECT lv.risk_level, CAST(count(s.score) AS BIGINT) AS readings,
       CAST(coalesce(sum(s.score), 0) AS BIGINT) AS score_sum
FROM {LEVELS} LEFT JOIN scored s ON s.risk_level = lv.risk_level
GROUP BY lv.risk_level, lv.pos ORDER BY lv.pos
"""

# Per-unit level counts, alerts, mean and peak score (DuckDB).
RISK_BY_UNIT_SQL = f"""
WITH {FEED_READINGS},
{scored_sql("readings", ["kafka_partition", "kafka_offset"])}
SELECT coalesce(unit, 'UNKNOWN') AS reactor_id, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE risk_level = 'LOW') AS BIGINT) AS low,
       CAST(count(*) FILTER (WHERE risk_level = 'MEDIUM') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE risk_level = 'HIGH') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE risk_level = 'CRITICAL') AS BIGINT) AS critical,
       CAST(count(*) FILTER (WHERE risk_level IN ('HIGH', 'CRITICAL')) AS BIGINT) AS alerts,
       avg(score) AS mean_score, max(score) AS max_score
FROM scored GROUP BY 1
"""

# Per unit and event-time hour: readings, alerts and peak score (DuckDB).
HOURLY_UNIT_RISK_SQL = f"""
WITH {FEED_READINGS},
{scored_sql("readings", ["kafka_partition", "kafka_offset"])}
SELECT coalesce(unit, 'UNKNOWN') AS reactor_id,
       date_trunc('hour', to_timestamp(floor(ts_epoch))) AS hour_start,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE risk_level IN ('HIGH', 'CRITICAL')) AS BIGINT) AS alerts,
       max(score) AS max_score
FROM scored WHERE ts_epoch IS NOT NULL AND NOT isnan(ts_epoch)
GROUP BY 1, 2
"""

# Per unit and rule, readings that fired the rule (DuckDB).
RULE_COUNTS_BY_UNIT_SQL = f"""
WITH {FEED_READINGS},
{scored_sql("readings", ["kafka_partition", "kafka_offset"])}
SELECT coalesce(r.unit, 'UNKNOWN') AS reactor_id, f.rule_id, CAST(count(*) AS BIGINT) AS fired
FROM fired f JOIN readings r USING (kafka_partition, kafka_offset)
GROUP BY 1, 2
"""


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk rule, how many readings owe their level, or their alert, to it alone; helps to tune points."""
    rules = load_rules(spark, data_dir)
    return impact_of_rules(scored_feed(read_feed(spark, data_dir), rules, metadata=[], history=False), rules)


def score_history_upkeep(spark: SparkSession, data_dir: str, root: str | None = None, runs: int = 4) -> DataFrame:
    """File the score history by day of arrival, merge its small files, and report each day.

    The history is appended in ``runs`` stretches of arrival time, as a scorer
    that runs now and then would, with a merge half-way and one at the end.
    ``files_before`` and ``files_after`` count what a reader of the day opens
    before and after the last merge.
    """
    checkpoint_root(spark)
    rules = load_rules(spark, data_dir)
    scored = score_events(feed_readings(read_feed(spark, data_dir), rules.measures, ["reactor_id"]), rules).select(
        "kafka_partition", "kafka_offset", "broker_ts", F.coalesce("reactor_id", F.lit("UNKNOWN")).alias("reactor_id"),
        "score", "risk_level", "triggered_rules", "is_alert",
    ).checkpoint()
    history = FiledHistory(spark, root or fresh_folder(spark, "filed-history"), scored.schema)
    at = F.unix_micros("broker_ts")
    first, last = scored.agg(F.min(at), F.max(at)).first()
    run = F.floor((at - (first or 0)) * runs / ((last or 0) - (first or 0) + 1)) + 1
    for number in range(1, runs + 1):
        history.append(scored.where(run == number).withColumn(DAY, F.to_date("broker_ts")), number)
        if number == runs // 2:
            history.merge()
    files = lambda name: history.read().groupBy(DAY).agg(F.count_distinct("file").alias(name))
    before = files("files_before").checkpoint()
    history.merge()
    report = history.read().groupBy(DAY).agg(
        F.count("*").alias("readings"), F.count_if("is_alert").alias("alerts"), F.sum(F.col("score").cast("long")).alias("score_sum"),
        F.count_distinct("file").alias("files_after"),
    )
    return report.join(before, DAY).select(DAY, "readings", "alerts", "score_sum", "files_before", "files_after")
