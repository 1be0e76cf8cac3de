"""Jobs that put the monitors side by side: incidents, fault drills, commands against demands."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.config import SafetyPolicy, TrendLimits
from fluxline.functions.time import LARGEST_SECOND
from fluxline.operators import incidents as inc
from fluxline.operators import safety as sf
from fluxline.operators import series
from fluxline.operators import trend as tr
from fluxline.operators.scoring import RuleSet, load_rules, score_events
from fluxline.operators.settings import effective_settings
from fluxline.plans.commands import read_commands, settings_history
from fluxline.plans.safety import controller_transitions
from fluxline.plans.trend import throttled_forecasts
from fluxline.session import checkpoint_root
from fluxline.sources.feed import MEASURES, MESSAGE_ID, distinct_messages, feed_readings, parse_feed, read_feed

# Writer of the controller's own commands in the command log.
CONTROLLER_SOURCE = "auto_protection"
# Limits that the controller is replayed under.
DUMP_LIMITS = (15.3, 15.5, 16.0, 16.5)
SCRAM_LIMITS = (320.0, 330.0, 340.0, 350.0)


def with_numbers(readings: DataFrame, measures: list[str]) -> DataFrame:
    """Readings whose ``measures`` are all numbers, narrowed to these."""
    for m in measures:
        readings = readings.where(F.col(m).isNotNull() & ~F.isnan(m))
    return readings.select("reactor_id", "kafka_partition", "kafka_offset", "broker_ts", "ts_epoch", *measures)


def timed_readings(spark: SparkSession, data_dir: str, rules: RuleSet) -> DataFrame:
    """Readings with a unit and a time, decoded once for all monitors and kept on shared storage."""
    checkpoint_root(spark)
    measures = sorted({*rules.measures, *sf.CONTROLLER_MEASURES, *tr.TREND_MEASURES})
    return feed_readings(read_feed(spark, data_dir), measures, require=["reactor_id"], numeric=["ts_epoch"]).drop("topic").checkpoint()


def trouble_signals(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """What the scorer, the hard limits, the forecasts and the controller raised: unit, time, kind and score.

    The signals are kept on shared storage, as ordered scans read them more than once.
    """
    limits = TrendLimits()
    trends = with_numbers(readings, tr.TREND_MEASURES)
    forecasts = throttled_forecasts(tr.eligible_with_direction(tr.with_trailing_slope(trends, limits), limits))
    states = sf.with_state(sf.with_guarded_slope(with_numbers(readings, sf.CONTROLLER_MEASURES)))
    found = {
        "breach": trends.where(F.size(tr.breaches(F.col("pressure_mpa"), F.col("temp_hot_c"), limits)) > 0),
        "forecast": forecasts,
        "action": sf.transitions(states).where("state <> 'NONE'"),
    }
    signals = score_events(readings, rules).where("is_alert").select("reactor_id", "ts_epoch", F.lit("risk").alias("kind"), "score", "triggered_rules")
    for kind, rows in found.items():
        signals = signals.unionByName(rows.select("reactor_id", "ts_epoch", F.lit(kind).alias("kind")), allowMissingColumns=True)
    return signals.checkpoint()


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per incident: all that the monitors raised on a unit without 30 quiet seconds between."""
    rules = load_rules(spark, data_dir)
    return inc.incidents(trouble_signals(timed_readings(spark, data_dir, rules), rules), rules)


def fleet_trouble_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how many units had an incident, how many at once, and for how long."""
    return inc.fleet_trouble(incident_report(spark, data_dir).checkpoint())


def fault_drill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commanded fault, how long each monitor took to react."""
    rules = load_rules(spark, data_dir)
    readings = timed_readings(spark, data_dir, rules)
    drills = inc.fault_drills(settings_history(spark, data_dir)).checkpoint()
    return inc.drill_reactions(drills, readings, trouble_signals(readings, rules)).select(
        "cmd_id", "reactor_id", "fault", "started_at", "ended_at", "readings", *(f"{k}_delay_s" for k in inc.KINDS)
    )


def closed_loop_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings after every command when the controller's demands act in place of its logged commands.

    At equal times logged commands come first.
    """
    message = ["kafka_partition", "kafka_offset"]
    logged = read_commands(spark, data_dir).where(~F.col("source").eqNullSafe(CONTROLLER_SOURCE)).withColumn("automatic", F.lit(0))
    automatic = controller_transitions(spark, data_dir).select(
        "reactor_id", F.col("broker_ts").alias("written_at"), *message, F.col("state").alias("safety_system"),
        F.lit(True).alias("is_valid"), F.lit(1).alias("automatic"),
    )
    settings = effective_settings(
        logged.unionByName(automatic, allowMissingColumns=True), order=["written_at", "automatic", "cmd_id", *message]
    )
    carried = F.col("requested_rods").isNotNull() | F.col("requested_boron").isNotNull()
    return settings.select(
        "reactor_id", "written_at", "cmd_id", *message, "rods_out", "boron", "fault", "safety_system",
        (carried & (F.col("safety_system") == "SCRAM")).alias("setpoints_ignored"),
    )


def protection_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which the commanded safety system was not what the controller demanded."""
    checkpoint_root(spark)
    readings = sf.controller_readings(read_feed(spark, data_dir)).checkpoint()
    at = F.unix_micros("broker_ts").alias("at")
    demands = sf.transitions(sf.with_state(sf.with_guarded_slope(readings))).select(
        "reactor_id", at, F.col("state").alias("value"), F.array(F.col("kafka_partition").cast("long"), "kafka_offset").alias("place")
    )
    commands = settings_history(spark, data_dir).select(
        "reactor_id", F.unix_micros("written_at").alias("at"), F.col("safety_system").alias("value"), F.array("cmd_id").alias("place")
    )
    spans = readings.select("reactor_id", at).groupBy("reactor_id").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    return inc.differing_stretches(demands, commands, spans)


def controller_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the controller would act, and which breaches it would miss, under other limits.

    The readings are decoded and their slopes computed once; each pair of limits
    then runs through the same scan as a key of its own.
    """
    checkpoint_root(spark)
    guarded = sf.with_guarded_slope(sf.controller_readings(read_feed(spark, data_dir))).checkpoint()
    limits = ["dump_limit", "scram_limit"]
    pairs = spark.createDataFrame([(d, s) for d in DUMP_LIMITS for s in SCRAM_LIMITS], "dump_limit double, scram_limit double")
    scenarios = F.array(*(F.struct(F.lit(d).alias(limits[0]), F.lit(s).alias(limits[1])) for d in DUMP_LIMITS for s in SCRAM_LIMITS))
    policy = replace(SafetyPolicy(), dump_pressure_above=F.col(limits[0]), scram_temp_above=F.col(limits[1]))
    states = sf.with_state(guarded.select("*", F.inline(scenarios)), policy, keys=(*limits, "reactor_id"))
    entered = lambda action: F.count_if((F.col("state") == action) & (F.col("previous") != action))
    at_limit = F.size(tr.breaches(F.col("pressure_mpa"), F.col("temp_hot_c"))) > 0
    counts = {
        "scrams": entered("SCRAM"), "steam_dumps": entered("STEAM_DUMP"), "boron_injections": entered("EMERGENCY_BORON"),
        "active_readings": F.count_if(F.col("state") != "NONE"),
        "missed_breaches": F.count_if((F.col("row_no") > policy.warmup_rows) & at_limit & (F.col("state") == "NONE")),
    }
    found = states.groupBy(*limits).agg(*(c.alias(name) for name, c in counts.items()))
    return pairs.join(found, limits, "left").na.fill(0, list(counts))


def keyed_readings(spark: SparkSession, data_dir: str, measures: list[str]) -> DataFrame:
    """Readings with a time that a timestamp can hold, under the message key, which is never garbled, as ``unit``."""
    parsed = parse_feed(read_feed(spark, data_dir), measures=measures, metadata=["timestamp"], keep=[*MESSAGE_ID, "msg_key"])
    timed = parsed.where("is_object and msg_key is not null").where(~F.isnan("ts_epoch") & (F.abs("ts_epoch") < LARGEST_SECOND))
    return distinct_messages(timed.select(*MESSAGE_ID, F.col("msg_key").cast("string").alias("unit"), "ts_epoch", *measures))


def unit_energy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and hour, the electricity produced, the time covered and the time without output."""
    readings = keyed_readings(spark, data_dir, ["power_mwe"])
    return series.energy_hours(readings.where(F.abs("power_mwe") < float("inf")))


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit's measures minute by minute, silent minutes filled."""
    return series.minute_series(keyed_readings(spark, data_dir, MEASURES), MEASURES)
