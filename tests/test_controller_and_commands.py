"""Controller, trend and command folds on short hand-built sequences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fluxline.operators import safety as sf
from fluxline.operators import trend as tr

BASE = 1_772_400_000.0
NOMINAL = {"pressure_mpa": 15.07, "temp_hot_c": 305.4, "neutron_flux_pct": 59.0, "flow_pct": 100.0,
           "radiation_usvh": 0.12}


def _readings(spark, rows):
    out = []
    for i, r in enumerate(rows):
        v = dict(NOMINAL, **r)
        ts = BASE + i
        out.append(("U1", 0, i, dt.datetime.fromtimestamp(ts, dt.timezone.utc), ts, v["pressure_mpa"], v["temp_hot_c"],
                    v["neutron_flux_pct"], v["flow_pct"], v["radiation_usvh"]))
    schema = ("reactor_id string, kafka_partition int, kafka_offset long, broker_ts timestamp, ts_epoch double, "
              "pressure_mpa double, temp_hot_c double, neutron_flux_pct double, flow_pct double, radiation_usvh double")
    return spark.createDataFrame(out, schema)


def test_controller_holds_and_releases(spark):
    rows = [{}] * 15 + [
        {"pressure_mpa": 15.6}, {"pressure_mpa": 15.0}, {"pressure_mpa": 14.8},
        {"pressure_mpa": 14.8, "flow_pct": 39.0}, {"pressure_mpa": 14.8}, {"pressure_mpa": 12.9},
        {"pressure_mpa": 14.8, "neutron_flux_pct": 20.0},
    ]
    states = sf.with_state(sf.with_guarded_slope(_readings(spark, rows)))
    got = [r.state for r in states.orderBy("kafka_offset").collect()][15:]
    assert got == ["STEAM_DUMP", "STEAM_DUMP", "NONE", "SCRAM", "SCRAM", "EMERGENCY_BORON", "NONE"]
    changes = sf.transitions(states).orderBy("kafka_offset").collect()
    assert [c.kafka_offset for c in changes] == [15, 17, 18, 20, 21]


def _last_kinds(spark, pressures):
    rows = [{"pressure_mpa": p} for p in pressures]
    elig = tr.eligible_with_direction(tr.with_trailing_slope(_readings(spark, rows)))
    last = elig.orderBy(F.col("kafka_offset").desc()).first()
    fc = tr.pressure_forecasts(elig).filter(F.col("kafka_offset") == len(pressures) - 1).collect()
    return last.pressure_dir, [r.kind for r in fc]


def test_pressure_trend_sequences(spark):
    assert _last_kinds(spark, [15.0, 14.9, 14.8, 14.7, 14.6]) == ("DIVERGING", ["RAPID"])
    assert _last_kinds(spark, [15.08, 15.05, 15.02, 14.99, 14.96]) == ("DIVERGING", ["CREEPING"])
    assert _last_kinds(spark, [15.24, 15.18, 15.12, 15.06, 15.0])[1] == []
    assert _last_kinds(spark, [15.54, 15.53, 15.52, 15.51, 15.5]) == ("CONVERGING", [])
    assert _last_kinds(spark, [14.46, 14.47, 14.48, 14.49, 14.5]) == ("STEADY", [])


def test_zone_flag_survives_a_breach(spark):
    rows = [{"pressure_mpa": p} for p in [15.07] * 5 + [12.0, 15.07]]
    elig = tr.eligible_with_direction(tr.with_trailing_slope(_readings(spark, rows)))
    entries = tr.zone_entries(elig).filter(F.col("signal") == "pressure").collect()
    assert [e.kafka_offset for e in entries] == [4]
