"""Rule scoring: four golden scoring scenarios and every band boundary."""

from __future__ import annotations

import math

import pytest

from fluxline.operators.scoring import Rule, RuleSet, load_rules, score_events

MEASURES = ["neutron_flux_pct", "pressure_mpa", "temp_hot_c", "flow_pct", "radiation_usvh", "power_mwe"]
NOMINAL = {"neutron_flux_pct": 60.0, "pressure_mpa": 15.0, "temp_hot_c": 305.0, "flow_pct": 100.0,
           "radiation_usvh": 0.12, "power_mwe": 600.0}


def _score(spark, rules, readings):
    rows = [tuple(None if r.get(m, NOMINAL[m]) is None else float(r.get(m, NOMINAL[m])) for m in MEASURES) for r in readings]
    df = spark.createDataFrame(rows, ", ".join(f"{m} double" for m in MEASURES))
    return [(r.score, r.risk_level, list(r.triggered_rules)) for r in score_events(df, rules).collect()]


@pytest.fixture(scope="module")
def rules(spark, small_tables):
    return load_rules(spark, small_tables)


def test_golden_scenarios(spark, rules):
    cases = [
        ({"pressure_mpa": 15.1, "temp_hot_c": 305, "flow_pct": 100, "radiation_usvh": 0.12}, 0, "LOW", []),
        ({"pressure_mpa": 11.5, "temp_hot_c": 310, "flow_pct": 95, "radiation_usvh": 0.45}, 55, "HIGH",
         ["PRESSURE_CRITICAL_LOW", "RADIATION_ELEVATED"]),
        ({"pressure_mpa": 15.1, "temp_hot_c": 335, "flow_pct": 25, "radiation_usvh": 0.13}, 65, "HIGH",
         ["TEMP_WARN_HIGH", "FLOW_CRITICAL_LOW"]),
        ({"pressure_mpa": 15.1, "temp_hot_c": 360, "flow_pct": 5, "radiation_usvh": 0.80, "power_mwe": 0.0}, 155,
         "CRITICAL", ["TEMP_CRITICAL_HIGH", "FLOW_CRITICAL_LOW", "RADIATION_CRITICAL", "POWER_ZERO"]),
    ]
    got = _score(spark, rules, [c[0] for c in cases])
    assert got == [(s, lvl, fired) for _, s, lvl, fired in cases]


@pytest.mark.parametrize(
    "measure,values,scores",
    [
        ("pressure_mpa", [12.999, 13.0, 14.5, 15.5, 17.0, 17.001], [40, 15, 0, 0, 10, 40]),
        ("temp_hot_c", [320.0, 340.0, 340.01], [0, 20, 45]),
        ("neutron_flux_pct", [85.0, 95.0, 95.001], [0, 10, 30]),
        ("flow_pct", [39.99, 40.0, 70.0], [45, 20, 0]),
        ("radiation_usvh", [0.2, 0.5, 0.5001], [0, 15, 35]),
        ("power_mwe", [9.99, 10.0], [30, 0]),
        ("pressure_mpa", [math.nan, None], [0, 0]),
    ],
)
def test_band_boundaries(spark, rules, measure, values, scores):
    got = _score(spark, rules, [{measure: v} for v in values])
    assert [g[0] for g in got] == scores


def test_level_ceilings(spark, rules):
    cases = [
        {"temp_hot_c": 330.0},
        {"pressure_mpa": 12.0},
        {"pressure_mpa": 12.0, "power_mwe": 0.0},
        {"pressure_mpa": 12.0, "radiation_usvh": 0.6},
        {"pressure_mpa": 12.0, "temp_hot_c": 350.0, "neutron_flux_pct": 99.0, "flow_pct": 0.0,
         "radiation_usvh": 1.0, "power_mwe": 0.0},
    ]
    got = [(s, lvl) for s, lvl, _ in _score(spark, rules, cases)]
    assert got == [(20, "LOW"), (40, "MEDIUM"), (70, "HIGH"), (75, "CRITICAL"), (225, "CRITICAL")]


def test_custom_rule_set(spark):
    rules = RuleSet((Rule(1, "HOT", "temp_hot_c", 5, lower=300.0, lower_inclusive=True),))
    assert [s for s, _, _ in _score(spark, rules, [{"temp_hot_c": 300.0}, {"temp_hot_c": 299.9}])] == [5, 0]
