"""Review jobs (what the rules, the service, the throttle and the forecasts did) against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from fluxline.plans import trend
from tests.compare import same_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(tables_root, request):
    return f"{tables_root}/{request.param}"


def equal(found, expected):
    ok, why = same_rows([tuple(r) for r in found.collect()], expected)
    assert ok and expected, why


def test_forecast_outcomes(spark, folder):
    names = {13.0: "PRESSURE_LOW", 17.0: "PRESSURE_HIGH", 320.0: "TEMP_HIGH"}
    hits = defaultdict(list)
    for r in trend.limit_breaches(spark, folder).collect():
        for b in r.breaches:
            hits[r.reactor_id, b].append(r.ts_epoch)
    expected = []
    for r in trend.forecast_alerts(spark, folder).collect():
        after = [t - r.ts_epoch for t in hits[r.reactor_id, names[r.limit_value]]]
        after = [x for x in after if 0 < x <= (30 if r.kind == "RAPID" else 90)]
        expected.append((r.kafka_partition, r.kafka_offset, r.channel, r.reactor_id, r.kind, r.limit_value, r.eta_s, min(after, default=None), bool(after)))
    equal(trend.forecast_outcomes(spark, folder), expected)


def test_unit_throttle_backlog(spark, folder):
    signal = {"pressure": "PRESS", "temperature": "TEMP"}
    candidates, emitted = Counter(), defaultdict(list)
    candidates.update((r.reactor_id, "BREACH_ALERT") for r in trend.limit_breaches(spark, folder).collect())
    candidates.update((r.reactor_id, "PRESS_WARN") for r in trend.pressure_forecasts(spark, folder).collect())
    candidates.update((r.reactor_id, "TEMP_WARN") for r in trend.temperature_forecasts(spark, folder).collect())
    candidates.update((r.reactor_id, signal[r.signal] + "_OK") for r in trend.recovery_candidates(spark, folder).collect())
    for r in trend.breach_alerts(spark, folder).collect():
        emitted[r.reactor_id, "BREACH_ALERT"].append(r.ts_epoch)
    for r in trend.forecast_alerts(spark, folder).collect():
        emitted[r.reactor_id, signal[r.channel] + "_WARN"].append(r.ts_epoch)
    for r in trend.recovery_alerts(spark, folder).collect():
        emitted[r.reactor_id, signal[r.signal] + "_OK"].append(r.ts_epoch)
    expected = []
    for key, n in candidates.items():
        times = sorted(emitted[key])
        gaps = [b - a for a, b in zip(times, times[1:])]
        expected.append((*key, n, len(times), n - len(times), max(gaps, default=None)))
    equal(trend.unit_throttle_backlog(spark, folder), expected)


def unit_of(body):
    return body["reactor_id"] if isinstance(body.get("reactor_id"), str) else "UNKNOWN"
