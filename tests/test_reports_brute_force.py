"""Reports over readings, alerts, settings and controller states, against plain Python over their base tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

import pytest

from fluxline.plans import feed, risk, streams, trend

WARMUP = 15


def where(row) -> tuple[int, int]:
    return row.kafka_partition, row.kafka_offset


@pytest.fixture(scope="module")
def readings(spark, medium_tables) -> dict:
    return {where(r): r for r in feed.decode_messages(spark, medium_tables).collect()}


@pytest.fixture(scope="module")
def history(spark, medium_tables) -> dict:
    return {where(r): r for r in streams.score_feed_to_history(spark, medium_tables).collect()}


@pytest.fixture(scope="module")
def episodes(spark, medium_tables) -> list:
    return trend.breach_episodes(spark, medium_tables).collect()


def check(found, columns: str, wanted) -> None:
    wanted = sorted(map(repr, wanted))
    assert wanted
    assert sorted(repr(tuple(r)) for r in found.select(*columns.split()).collect()) == wanted


def test_route_alerts(spark, medium_tables, history):
    loud = [(*k, r.reactor_id, r.score, r.risk_level, r.triggered_rules) for k, r in history.items() if r.score > 40]
    check(risk.route_alerts(spark, medium_tables), "kafka_partition kafka_offset reactor_id score risk_level triggered_rules", loud)


def test_unit_risk_ranking(spark, medium_tables, history):
    total = Counter(r.reactor_id for r in history.values())
    critical = Counter(r.reactor_id for r in history.values() if r.risk_level == "CRITICAL")
    ranked = sorted(critical.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
    wanted = [(i, unit, n, total[unit]) for i, (unit, n) in enumerate(ranked, 1)]
    check(risk.unit_risk_ranking(spark, medium_tables), "rank reactor_id critical readings", wanted)


def test_active_units_and_pressure_quantiles(spark, medium_tables, readings):
    hours, pressures = defaultdict(list), defaultdict(list)
    for r in readings.values():
        if r.reactor_id is not None and r.event_time is not None:
            hours[r.event_time.replace(minute=0, second=0, microsecond=0)].append(r.reactor_id)
        if r.reactor_id is not None and r.pressure_mpa is not None and r.pressure_mpa == r.pressure_mpa:
            pressures[r.reactor_id].append(r.pressure_mpa)
    found = feed.active_units_approx(spark, medium_tables).collect()
    assert {r.hour_start: r.readings for r in found} == {h: len(x) for h, x in hours.items()}
    assert all(abs(r.units - len(set(hours[r.hour_start]))) <= 0.05 * len(set(hours[r.hour_start])) for r in found)
    found = feed.pressure_quantiles_approx(spark, medium_tables).collect()
    assert {r.reactor_id: r.n for r in found} == {u: len(x) for u, x in pressures.items()}
    for r in found:
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            own = pressures[r.reactor_id]
            assert value in own and sum(x < value for x in own) <= (q + 0.01) * r.n
            assert sum(x <= value for x in own) >= (q - 0.01) * r.n


def test_window_late_rows(spark, medium_tables):
    late = defaultdict(list)
    for r in feed.late_arrivals(spark, medium_tables).collect():
        late[int(r.ts_epoch // 30) * 30, r.reactor_id].append(r.lag_s)
    found = feed.window_late_rows(spark, medium_tables).selectExpr("unix_timestamp(window_start) as start", "*")
    check(found, "start reactor_id late_rows max_lag_s", [(*k, len(x), max(x)) for k, x in late.items()])


def test_alert_digest(spark, medium_tables):
    times = defaultdict(list)
    for r in trend.breach_alerts(spark, medium_tables).collect():
        times[r.reactor_id, "BREACH"].append(r.ts_epoch)
    for r in trend.forecast_alerts(spark, medium_tables).collect():
        times[r.reactor_id, f"{r.channel}_{r.kind}".upper()].append(r.ts_epoch)
    for job, kind in ((trend.recovery_alerts, "RECOVERING"), (trend.zone_entries, "ZONE_ENTERED")):
        for r in job(spark, medium_tables).collect():
            times[r.reactor_id, f"{r.signal}_{kind}".upper()].append(r.ts_epoch)
    wanted = [(*k, len(x), min(x), max(x)) for k, x in times.items()]
    check(trend.alert_digest(spark, medium_tables), "reactor_id alert_type alerts first_epoch last_epoch", wanted)
