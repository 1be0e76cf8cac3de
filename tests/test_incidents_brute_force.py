"""Incident, drill, command and series jobs against plain Python over the tables they build on."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest

from fluxline.operators.incidents import fleet_trouble
from fluxline.plans import incidents
from tests.compare import same_rows


def equal(found, expected):
    ok, why = same_rows([tuple(r) for r in found.collect()], expected)
    assert ok and expected, why


def epoch(t: datetime) -> float:
    return t.replace(tzinfo=timezone.utc).timestamp()


def test_fleet_trouble_hours(spark):
    """Made-up incidents: one moment, touching, overlapping, across hours, and one unit under two spellings."""
    rows = [("a", 10.0, 10.0), (" A ", 5.0, 20.0), ("b", 20.0, 30.0), ("c", 30.0, 30.0), ("b", 3000.0, 8000.0), ("c", 3600.0, 3700.0), ("d", 9000.0, 10800.0), ("e", 20000.0, 20000.0)]
    found = fleet_trouble(spark.createDataFrame(rows, "reactor_id string, start_epoch double, end_epoch double"))
    hour = lambda h: datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(hours=h)
    equal(found, [
        (hour(0), 3, 2, 625.0, 0.0), (hour(1), 2, 2, 3600.0, 100.0), (hour(2), 2, 1, 800.0 + 1800.0, 0.0), (hour(3), 1, 1, 0.0, 0.0), (hour(5), 1, 1, 0.0, 0.0),
    ])
