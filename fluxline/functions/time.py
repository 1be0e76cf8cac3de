"""Event-time and arrival-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Timestamps are microseconds in a long.
LARGEST_SECOND = 9.2e12


def epoch_to_second(epoch: Column) -> Column:
    """Fractional epoch seconds cut to a whole-second timestamp; null if no timestamp can hold them."""
    whole = F.when(~F.isnan(epoch) & (F.abs(epoch) < F.lit(LARGEST_SECOND)), epoch).cast("long")
    return F.timestamp_seconds(whole)


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds (microsecond precision)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
