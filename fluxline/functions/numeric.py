"""Decimal rounding and NaN-safe numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of doubles differ in their last digits with the order of the rows.
# Rounding to this many places first makes a mean at a tie the same in any order.
STABLE_PLACES = 12


def number_or_null(c: Column) -> Column:
    """The value unless it is NaN; infinities are numbers."""
    return F.when(~F.isnan(c), c)


def round_half_away(c: Column, places: int) -> Column:
    """Round a double half away from zero at its shortest decimal form."""
    return F.round(c, places)


def rounded_mean(mean: Column, places: int) -> Column:
    """A mean of doubles, rounded half away from zero."""
    return F.round(F.round(mean, STABLE_PLACES), places)
