"""Rounding of means."""

from __future__ import annotations

from pyspark.sql import functions as F

from fluxline.functions.numeric import rounded_mean


def test_means_are_rounded_half_away_from_zero(spark):
    cases = [(2.6749999999, 2, 2.67), (2.675, 2, 2.68), (-2.675, 2, -2.68), (0.1 + 0.2 + 0.0015, 3, 0.302), (1.0005, 3, 1.001)]
    for mean, places, expected in cases:
        assert spark.range(1).select(rounded_mean(F.lit(mean), places)).first()[0] == expected
