"""Presentation values for the dashboard report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def status_label(predicted: Column) -> Column:
    return F.when(predicted == 1, F.lit("Hazardous")).when(predicted == 0, F.lit("Safe"))


def hazard_percent(probability: Column) -> Column:
    """Probability as a percentage with two decimals, rounding half to even
    on the binary value (as ``rint`` does)."""
    return F.rint(probability * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0)
