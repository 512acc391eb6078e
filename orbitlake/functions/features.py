"""Derived model features, computed from the parsed columns.

Formulas: mean diameter is the average of the two diameter estimates; the
ratio divides it by the miss distance clipped below at 1e-9 km; the energy
proxy is mean^3 * velocity^2; the two log features are ln(1 + x) of the
unclipped miss distance and of the energy proxy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_MISS_DISTANCE_KM = 1e-9


def mean_diameter(dmin: Column, dmax: Column) -> Column:
    return (dmin + dmax) / F.lit(2.0)


def clipped_ratio(mean: Column, distance: Column) -> Column:
    # A null distance must stay null, so no greatest() (which skips nulls).
    floor = F.when(distance < MIN_MISS_DISTANCE_KM, F.lit(MIN_MISS_DISTANCE_KM)).otherwise(distance)
    return mean / floor


def energy_proxy(mean: Column, velocity: Column) -> Column:
    return F.pow(mean, 3.0) * F.pow(velocity, 2.0)


def log_one_plus(x: Column) -> Column:
    return F.log1p(x)


def with_derived_features(df: DataFrame) -> DataFrame:
    """Append the five derived feature columns."""
    mean = mean_diameter(F.col("est_diameter_min_km"), F.col("est_diameter_max_km"))
    energy = energy_proxy(mean, F.col("relative_velocity_kmh"))
    return df.select(
        "*",
        mean.alias("est_diameter_mean_km"),
        clipped_ratio(mean, F.col("miss_distance_km")).alias("diameter_to_distance_ratio"),
        energy.alias("kinetic_energy_proxy"),
        log_one_plus(F.col("miss_distance_km")).alias("log_miss_distance_km"),
        log_one_plus(energy).alias("log_kinetic_energy_proxy"),
    )
