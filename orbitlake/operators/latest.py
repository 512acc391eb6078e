"""Pick one row per key by an ordering: latest version, latest approach,
first listing.

These are aggregations, not windows: ``max``/``min`` of a struct is combined
map-side before the shuffle, so a key that holds a large share of the rows
(a hot object, a replayed batch) is reduced inside each task instead of being
sent whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], largest: bool) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in rest]).alias("_row"),
    )
    agg = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_pick")).select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in rest])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple. Remaining
    columns break exact ties, so the choice is deterministic and exact repeats
    count once."""
    return _pick(df, keys, order, largest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple."""
    return _pick(df, keys, order, largest=False)


def latest_per_entity(df: DataFrame, entity: str = "asteroid_id", event_time: str = "close_approach_date") -> DataFrame:
    """The row with the latest event time for each entity; a null event time
    loses to any date."""
    return latest_per_key(df, [entity], [F.col(event_time).isNotNull(), F.col(event_time)])
