"""Two-sample Kolmogorov-Smirnov drift tests, exact and approximate.

Input is long format: one row per (group..., side, value), side being
``reference`` or ``current``. Nulls are dropped per group; a group with
fewer than 2 values on either side is not tested. The statistic is exact
with ties: values are collapsed to (group, value) counts per side, and the
empirical distribution functions are compared at every distinct value. With
integer counts, D = max |c_ref * m - c_cur * n| / (n m), computed in
decimal(38, 0) so the products cannot overflow.

Tests of many runs, whose windows share most rows, keep one row per value with
the runs that see it (``ks_test_by_run``) instead of one row per value and run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from orbitlake.functions.stats import ks_exact_pvalue, ks_limit_pvalue
from orbitlake.operators.ranking import running_totals
from orbitlake.sources.store import materialize, task_count

REFERENCE = "reference"
CURRENT = "current"
EXACT_LIMIT = 10_000


@pandas_udf(T.DoubleType())
def _exact_pvalues(n: pd.Series, m: pd.Series, dnum: pd.Series) -> pd.Series:
    # Path counting costs n * m steps, so larger samples are refused here
    # (they take the limit form).
    return pd.Series(
        [ks_exact_pvalue(int(a), int(b), int(d)) if a * b < EXACT_LIMIT else None for a, b, d in zip(n, m, dnum)],
        dtype="float64",
    )


def long_format(df: DataFrame, features: Sequence[str], side_col: str = "side") -> DataFrame:
    """(side, feature, value) rows from a wide frame, nulls dropped."""
    stacked = df.select(
        side_col,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("_kv"),
    ).select(side_col, "_kv.feature", "_kv.value")
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def ks_test(
    long: DataFrame,
    by: Sequence[str] = ("feature",),
    side_col: str = "side",
    value_col: str = "value",
    alpha: float = 0.05,
    parts: int | None = None,
) -> DataFrame:
    """Per group: statistic, p_value, drifted, n_reference, n_current.

    The p-value is exact when n_reference * n_current < 10,000 and from the
    limiting Kolmogorov distribution otherwise.
    """
    by = list(by)
    counts = long.groupBy(*by, value_col).agg(
        F.count_if(F.col(side_col) == REFERENCE).alias("r"),
        F.count_if(F.col(side_col) == CURRENT).alias("c"),
    )
    cum = running_totals(counts, by, value_col, ["r", "c"], parts)
    big = "decimal(38,0)"
    gaps = cum.select(
        *by,
        F.col("tot_r").alias("n_reference"),
        F.col("tot_c").alias("n_current"),
        F.abs(F.col("cum_r").cast(big) * F.col("tot_c").cast(big) - F.col("cum_c").cast(big) * F.col("tot_r").cast(big)).alias("gap"),
    )
    return _tested(gaps.groupBy(*by, "n_reference", "n_current").agg(F.max("gap").alias("dnum")), by, alpha)


def _tested(stat: DataFrame, by: list[str], alpha: float) -> DataFrame:
    """The test results of groups with their sizes and ``dnum``, the largest
    difference of their distribution functions times both sizes."""
    stat = stat.where((F.col("n_reference") >= 2) & (F.col("n_current") >= 2))
    n = F.col("n_reference").cast("double")
    m = F.col("n_current").cast("double")
    d = F.col("dnum").cast("double") / (n * m)
    z = d * F.sqrt(n * m / (n + m))
    exact = (F.col("n_reference") * F.col("n_current")) < EXACT_LIMIT
    # Only small samples go through the exact path-counting UDF.
    small = stat.where(exact).select(
        *by, "n_reference", "n_current", "dnum",
        _exact_pvalues("n_reference", "n_current", F.col("dnum").cast("long")).alias("p_value"),
    )
    large = stat.where(~exact).select(*by, "n_reference", "n_current", "dnum", ks_limit_pvalue(z).alias("p_value"))
    out = small.unionByName(large).select(*by, d.alias("statistic"), "p_value", "n_reference", "n_current")
    return out.select(
        *by, "statistic", "p_value", (F.col("p_value") < alpha).alias("drifted"), "n_reference", "n_current"
    )


SPANS = ["reference_first", "reference_last", "current_first", "current_last"]
#: Values per task in the tests of many runs.
VALUES_PER_TASK = 1_000_000
#: Parts into which the rows of one very common value can be split.
SPREAD = 64


class _Sweep:
    """Walks the sorted values of one feature and follows, for all runs at once, the
    difference of the two distribution functions times both sizes: its change so
    far, and the lowest and highest it was between two values. What holds after the
    last value counts only if the next part begins with another one."""

    def __init__(self, feature: int, start: float, reference: np.ndarray, current: np.ndarray):
        self.feature, self.start, self.end = feature, start, start
        self.reference, self.current = reference, current
        self.total = np.zeros(len(reference), "int64")
        self.low = np.full(len(reference), np.iinfo("int64").max)
        self.high = np.full(len(reference), np.iinfo("int64").min)
        self.first, self.last = (np.full(len(reference), np.nan) for _ in range(2))

    def add(self, values: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        """``first`` and ``last`` have a column for the reference and one for the
        current side."""
        self.end = values[-1]
        # Equal neighbours are one entry with a count.
        changed = (values[1:] != values[:-1]) | (first[1:] != first[:-1]).any(axis=1) | (last[1:] != last[:-1]).any(axis=1)
        kept = np.append(0, np.flatnonzero(changed) + 1)
        count = np.diff(kept, append=len(values))
        values, first, last = values[kept], first[kept], last[kept]
        length = np.maximum(last - first + 1, 0).ravel()
        if not length.any():
            return
        row = np.repeat(np.arange(length.size), length)
        run = first.ravel()[row] + np.arange(row.size) - (np.cumsum(length) - length)[row]
        # Stable, so the values of a run stay in order.
        order = np.argsort(run.astype(np.min_scalar_type(self.total.size)), kind="stable")
        row, run = row[order], run[order]
        step = count[row // 2] * np.where(row % 2 == 0, self.current[run], -self.reference[run])
        value = values[row // 2]
        head = np.flatnonzero(np.diff(run, prepend=-1))
        tail = np.append(head[1:], run.size) - 1
        before = np.cumsum(step) - step
        before += np.repeat(self.total[run[head]] - before[head], tail - head + 1)
        previous = np.roll(value, 1)
        previous[head] = self.last[run[head]]
        new = np.isnan(previous[head])
        self.first[run[head[new]]] = value[head[new]]
        # Equal values count together: only what holds before a new value is compared.
        between = np.flatnonzero((value != previous) & ~np.isnan(previous))
        if between.size:
            at, gap = run[between], before[between]
            begin = np.flatnonzero(np.diff(at, prepend=-1))
            self.low[at[begin]] = np.minimum(self.low[at[begin]], np.minimum.reduceat(gap, begin))
            self.high[at[begin]] = np.maximum(self.high[at[begin]], np.maximum.reduceat(gap, begin))
        self.total[run[tail]] = before[tail] + step[tail]
        self.last[run[tail]] = value[tail]

    def result(self) -> pd.DataFrame:
        seen = np.flatnonzero(~np.isnan(self.last))
        compared = self.low <= self.high
        return pd.DataFrame(
            {
                "feature": self.feature,
                "run": seen,
                "start": self.start,
                "end": self.end,
                "first": self.first[seen],
                "last": self.last[seen],
                "total": self.total[seen],
                "compared": compared[seen],
                "low": np.where(compared, self.low, 0)[seen],
                "high": np.where(compared, self.high, 0)[seen],
                "n_reference": self.reference[seen],
                "n_current": self.current[seen],
            }
        )


def sorted_values(rows: DataFrame, features: Sequence[str], tasks: int) -> DataFrame:
    """A row per feature (its number), value and row that has it, with the row's
    ``SPANS``: sorted over ``tasks`` tasks of similar size, where the rows of a very
    common value may fall to several tasks. Nulls and NaN are left out."""
    values = F.array(*[F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")) for f in features])
    spread = F.pmod(F.xxhash64(*features), F.lit(SPREAD)).cast("byte")
    stacked = rows.select(*SPANS, spread.alias("_spread"), F.posexplode(values).alias("feature", "value")).where("value is not null")
    dealt = stacked.repartitionByRange(tasks, "feature", "value", "_spread")
    return dealt.sortWithinPartitions("feature", "value", *SPANS).drop("_spread")


def ks_test_by_run(rows: DataFrame, features: Sequence[str], runs: int, alpha: float = 0.05) -> DataFrame:
    """``ks_test`` of each feature for ``runs`` runs over windows that overlap:
    ``run`` (from 0), feature and the results.

    A row belongs to the reference of the runs ``reference_first`` to
    ``reference_last`` and to the current side of ``current_first`` to
    ``current_last``; a span whose first run is the greater one is empty. Values
    are sorted once for all runs, over as many tasks as their number asks for. Each
    task follows every run through its own range of values, and the ranges are put
    together from a row per range and run. Sizes are exact up to n_reference * n_current = 2^63.
    """
    value = {f: F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")) for f in features}
    sides = F.inline(
        F.array(
            F.struct(F.lit(True).alias("_is_reference"), F.col(SPANS[0]).alias("_first"), F.col(SPANS[1]).alias("_last")),
            F.struct(F.lit(False).alias("_is_reference"), F.col(SPANS[2]).alias("_first"), F.col(SPANS[3]).alias("_last")),
        )
    )
    per_span = (
        rows.select(*[value[f].isNotNull().cast("int").alias(f) for f in features], sides)
        .where("_first <= _last")
        .groupBy("_is_reference", "_first", "_last")
        .agg(*[F.sum(f).alias(f) for f in features])
    )
    per_run = per_span.select("*", F.explode(F.sequence("_first", "_last")).alias("_run")).groupBy("_is_reference", "_run")
    sizes = {True: np.zeros((len(features), runs), "int64"), False: np.zeros((len(features), runs), "int64")}
    # Counted at the first run that sees them, so once per side.
    begun = F.sum(F.when(F.col("_run") == F.col("_first"), sum(F.col(f) for f in features)).otherwise(0))
    n_values = 0
    # Two rows per run.
    for found in per_run.agg(*[F.sum(f).alias(f) for f in features], begun.alias("_begun")).collect():
        sizes[found["_is_reference"]][:, found["_run"]] = [found[f] for f in features]
        n_values += found["_begun"]

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            feature, values = batch["feature"].to_numpy(), batch["value"].to_numpy()
            first, last = batch[SPANS[::2]].to_numpy("int64"), batch[SPANS[1::2]].to_numpy("int64")
            cuts = [*np.flatnonzero(np.diff(feature, prepend=-1)), len(feature)]
            for a, b in zip(cuts, cuts[1:]):
                if now is None or now.feature != feature[a]:
                    if now is not None:
                        yield now.result()
                    now = _Sweep(feature[a], values[a], sizes[True][feature[a]], sizes[False][feature[a]])
                now.add(values[a:b], first[a:b], last[a:b])
        if now is not None:
            yield now.result()

    parts = sorted_values(rows, features, task_count(rows.sparkSession, n_values, VALUES_PER_TASK)).mapInPandas(
        sweep,
        "feature int, run int, start double, end double, first double, last double, total bigint, compared boolean, "
        "low bigint, high bigint, n_reference bigint, n_current bigint",
    )
    # Of the parts that begin with a common value, the one that goes beyond it is last.
    order = Window.partitionBy("feature", "run").orderBy("start", "end")
    offset = F.coalesce(F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    goes_on = F.coalesce(F.lead("first").over(order) == F.col("last"), F.lit(False))
    placed = parts.select("*", offset.alias("offset"), goes_on.alias("goes_on"))
    gaps = placed.select(
        "run",
        F.get(F.array(*[F.lit(f) for f in features]), F.col("feature")).alias("feature"),
        "n_reference",
        "n_current",
        F.greatest(
            F.when(F.col("compared"), F.abs(F.col("offset") + F.col("low"))),
            F.when(F.col("compared"), F.abs(F.col("offset") + F.col("high"))),
            F.when(~F.col("goes_on"), F.abs(F.col("offset") + F.col("total"))),
        ).alias("gap"),
    )
    by = ["run", "feature"]
    # A row per run and feature; two branches read it.
    return _tested(materialize(gaps.groupBy(*by, "n_reference", "n_current").agg(F.max("gap").alias("dnum"))), by, alpha)


def approx_ks_statistic(
    wide: DataFrame, features: Sequence[str], side_col: str = "side", bins: int = 500, accuracy: int = 5000
) -> DataFrame:
    """Per feature: an estimate of the KS statistic from binned counts, and
    the exact side sizes.

    Bin edges are approximate quantiles of each side separately (their
    union), so every bin holds at most 1/bins + 1/accuracy of either side
    (0.0022 by default); the distribution functions are compared exactly at
    the edges, so that is also the largest error. Two passes over the input,
    which is checkpointed once: quantiles, then bin counts (Bucketizer's
    binary search per value).
    """
    wide = materialize(wide.select(side_col, *features))
    probs = [i / bins for i in range(1, bins)]
    # One grouped aggregate over the long form: one sketch per (side, feature).
    quant = (
        long_format(wide, features, side_col)
        .groupBy(side_col, "feature")
        .agg(F.percentile_approx("value", probs, accuracy).alias("edges"))
        .collect()
    )
    edges_of: dict[str, set] = {f: set() for f in features}
    for row in quant:
        edges_of[row["feature"]].update(v for v in (row["edges"] or []) if v is not None)
    splits = [[float("-inf"), *sorted(edges_of[f]), float("inf")] for f in features]
    clean = wide.select(side_col, *[F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias(f) for f in features])
    binned = Bucketizer(
        splitsArray=splits, inputCols=list(features), outputCols=[f"_b_{f}" for f in features], handleInvalid="keep"
    ).transform(clean)
    stacked = binned.select(
        side_col,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_b_{f}").alias("bin"), F.col(f).isNull().alias("_null")) for f in features])).alias("_kv"),
    ).where(~F.col("_kv._null")).select(side_col, "_kv.feature", "_kv.bin")
    counts = stacked.groupBy("feature", "bin").agg(
        F.count_if(F.col(side_col) == REFERENCE).alias("r"), F.count_if(F.col(side_col) == CURRENT).alias("c")
    )
    # At most 2 * bins rows per feature: a bounded window.
    w = Window.partitionBy("feature").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("feature", F.sum("r").over(w).alias("cr"), F.sum("c").over(w).alias("cc"), F.sum("r").over(Window.partitionBy("feature")).alias("n"), F.sum("c").over(Window.partitionBy("feature")).alias("m"))
    stat = cum.groupBy("feature", "n", "m").agg(F.max(F.abs(F.col("cr") / F.col("n") - F.col("cc") / F.col("m"))).alias("statistic"))
    return stat.where((F.col("n") >= 2) & (F.col("m") >= 2)).select(
        "feature", "statistic", F.col("n").alias("n_reference"), F.col("m").alias("n_current")
    )


def drift_summary(
    tests: DataFrame, drift_share: float = 0.5, alert_threshold: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """One row (per group): tested and drifted features, drifted share,
    dataset drift and alert."""
    agg = tests.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("tested_features"),
        F.count_if("drifted").cast("int").alias("drifted_features"),
    )
    share = F.col("drifted_features") / F.greatest(F.col("tested_features"), F.lit(1))
    return agg.select(
        *by,
        "tested_features",
        "drifted_features",
        share.cast("double").alias("share_drifted"),
        (share >= drift_share).alias("dataset_drift"),
        (share >= alert_threshold).alias("alert"),
    )
