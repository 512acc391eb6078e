"""Mixing sources to target weights.

Each document gets a pseudo-random key. Within a source, documents are taken
in key order until the source's budget of words is used up; a budget above
the source's size takes whole passes first and the rest from the next pass.
The order is cut into key ranges whose sums are added up first, so the
running total of a source never depends on one task, however large it is.
The last document gives only the words that are left of the budget. All that
remains per source is that document's key: texts are never moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.sources.store import materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: Most times that a source may be repeated.
MAX_REPEATS = 2.0
#: Documents of one key range, on average.
RANGE_ROWS = 5_000
#: Tables of up to this many sources are broadcast (about 10 MB).
BROADCAST_SOURCES = 100_000


def word_count() -> Column:
    """Runs of characters other than blank, tab, line feed, vertical tab,
    form feed and carriage return; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target in words.

    Sources share the mix by weight. A source that would get more than
    ``max_repeats`` times its size gets just that, and the excess is shared
    again by weight, until no source is above."""
    # Names are numbered through ranges of names, of which only the counts meet in one place.
    ranged = materialize(
        sizes.repartitionByRange(F.col("source").asc_nulls_last())
        .sortWithinPartitions(F.col("source").asc_nulls_last())
        .withColumn("at", F.monotonically_increasing_id())
        .select("*", F.shiftright("at", 33).alias("range"), F.expr("at & 8589934591").alias("place"))
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = (F.col("first") + F.col("place")) % len(weights)
    weighted = materialize(
        ranged.join(F.broadcast(firsts), "range").select(
            "source",
            "source_size",
            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), number.cast("int") + 1).alias("weight"),
            (F.col("source_size") * max_repeats).alias("most"),
        )
    )
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before_level = 0.0, -1.0
    while level != before_level:
        before_level = level
        full = F.col("most") <= F.col("weight") * level
        given, open_weight = weighted.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if open_weight:
            level = max(level, (total - given) / open_weight)
    return weighted.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mixture_cuts(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """One row per source: source_size, target, passes (whole passes through
    the source), cut, the last (key, doc_id, size) taken in the pass after them,
    null if none is, and part, the words taken of that last document."""
    rows = materialize(docs.select("source", _place(seed).alias("at")))
    sizes = rows.groupBy("source").agg(F.sum("at.size").alias("source_size"), F.count("*").alias("rows"))
    sizes = materialize(sizes)
    targets = source_targets(sizes.drop("rows"), weights, share, max_repeats)
    largest = sizes.agg(F.max("rows")).first()[0] or 0
    ranges = -(-largest // RANGE_ROWS) or 1
    # Keys are spread evenly over 64 bits, so equal ranges of keys hold about equally many documents.
    rows = rows.withColumn("range", F.floor((F.col("at.key") / 2.0**64 + 0.5) * ranges))

    def keyed(table: DataFrame) -> DataFrame:
        return table.withColumn("source", F.struct("source"))  # a struct keeps null sources together in joins

    below = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "range").agg(F.sum("at.size").alias("sum"))
    sums = sums.select("source", "range", F.coalesce(F.sum("sum").over(below), F.lit(0)).alias("below"))
    budgets = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    budgets = budgets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    sums = materialize(keyed(sums).join(keyed(budgets).select("source", "rest"), "source"))
    upto = Window.partitionBy("source", "range").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = keyed(rows).withColumn("upto", F.sum("at.size").over(upto))
    left = F.round(F.col("rest")).cast("long") - F.col("below") - F.col("upto") + F.col("at.size")
    taken = running.join(sums, ["source", "range"]).withColumn("part", F.least(left, F.col("at.size"))).where("part > 0")
    cuts = taken.groupBy("source").agg(F.max(F.struct("at", "part")).alias("last"))
    cuts = cuts.select("source", F.col("last.at").alias("cut"), F.col("last.part").alias("part"))
    return materialize(keyed(budgets).drop("rest").join(cuts, "source", "left").withColumn("source", F.col("source.source")))


def _place(seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("key"), F.col("doc_id").cast("string").alias("id"), word_count().alias("size")
    )


def with_shares(docs: DataFrame, cuts: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with _size (its words), _source_size, _target, _passes (how
    often the mix takes the whole document) and _part (the words that it takes
    in the pass after them)."""
    cuts = cuts.select(*[F.col(c).alias(f"_{c}") for c in cuts.columns])
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    part = F.when(F.col("_at") < F.col("_cut"), F.col("_at.size")).when(F.col("_at") == F.col("_cut"), F.col("_part"))
    rows = docs.withColumn("_at", _place(seed)).join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    return rows.select(
        *docs.columns,
        F.col("_at.size").alias("_size"),
        "_source_size",
        "_target",
        "_passes",
        F.coalesce(part, F.lit(0)).alias("_part"),
    )


def source_mixture(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text, source): doc_id, size
    (words), source_size, target (words the mix wants of its source) and
    taken (words the mix takes of it, repeats counted).

    A null source is a source of its own, the last in order; a null text has
    no words. Rows repeated with id and size share one place in the order and
    are taken alike. The result depends on the rows alone."""
    docs = docs.select("doc_id", "text", "source")
    return with_shares(docs, mixture_cuts(docs)).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_passes") + F.col("_part")).alias("taken"),
    )


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its ``count``-th word."""
    solid = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    rest = F.element_at(F.split(solid, r"[\x20\x09-\x0D]+", (count + 1).cast("int")), -1)
    return F.regexp_replace(F.left(solid, F.length(solid) - F.length(rest)), r"[\x20\x09-\x0D]+$", "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it.
    The last document of a source's budget comes shortened to the words that
    were left; n_chars, where there is one, follows."""
    rows = with_shares(docs, mixture_cuts(docs))
    rows = rows.withColumn("_turns", F.col("_passes") + (F.col("_part") > 0).cast("long")).where("_turns > 0")
    rows = rows.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_turns").cast("int"))))
    short = (F.col("_turn") > F.col("_passes")) & (F.col("_part") < F.col("_size"))
    rows = rows.withColumn("text", F.when(short, first_words(F.col("text"), F.col("_part"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(short, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)
