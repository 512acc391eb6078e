"""Exact duplicates by progressive refinement.

Rows are grouped by text length; rows whose length occurs again are grouped
by length and a hash of the first characters; only rows whose pair occurs
again have their whole text hashed. Between the steps travels a bitmap of
fixed size (see ``membership``), so texts are read where they lie and never
shuffled. A coincidence in the bitmap costs one hash more and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.membership import bitmap, candidates, flagged
from orbitlake.sources.store import materialize

#: Characters that the second step hashes.
PREFIX_CHARS = 256


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest() -> Column:
    """SHA-256 of the text in UTF-8, as lowercase hex; null counts as empty."""
    return F.sha2(_text().cast("binary"), 256)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size) of every text that occurs more than
    once in ``docs`` (doc_id, text). keep_id is the largest doc_id, null if
    none of the rows has one."""
    length = F.length(_text())
    prefix = F.xxhash64(F.substring(_text(), 1, PREFIX_CHARS))
    rows = docs.select("doc_id", "text")

    def repeated(rows: DataFrame, **keys: Column) -> DataFrame:
        return rows.select(*[c.alias(k) for k, c in keys.items()]).groupBy(*keys).count().where("count > 1")

    lengths = bitmap(repeated(rows, length=length), "length")
    rows = candidates(rows, lengths, length)
    prefixes = bitmap(repeated(rows, length=length, prefix=prefix), "length", "prefix")
    rows = candidates(rows, prefixes, length, prefix)
    return materialize(
        rows.groupBy(digest().alias("text_sha256"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical; null counts as empty. The row
    with the largest doc_id stays. Of rows repeated with id and text, one
    stays. Rows without doc_id give way to any row with one. Other columns
    are ignored."""
    groups = duplicate_groups(docs)
    # Repeated rows are counted before the join and dealt out again after it.
    rows = docs.select("doc_id", digest().alias("text_sha256")).groupBy("doc_id", "text_sha256").count()
    rows = rows.join(groups, "text_sha256", "left").select(
        "*", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("turn")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("turn") == 1)).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns as they were.

    Rows that cannot be in a group pass straight through. The others are
    looked up by id and digest, so the copies of one text are spread out."""
    groups = duplicate_groups(docs)
    rows = docs.withColumn("_digest", digest())
    rows = flagged(rows, bitmap(groups, "text_sha256"), F.col("_digest"), flag="_maybe")
    dropped = (
        docs.select("doc_id", digest().alias("text_sha256"))
        .join(groups, "text_sha256")
        .where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    )
    maybe = (
        rows.where("_maybe")
        .join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha")), "left_anti")
        .dropDuplicates(["doc_id", "_digest"])
    )
    return rows.where("not _maybe").unionByName(maybe).select(*docs.columns)
