"""From a table of documents to token ids for training, in five stages.

Every stage takes the documents that the one before it kept. ``run`` writes
each stage's result as Parquet beside the checkpoints and reads it again, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orbitlake.llm import exact_duplicates, mixing, near_duplicates, pieces, quality
from orbitlake.llm.membership import with_plain_names
from orbitlake.sources.store import new_workspace

#: Words of a shingle for near copies.
SHINGLE_WORDS = 5


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier finds good. Texts without words
    stay if most documents do."""
    return with_plain_names(lambda rows: quality.quality(rows).where("good"), docs, "text")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id. Null texts
    count as empty; a row without doc_id gives way to any with one."""
    return with_plain_names(exact_duplicates.without_duplicates, docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingle sets are 80 % alike, the one with
    the smallest doc_id. Rows without doc_id or without words stay."""
    operator = partial(near_duplicates.without_near_duplicates, words=SHINGLE_WORDS)
    return with_plain_names(operator, docs, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source at its target weight: documents repeat, and the last one of a
    source's budget is cut. A null source counts as one. A text without words comes
    once for each time that the mix goes through its whole source."""
    return with_plain_names(mixing.mixed_documents, docs, "doc_id", "text", "source", "n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with token_ids and n_tokens; text is what the ids decode to."""
    rest = [c for c in docs.columns if c != "text"]
    return pieces.encoded(docs, keep=rest).withColumnRenamed("decoded", "text")


STAGES = [
    ("quality", drop_low_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the mix made from the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
