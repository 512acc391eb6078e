"""Hard negatives: rows of another label that an anchor scores nearly as high
as one of its own.

Every vector is stored with a one-bit code: rotate it by a fixed random
rotation and keep the signs. The code is itself a direction b, and its alignment
a with the vector is stored beside it. For an anchor q, bit counts give t, the
product of b and q. What the code leaves out of the vector is orthogonal to b, so by
Cauchy-Schwarz the score lies within

    |x| * (a * t  +/-  sqrt(1 - a^2) * sqrt(|q|^2 - t^2)).

That interval holds always, not just probably. Pairs whose interval can't reach
the scores still wanted are dropped; the others get their exact integer score.

Anchors are dealt with in chunks of bounded size, which are sent to all tasks;
rows stay where they are and each task returns only the best few for every
anchor. So a vector or label that a third of all rows share costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.sources.store import materialize

#: Components count in steps of 1 / SCALE.
SCALE = 256
#: Larger components don't take part: sums of their products could leave 64 bits.
LARGEST = 2.0**22
#: Bytes of the anchors that are sent to the tasks at once.
CHUNK_BYTES = 16 << 20
#: Bits for the rotated components of an anchor.
PLANES = 4
ANCHOR_ROWS, BLOCK_ROWS = 512, 2048

_CODED = "vec_id long, label long, vector binary, code binary, size double, alignment double"


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def words(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans packed into 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _coded(width: int):
    """Vectors as integers, with code, length and alignment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((len(batch), max(width, 1)))
            if width:
                values[:] = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            vectors = np.floor(SCALE * values)
            turned = vectors @ rotation(vectors.shape[1])
            size = np.linalg.norm(turned, axis=1)
            along = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
            columns = {
                "vec_id": batch.column("vec_id"),
                "label": batch.column("label"),
                "vector": [v.tobytes() for v in vectors.astype("<i4")],
                "code": [c.tobytes() for c in words(turned > 0)],
                "size": size,
                "alignment": np.minimum(along / np.maximum(size, 1e-300), 1.0),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


@dataclass
class Vectors:
    """Coded rows as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    alignments: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Vectors":
        def matrix(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(len(batch.column(name)), -1)

        plain = [batch.column(c).to_numpy() for c in ("vec_id", "label", "size", "alignment")]
        return cls(plain[0], plain[1], matrix("vector", "<i4").astype(np.int64), matrix("code", np.uint64), plain[2], plain[3])

    def __getitem__(self, rows) -> "Vectors":
        return Vectors(*(getattr(self, name)[rows] for name in self.__dataclass_fields__))

    def __len__(self) -> int:
        return len(self.ids)


class Anchors:
    """Anchors with their rotated components cut into bit planes."""

    def __init__(self, rows: Vectors):
        self.rows = rows
        turned = rows.vectors @ rotation(rows.vectors.shape[1])
        self.low = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.low, 1e-9) / (2**PLANES - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [words((levels >> j) & 1 == 1) for j in range(PLANES)]
        near = self.low[:, None] + self.step[:, None] * levels
        self.total = near.sum(axis=1)
        self.error = np.abs(turned - near).sum(axis=1) / np.sqrt(turned.shape[1])

    def bounds(self, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score each pair can have."""
        ones = np.bitwise_count(rows.codes).sum(axis=1, dtype=np.int64)
        found = np.zeros((len(self.rows), len(rows)))
        for j, plane in enumerate(self.planes):
            for w in range(rows.codes.shape[1]):
                found += np.bitwise_count(plane[:, w, None] & rows.codes[None, :, w]) * float(2**j)
        signed = 2 * (self.low[:, None] * ones + self.step[:, None] * found) - self.total[:, None]
        along = signed / np.sqrt(rows.vectors.shape[1])
        error, length = self.error[:, None], self.rows.sizes[:, None]
        beside = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - error, 0) ** 2, 0))
        middle = rows.sizes * rows.alignments * along
        # One more than the sum needs, for what floating point rounds away.
        reach = rows.sizes * (rows.alignments * error + np.sqrt(1 - rows.alignments**2) * beside)
        reach += 1 + 1e-9 * rows.sizes * length
        return middle - reach, middle + reach


def scores(anchors: Vectors, rows: Vectors, a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """The exact scores of the pairs (a, r)."""
    if 8 * len(a) < len(anchors) * len(rows):
        return np.einsum("ij,ij->i", anchors.vectors[a], rows.vectors[r])
    if anchors.sizes.max() * rows.sizes.max() < 2.0**52:  # doubles hold every partial sum
        return (anchors.vectors.astype(float) @ rows.vectors.astype(float).T)[a, r].astype(np.int64)
    return (anchors.vectors @ rows.vectors.T)[a, r]


class Best:
    """The highest scores of each group, ties by smaller id; copies count once."""

    def __init__(self, groups: int, count: int):
        self.count = count
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        #: What a further row must beat once a group is full.
        self.least = np.full(groups, np.iinfo(np.int64).min)
        self.least_id = np.full(groups, np.iinfo(np.int64).max)

    def add(self, group: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        least = self.least[group]
        use = (score > least) | ((score == least) & (id_ < self.least_id[group]))
        if not use.any():
            return
        group, score, id_ = (np.concatenate([old, new[use]]) for old, new in
                             ((self.group, group), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, group))
        group, score, id_ = group[order], score[order], id_[order]
        fresh = np.ones(len(group), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (id_[1:] != id_[:-1])
        group, score, id_ = group[fresh], score[fresh], id_[fresh]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        full = rank == self.count - 1
        self.least[group[full]], self.least_id[group[full]] = score[full], id_[full]
        keep = rank < self.count
        self.group, self.score, self.id = group[keep], score[keep], id_[keep]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Vectors]:
    """Small blocks first: they already give bounds that rule out most rows."""
    size = 64
    for batch in batches:
        rows, at = Vectors.of(batch), 0
        while at < len(rows):
            yield rows[at : at + size]
            at, size = at + size, min(2 * size, BLOCK_ROWS)


_FOUND = pa.schema([(name, pa.int64()) for name in ("group", "score", "id")])


def _positives(sent, count: int):
    """The best rows of each anchor's own label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Vectors = sent.value
        best = Best(len(anchors), count)
        own = {label: np.flatnonzero(anchors.labels == label) for label in np.unique(anchors.labels)}
        pieces = [
            (label, at[i : i + ANCHOR_ROWS], Anchors(anchors[at[i : i + ANCHOR_ROWS]]))
            for label, at in own.items()
            for i in range(0, len(at), ANCHOR_ROWS)
        ]
        for block in _blocks(batches):
            alike = {label: block[block.labels == label] for label in np.unique(block.labels)}
            for label, at, part in pieces:
                rows = alike.get(label)
                if rows is None:
                    continue
                _, most = part.bounds(rows)
                a, r = np.nonzero((most >= best.least[at][:, None]) & (anchors.ids[at][:, None] != rows.ids))
                best.add(at[a], scores(part.rows, rows, a, r), rows.ids[r])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.group, best.score, best.id)], schema=_FOUND)

    return run


def _negatives(sent, wanted, count: int, low: int, high: int):
    """The best rows of other labels within reach of each positive. ``wanted``
    holds a row of positive scores per anchor, the least number where one has fewer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, positives = sent.value, wanted.value
        each = positives.shape[1]
        best = Best(positives.size, count)
        none = positives == np.iinfo(np.int64).min
        top = np.where(none, -np.inf, positives * (high / 100)).max(axis=1)
        floor = np.where(none, np.inf, positives * (low / 100))
        pieces = [(i, Anchors(anchors[i : i + ANCHOR_ROWS])) for i in range(0, len(anchors), ANCHOR_ROWS)]
        for block in _blocks(batches):
            for start, part in pieces:
                at = slice(start, start + len(part.rows))
                least, most = part.bounds(block)
                needed = np.maximum(floor[at], best.least.reshape(-1, each)[at]).min(axis=1)
                # A little room, since the limits are rounded.
                near = (most >= needed[:, None] - 1) & (least <= top[at][:, None] + 1)
                a, r = np.nonzero(near & (part.rows.labels[:, None] != block.labels))
                score = scores(part.rows, block, a, r)
                for j in range(each):
                    p = positives[at][a, j]
                    fits = ~none[at][a, j]
                    p = np.where(fits, p, 0)
                    fits &= (low * p <= 100 * score) & (100 * score <= high * p)
                    best.add((start + a[fits]) * each + j, score[fits], block.ids[r[fits]])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.group, best.score, best.id)], schema=_FOUND)

    return run


def _merged(found: DataFrame, count: int) -> DataFrame:
    """The best of what all tasks found: group, score, id and rank."""
    order = Window.partitionBy("group").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels.

    ``vectors`` has vec_id, label and embedding; the rows that ``anchors`` holds
    for are the anchors. A score is the inner product of the components in whole
    steps of 1/256. An anchor's positives are the ``positives`` highest scoring
    rows of its label with another vec_id. A negative has another label and a
    score of ``low`` to ``high`` percent of the positive's; the highest
    ``negatives`` are returned. Smaller vec_ids win ties, and all rows are used
    if there are fewer.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Rows take no part if vec_id, label, the embedding or a
    component is null, or a component is not finite or not below 2^22 in size.
    Vectors are compared only with vectors of the same length. Repeated rows
    count once. Other columns are not read.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # false for NaN
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(usable)
    rows = rows.withColumn("_anchor", F.coalesce(anchors, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), "_anchor")
    out = None
    for (width,) in rows.select(F.size("embedding")).distinct().collect():
        same = rows.where(F.size("embedding") == width)
        plain = ["vec_id", "label", "embedding"]
        coded = materialize(same.select(*plain).mapInArrow(_coded(width), _CODED))
        asked = materialize(same.where("_anchor").select(*plain).distinct().mapInArrow(_coded(width), _CODED))
        chunks = 1 + asked.count() * (5 * width + 64) // CHUNK_BYTES
        for chunk in range(chunks):
            part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).toArrow()
            if len(part):
                found = _chunk(spark, coded, Vectors.of(part), positives, negatives, low, high)
                out = found if out is None else out.unionByName(found)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame([], schema) if out is None else out


def _chunk(spark, coded: DataFrame, anchors: Vectors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The hard negatives of one chunk of anchors."""
    sent = spark.sparkContext.broadcast(anchors)
    schema = "group long, score long, id long"
    own = _merged(coded.mapInArrow(_positives(sent, positives), schema), positives).toArrow()  # a few per anchor of the chunk
    group, place = own.column("group").to_numpy(), own.column("rank").to_numpy() - 1
    score = np.full((len(anchors), positives), np.iinfo(np.int64).min)
    score[group, place] = own.column("score").to_numpy()
    found = coded.mapInArrow(_negatives(sent, spark.sparkContext.broadcast(score), negatives, low, high), schema)
    names = pa.table(
        {
            "group": group * positives + place,
            "anchor_id": anchors.ids[group],
            "positive_id": own.column("id"),
            "positive_score": own.column("score"),
        }
    )
    named = spark.createDataFrame(names)
    best = _merged(found, negatives).join(named, "group")
    return materialize(
        best.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )
