"""Near-duplicate documents by b-bit MinHash.

1. Each document becomes the set of its distinct shingles (four words unless
   told otherwise), and the set becomes 252 minima under random permutations. Six minima at a time
   hash to a band key; only the two lowest bits of every minimum are kept,
   packed into 64 bytes.
2. Equal sets collapse to one node, however many copies there are.
3. Nodes that share a band key form candidate clusters.
4. Inside a cluster, bit counts of packed signatures estimate similarity,
   corrected for the quarter of two-bit values that agree by chance. Pairs
   that may be similar enough are confirmed on their full shingle sets.
5. Confirmed links give components; each names its smallest id.

A cluster may hold any share of the table. It is cut into parts of bounded
size that all see the cluster's best connected node; whatever did not end up
with that node is then compared with every part. A task never holds more than
two parts, and emits at most one link per row.

Two sets of similarity 0.8 share no band with probability 3 in a million.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm import text_arrays as ta
from orbitlake.llm.components import connected_components
from orbitlake.llm.membership import bitmap, candidates, flagged
from orbitlake.sources.store import materialize

#: Words of a shingle, and the most that a caller may ask for.
WORDS, MOST_WORDS = 4, 16
BANDS, ROWS = 42, 6
#: Least similarity in hundredths: links need 100 * shared >= PERCENT * union.
PERCENT = 80
#: Pairs whose estimate is lower are not compared in full. The estimate's
#: standard deviation at 0.8 is 0.03, so the margin is about six of them.
LEAST_ESTIMATE = 0.6
#: Shingles that one part of a cluster may hold (a longer document is a part
#: by itself): about 16 MB of hashes and as much text.
PART_SHINGLES = 1_000_000
#: Rows of one part, since signatures are compared all with all.
PART_ROWS = 2_000

_SIZE = 256
_rng = np.random.default_rng(11)
_WORD_CODES = _rng.integers(1, 2**63, MOST_WORDS, dtype=np.uint64) | np.uint64(1)
_MULTIPLY = (_rng.integers(1, 2**32, _SIZE, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_ADD = _rng.integers(1, 2**32, _SIZE, dtype=np.uint64).astype(np.uint32)

_SKETCH = "doc_id long, n_shingles long, node long, bands array<long>, signature binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each row's shingles of ``size`` words. Rows
    of fewer words have one shingle, rows without words none."""
    for i, j in ta.slices(offsets):
        own = offsets[i : j + 1] - offsets[i]
        text = ta.lower_ascii(data[offsets[i] : offsets[j]])
        starts, ends, first = ta.word_spans(text, own)
        words = ta.span_hashes(text, starts, ends)
        runs = len(words) - size + 1
        joined = sum((words[k : k + runs] * _WORD_CODES[k] for k in range(size)), np.zeros(max(runs, 0), np.uint64))
        joined = ta.mix(joined)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= size:
                hashes = np.sort(joined[a : b - size + 1])
                yield hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
            else:
                short = (words[a:b] * _WORD_CODES[: b - a]).sum(keepdims=True, dtype=np.uint64)
                yield ta.mix(short + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64)


def minima(hashes: np.ndarray) -> np.ndarray:
    low = np.full(_SIZE, 0xFFFFFFFF, np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 256):
        np.minimum(low, (_MULTIPLY[:, None] * values[None, at : at + 256] + _ADD[:, None]).min(axis=1), out=low)
    return low


def packed(low: np.ndarray) -> np.ndarray:
    """The two lowest bits of each of the minima, four to a byte."""
    bits = (low & 3).astype(np.uint8).reshape(*low.shape[:-1], -1, 4)
    return bits[..., 0] | bits[..., 1] << 2 | bits[..., 2] << 4 | bits[..., 3] << 6


def estimates(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of packed signature ``one`` (8 words of 64 bits) to each of
    ``many``. Unrelated two-bit values agree in one of four cases."""
    differ = one ^ many
    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    agree = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / _SIZE
    return (agree - 0.25) / 0.75


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    band_codes = np.random.default_rng(12).integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)
    band_numbers = np.arange(BANDS, dtype=np.uint64)
    for batch in ta.released(batches):
        sizes, nodes, lows = [], [], []
        for hashes in shingle_sets(*ta.utf8(batch.column(1)), words):
            sizes.append(len(hashes))
            nodes.append(ta.mix(hashes * np.uint64(len(hashes) | 1)).sum(dtype=np.uint64))
            lows.append(minima(hashes))
        if not sizes:
            continue
        low = np.stack(lows)
        rows = low[:, : BANDS * ROWS].reshape(len(low), BANDS, ROWS).astype(np.uint64)
        keys = ta.mix((rows * band_codes).sum(axis=2, dtype=np.uint64) + band_numbers)
        signatures = packed(low).tobytes()
        width = _SIZE // 4
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(nodes, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(
                    np.arange(0, len(low) * BANDS + 1, BANDS, dtype=np.int32), pa.array(keys.view(np.int64).ravel())
                ),
                pa.array([signatures[i : i + width] for i in range(0, len(signatures), width)], pa.binary()),
            ],
            ["doc_id", "n_shingles", "node", "bands", "signature"],
        )


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per document: its shingle count, node (hash of its set), band
    keys and packed signature."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        functools.partial(_sketch, words=words), _SKETCH
    )


def forest(sets: list[np.ndarray], signatures: np.ndarray, asks: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all rows which are connected by pairs of sufficient
    similarity with at least one row of ``asks``. Pairs already connected are
    not compared again."""
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(int(ids.max()) + 1, np.int32)
    root, links = np.arange(len(sets)), []
    done = np.zeros(len(sets), bool)
    for i in np.flatnonzero(asks):
        done[i] = True
        near = np.flatnonzero((root != root[i]) & ~done)
        near = near[estimates(signatures[i], signatures[near]) >= LEAST_ESTIMATE]
        if not len(near):
            continue
        own = ids[bounds[i] : bounds[i + 1]]
        marked[own] = 1
        for j in near:
            if root[j] == root[i]:
                continue
            shared = int(marked[ids[bounds[j] : bounds[j + 1]]].sum())
            if 100 * shared >= PERCENT * (sizes[i] + sizes[j] - shared):
                root[root == root[j]] = root[i]
                links.append((i, j))
        marked[own] = 0
    return links


def _links(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Rows (part, asks, node, signature, text), sorted by part and with the
    best connected node first, to links between nodes."""

    def linked(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        nodes = table.column("node").to_numpy()
        sets = list(shingle_sets(*ta.utf8(table.column("text")), words))
        own = np.array([ta.mix(s * np.uint64(len(s) | 1)).sum(dtype=np.uint64) for s in sets]).view(np.int64)
        # An id may stand on several rows; only the row that the node was made from counts.
        fits = np.flatnonzero(own == nodes)
        fits = fits[np.sort(np.unique(nodes[fits], return_index=True)[1])]
        links = []
        if len(fits) > 1:
            signatures = np.frombuffer(b"".join(table.column("signature").take(fits).to_pylist()), np.uint64)
            asks = table.column("asks").to_numpy()[fits]
            links = forest([sets[i] for i in fits], signatures.reshape(len(fits), -1), asks)
        ends = nodes[fits[np.array(links, np.int64).reshape(-1, 2)]] if links else np.zeros((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    held, part = [], None
    for batch in ta.released(batches):
        parts = batch.column(0).to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(parts[1:] != parts[:-1]) + 1, [len(parts)]))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                if held and parts[a] != part:
                    yield linked(held)
                    held = []
                part = parts[a]
                held.append(batch.slice(a, b - a))
    if held:
        yield linked(held)


def _compare(rows: DataFrame, words: int) -> DataFrame:
    rows = rows.repartition("part").sortWithinPartitions("part", F.desc("lead"), "node")
    return rows.select("part", "asks", "node", "signature", "text").mapInArrow(functools.partial(_links, words=words), "a long, b long")


def similar_links(docs: DataFrame, found: DataFrame, words: int = WORDS) -> DataFrame:
    """Links (a, b) between the nodes of ``found`` (made by ``sketches`` from
    ``docs``) that connect every two nodes which similar pairs connect."""
    nodes = materialize(
        found.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = materialize(
        members.groupBy("band").agg(F.count("*").alias("size"), F.min("node").alias("low")).where("size > 1")
    )
    near = materialize(members.join(shared, "band").groupBy("node", "low").agg(F.sum("size").alias("weight")))
    clusters = connected_components(near.select(F.col("node").alias("a"), F.col("low").alias("b")))
    placed = (
        near.groupBy("node").agg(F.sum("weight").alias("weight"))
        .join(clusters, "node")
        .join(nodes.select("node", "doc_id", "n", "signature"), "node")
    )
    sizes = placed.groupBy("root").agg(
        F.greatest(F.ceil(F.sum("n") / PART_SHINGLES), F.ceil(F.count("*") / PART_ROWS)).cast("int").alias("parts"),
        F.max(F.struct("weight", "node")).getField("node").alias("lead_node"),
    )
    placed = materialize(placed.join(sizes, "root").withColumn("lead", F.col("node") == F.col("lead_node")))

    wanted = placed.where("doc_id is not null")
    texts = candidates(docs.select(F.col("doc_id").cast("long"), "text"), bitmap(wanted, "doc_id"), F.col("doc_id").cast("long"))
    texts = materialize(
        wanted.join(texts, "doc_id").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    )
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    first = _compare(
        texts.withColumn("own", F.explode(F.when(F.col("lead"), everywhere).otherwise(F.array("own"))))
        .withColumn("part", F.xxhash64("root", "own"))
        .withColumn("asks", F.lit(True)),
        words,
    )
    first = materialize(first)

    # Clusters of several parts: what is not linked with the lead, against every part.
    large = texts.where("parts > 1")
    joined = connected_components(first)
    placed = large.join(joined.withColumnRenamed("root", "class"), "node", "left").withColumn(
        "class", F.coalesce("class", "node")
    )
    main = placed.where("lead").select("root", F.col("class").alias("main"))
    rest = placed.join(main, "root").where("class != main").drop("class", "main")
    packs = rest.groupBy("root").agg(
        F.greatest(F.ceil(F.sum("n") / PART_SHINGLES), F.ceil(F.count("*") / PART_ROWS)).cast("int").alias("packs")
    )
    packs = materialize(packs)
    rest = rest.join(packs, "root").withColumn("pack", F.pmod(F.xxhash64("node", F.lit(1)), F.col("packs")).cast("int"))
    asking = rest.withColumn("own", F.explode(everywhere)).withColumn("asks", F.lit(True))
    asked = (
        large.join(packs, "root")
        .withColumn("pack", F.explode(F.sequence(F.lit(0), F.col("packs") - 1)))
        .withColumn("asks", F.lit(False))
    )
    second = _compare(asking.unionByName(asked).withColumn("part", F.xxhash64("root", "own", "pack")), words)
    return first.union(second)


def near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to, its own included)
    and kept (whether it is that document).

    Words are runs without ASCII white space, with A-Z in lower case. A null,
    empty or blank text has no shingles and no links. Rows with equal sets
    are linked. A row without doc_id keeps a null component unless its set
    equals another's, and is never kept. Other columns are ignored.
    """
    found = materialize(sketches(docs, words))
    links = similar_links(docs, found, words)
    roots = connected_components(links)
    classes = (
        found.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("low"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lowest = classes.groupBy("root").agg(F.min("low").alias("component_id"))
    classes = materialize(classes.join(lowest, "root").select("node", "component_id"))
    out = found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return out.join(classes, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns
    as they were. Rows without doc_id stay, and so do texts without words."""
    dropped = near_duplicates(docs, words).where("not kept and doc_id is not null").select("doc_id").distinct()
    dropped = materialize(dropped)
    rows = flagged(docs, bitmap(dropped, "doc_id"), F.col("doc_id"), flag="_maybe")
    rest = rows.where("_maybe").join(dropped, "doc_id", "left_anti")
    return rows.where("not _maybe").unionByName(rest).select(*docs.columns)
