"""The prefix trie of conversations: which openings do many of them share?

A node is a sequence of first turns, from the root without any. The members of
a node are neighbours once conversations are sorted by their turns, and two
neighbours' longest common prefix (LCP) tells how far they go together. So a
node is an interval of the sorted order in which no LCP is shorter than its
depth. A sparse table holds the least LCP of every run of 1, 2, 4, ... rows;
each prefix finds the left and right end of its interval by binary search in
it, on its own, so one numpy pass does all prefixes of a block.

Blocks are slices of the sorted table of bounded size. A prefix whose interval
reaches the edge of a block is open: its parts from all blocks are summed. An
opening that a third of all conversations share is thus summed up within each
block first and moves as one row per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.sources.store import materialize

#: Bytes of the code of one turn: a digest, equal only for equal role and text.
CODE = 16
#: Turns of a block; a longer conversation is a block of its own.
BLOCK_TURNS = 200_000
NO_ENDS = hashlib.sha256().digest()

#: One node as one block sees it. ``node`` numbers the nodes of a block and
#: ``parent`` is such a number; ``key`` names an open node in every block.
_PARTS = pa.schema(
    [("block", pa.int64()), ("node", pa.int32()), ("depth", pa.int64()), ("key", pa.binary()), ("parent", pa.int32())]
    + [("open", pa.bool_()), ("parent_open", pa.bool_()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.binary()), ("first_end", pa.int64()), ("end_ids", pa.string())]
)
_ENDS = pa.schema([("key", pa.binary()), ("ends", pa.binary())])
_SPARK = {"int64": "long", "int32": "int", "binary": "binary", "bool": "boolean", "string": "string"}
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, ``codes`` (the codes of its turns in
    order, joined) and ``sizes`` (the UTF-8 bytes of their texts).

    Text is reduced to codes before any row moves, so a conversation travels as
    24 bytes per turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length of the role keeps ("a", "bc") and ("ab", "c") apart.
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    coded = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.struct(F.col("turn"), code.alias("code"), F.octet_length(text).cast("long").alias("size")).alias("t"),
    )
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
        coded = coded.unionByName(ids, allowMissingColumns=True)
    # Nulls sort first; collect_list leaves out the null of a conversation without turns.
    rows = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    joined = F.unhex(F.array_join(F.transform("t", lambda x: F.hex(x["code"])), ""))
    return rows.select("conv_id", joined.alias("codes"), F.transform("t", lambda x: x["size"]).alias("sizes"))


def common_turns(a: Column, b: Column) -> Column:
    """How many leading codes two sequences share."""
    places = F.sequence(F.lit(0), (F.least(F.octet_length(a), F.octet_length(b)) / CODE).cast("int"))
    codes = [lambda i, x=x: F.substring(x, i * CODE + 1, F.lit(CODE)) for x in (a, b)]
    differ = F.filter(places, lambda i: codes[0](i) != codes[1](i))
    return F.coalesce(F.get(differ, 0), F.array_max(places))


def edges_of_parts(ordered: DataFrame) -> dict[int, int]:
    """For each part of the sorted table but the first that has rows, the LCP
    of its first row and the row before it: one number per part."""
    part = F.spark_partition_id()
    ends = ordered.groupBy(part.alias("part")).agg(F.min("codes").alias("low"), F.max("codes").alias("high"))
    before = ends.select("part", "low", F.lag("high").over(Window.orderBy("part")).alias("before"))
    found = before.where("before IS NOT NULL").select("part", common_turns(F.col("low"), F.col("before")).alias("lcp"))
    return {row["part"]: row["lcp"] for row in found.collect()}


class LeastLcp:
    """The least LCP between rows of a block, for any two rows at once."""

    def __init__(self, lcp: np.ndarray):
        """``lcp[i]`` belongs to rows i - 1 and i; lcp[0] is not read."""
        self.levels = [lcp.copy()]
        while 2 ** len(self.levels) <= len(lcp):
            last, step = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def right(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last row that shares ``depth`` turns with row ``at``."""
        at, rows = at.copy(), len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            fits = at + 2**k < rows
            level = self.levels[k]
            fits &= level[np.minimum(at + 1, len(level) - 1)] >= depth
            at += fits * 2**k
        return at

    def left(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first row that shares ``depth`` turns with row ``at``."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            fits = at >= 2**k
            fits &= self.levels[k][np.maximum(at - 2**k + 1, 0)] >= depth
            at -= fits * 2**k
        return at


def lowest(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least of ``values[left..right]`` for many ranges, by a sparse table."""
    level = np.frexp(right - left + 1)[1] - 1
    out, table = np.empty(len(left), np.int64), values
    for k in range(int(level.max(initial=0)) + 1):
        if k:
            table = np.minimum(table[: -(2 ** (k - 1))], table[2 ** (k - 1) :])
        use = level == k
        out[use] = np.minimum(table[left[use]], table[right[use] - 2**k + 1])
    return out


def shared(a: bytes, b: bytes) -> int:
    """How many leading codes two sequences share."""
    size = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return (int(differ.argmax()) if differ.any() else size) // CODE


def block_nodes(ids: np.ndarray, codes: list[bytes], sizes: list[np.ndarray], before: int, after: int) -> dict:
    """The nodes of one sorted block, as columns.

    ``before`` and ``after`` are the LCPs with the rows around the block, -1 at
    the ends of the table. Open nodes hold the part of their sums that falls in
    this block.
    """
    rows = len(ids)
    length = np.array([len(c) // CODE for c in codes])
    lcp = np.array([before] + [shared(a, b) for a, b in zip(codes, codes[1:])])
    table = LeastLcp(lcp)
    # Bytes of the turns before each place; each row starts from zero.
    start = np.concatenate([[0], np.cumsum(length)])
    spent = np.concatenate([[0], np.cumsum(np.concatenate(sizes) if rows else [])]).astype(np.int64)

    def upto(row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return spent[start[row] + turns] - spent[start[row]]

    # Every prefix where it first occurs; the first row has those that continue, too.
    known = lcp.copy()
    known[0] = -1
    own = length - known
    first = np.concatenate([[0], np.cumsum(own)])
    row = np.repeat(np.arange(rows), own)
    depth = np.arange(first[-1]) - first[row] + known[row] + 1
    last = table.right(row, depth)

    everyone = np.arange(rows)
    total = upto(everyone, length)
    fresh = total - upto(everyone, np.maximum(lcp, 0))
    follows = np.append(lcp[1:], after)
    sums = {name: np.concatenate([[0], np.cumsum(v)]) for name, v in
            {"total": total, "fresh": fresh, "leaf": follows < length}.items()}

    def over(name: str, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return sums[name][b + 1] - sums[name][a]

    continued = (row == 0) & (depth <= before)
    above = upto(row, np.maximum(depth - 1, 0))
    whole = over("total", row, last) - (last - row + 1) * above
    distinct = np.where(continued, over("fresh", row, last), total[row] - above + over("fresh", row + 1, last))

    # A new prefix is a child of the one before it: in the same row, or for the
    # first of a row where the row leaves its neighbour.
    parent = np.arange(len(row)) - 1
    joins = np.flatnonzero((own > 0) & (everyone > 0))
    home = table.left(joins, lcp[joins])
    parent[first[joins]] = first[home] + lcp[joins] - known[home] - 1
    children = ((depth < length[row]) & (depth >= lcp[row])).astype(np.int64)
    children += np.bincount(parent[first[joins]], minlength=len(row))
    open_ = continued | ((last == rows - 1) & (depth <= after))
    smallest = lowest(ids, row, last)

    # Equal conversations are neighbours in the order of their ids.
    ends: list[bytes | None] = [None] * len(row)
    first_end, end_ids, key = [None] * len(row), [None] * len(row), [None] * len(row)
    again = (lcp == length) & (np.append(-1, length[:-1]) == length)
    again[0] = False
    groups = np.flatnonzero(~again)
    for a, b in zip(groups, np.append(groups[1:], rows)):
        node = first[a] + length[a] - known[a] - 1
        text = ",".join(map(str, ids[a:b].tolist()))
        if open_[node]:
            first_end[node], end_ids[node] = int(ids[a]), text
        else:
            ends[node] = hashlib.sha256(text.encode()).digest()
    for r in {0, rows - 1} if rows else ():
        running = hashlib.md5()
        for d in range(int(max(before if r == 0 else -1, after if r == rows - 1 else -1)) + 1):
            if d:
                running.update(codes[r][(d - 1) * CODE : d * CODE])
            at = int(table.left(np.array([r]), np.array([d]))[0])
            key[first[at] + d - known[at] - 1] = running.digest()
    return {
        "node": np.arange(len(row), dtype=np.int32),
        "depth": depth,
        "key": key,
        "parent": parent.astype(np.int32),
        "open": open_,
        "parent_open": open_[parent] & (depth > 0),
        "conv_id": smallest,
        "parent_conv_id": pa.array(smallest[parent], mask=depth == 0),
        "n_convs": last - row + 1,
        "n_children": children,
        "n_leaves": over("leaf", row, last),
        "saved_tokens": whole - distinct,
        "ends": ends,
        "first_end": first_end,
        "end_ids": end_ids,
    }


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], list[np.ndarray]]]:
    """Slices of about BLOCK_TURNS turns, with one row at least."""
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        codes = batch.column("codes").to_pylist()
        sizes = batch.column("sizes")
        offsets = sizes.offsets.to_numpy()
        flat = sizes.values.to_numpy(zero_copy_only=False)
        at = 0
        while at < len(ids):
            upto = int(np.searchsorted(offsets, offsets[at] + BLOCK_TURNS, side="right")) - 1
            upto = min(len(ids), max(at + 1, upto))
            yield ids[at:upto], codes[at:upto], [flat[offsets[i] : offsets[i + 1]] for i in range(at, upto)]
            at = upto


def _nodes_of_part(edges: dict[int, int]):
    """The nodes of each part of the sorted table, block by block."""
    later = sorted(edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        after_part = next((edges[p] for p in later if p > part), -1)
        held, before, number = None, edges.get(part, -1), 0
        for block in _blocks(batches):
            if held is not None:
                between = shared(held[1][-1], block[1][0])
                yield as_batch(held, before, between, part, number)
                before, number = between, number + 1
            held = block
        if held is not None:
            yield as_batch(held, before, after_part, part, number)

    def as_batch(block, before: int, after: int, part: int, number: int) -> pa.RecordBatch:
        columns = block_nodes(*block, before, after)
        name = np.full(len(columns["node"]), (part << 32) + number)
        return pa.RecordBatch.from_pydict({"block": name, **columns}, schema=_PARTS)

    return run


def _ends_hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of the ids of each key, whose rows come in order: however many
    conversations are equal, only one piece of their ids is held at a time."""
    now, running = None, None
    for batch in batches:
        done: dict[bytes, bytes] = {}
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("end_ids").to_pylist()):
            if key == now:
                running.update(b",")
            else:
                if now is not None:
                    done[now] = running.digest()
                now, running = key, hashlib.sha256()
            running.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"key": list(done), "ends": list(done.values())}, schema=_ENDS)
    if now is not None:
        yield pa.RecordBatch.from_pydict({"key": [now], "ends": [running.digest()]}, schema=_ENDS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (conv_id, turn,
    role, text), the empty one included.

    ``conversations`` may name more conversations (conv_id), which then count
    without turns. Columns: conv_id, the smallest member; depth, its turns;
    parent_conv_id, the smallest member of the opening one turn shorter (null
    for the root); n_convs, members; n_children; n_leaves, nodes without
    children in its subtree; saved_tokens, over its subtree the bytes of a
    node's last text for every member but one; ends_sha256, the hash of the ids
    of the members that end here, joined by commas.

    Turns are in the order of ``turn``, null first. Turns with the same number
    are all kept, in an order that depends only on what they say. A null role or
    text counts as empty; rows without conv_id take no part. Without any
    conversation there is no node. Other columns are not read.
    """
    sequences = turn_sequences(turns, conversations)
    ordered = materialize(sequences.repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id"))
    spark_schema = ", ".join(f"{f.name} {_SPARK[str(f.type)]}" for f in _PARTS)
    parts = materialize(ordered.mapInArrow(_nodes_of_part(edges_of_parts(ordered)), spark_schema))

    # An open prefix gets its smallest member from all blocks, and hands it to
    # its children, which look it up by block and number: no block is large.
    open_parts = parts.where("open")
    smallest = open_parts.groupBy("key").agg(F.min("conv_id").alias("smallest"))
    homes = open_parts.select("key", "block", F.col("node").alias("parent")).join(smallest, "key").drop("key")
    found = parts.where("parent_open").drop("parent_conv_id").join(homes, ["block", "parent"])
    nodes = parts.where("NOT parent_open").unionByName(found.withColumnRenamed("smallest", "parent_conv_id"))

    pieces = open_parts.where("end_ids IS NOT NULL").select("key", "first_end", "end_ids")
    ends = pieces.repartition("key").sortWithinPartitions("key", "first_end").mapInArrow(_ends_hashed, "key binary, ends binary")
    whole = nodes.where("open").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in SUMS],
    )
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends"]
    out = nodes.where("NOT open").select(*columns).unionByName(whole.join(ends, "key", "left").select(*columns))
    return out.select(*columns[:-1], F.lower(F.hex(F.coalesce("ends", F.lit(NO_ENDS)))).alias("ends_sha256"))
