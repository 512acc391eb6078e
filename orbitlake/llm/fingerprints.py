"""Document fingerprints that are Merkle trees over paragraphs and sections.

A text is cut into lines (paragraphs), lines into short phrases (leaves).
A phrase ends after a word whose hash is even, a section ends after a
paragraph whose hash is divisible by 8: borders depend on the text around
them alone, so an edit moves no border elsewhere. Every node's hash is made
from its children's, up to the root. White space belongs to the phrase before
it, so trees are equal only for equal texts.

Written out, a fingerprint is the root (16 hex digits), a colon, and the
sections separated by ``/``, their paragraphs by ``.``, each the four-letter
codes of its phrases. Equal roots mean equal texts. Otherwise two trees are
compared from the top, entering only the branches that differ: this gives the
likeness of two texts, and the lines that an edit changed.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.llm import text_arrays as ta

_CHILD = np.uint64(0xD6E8FEB86659FD93)
_EMPTY = "0" * 16 + ":"


def _parents(children: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One hash for each run of child hashes; ``firsts`` starts every run."""
    sizes = np.diff(np.append(firsts, len(children)))
    place = np.arange(len(children)) - np.repeat(firsts, sizes)
    return ta.mix(np.add.reduceat(ta.mix(children + place.astype(np.uint64) * _CHILD), firsts) + sizes.astype(np.uint64))


@dataclass
class Trees:
    """The trees of several texts, level by level. ``parent`` of a phrase is its
    paragraph, that of a paragraph its section, that of a section its text."""

    texts: int
    phrases: np.ndarray
    paragraphs: np.ndarray
    sections: np.ndarray
    phrase_parent: np.ndarray
    paragraph_parent: np.ndarray
    section_parent: np.ndarray

    def window(self, start: int, stop: int) -> Trees:
        """The trees of texts ``start`` to ``stop``."""
        s = np.searchsorted(self.section_parent, (start, stop))
        p = np.searchsorted(self.paragraph_parent, s)
        w = np.searchsorted(self.phrase_parent, p)
        return Trees(
            stop - start, self.phrases[slice(*w)], self.paragraphs[slice(*p)], self.sections[slice(*s)],
            self.phrase_parent[slice(*w)] - p[0], self.paragraph_parent[slice(*p)] - s[0], self.section_parent[slice(*s)] - start,
        )


def _joined(parts: list[Trees]) -> Trees:
    texts, paragraphs, sections = (
        np.cumsum([0, *[n(t) for t in parts[:-1]]]) for n in (lambda t: t.texts, lambda t: len(t.paragraphs), lambda t: len(t.sections))
    )
    none = np.zeros(0, np.uint64)

    def level(name: str, shifts: np.ndarray | None = None) -> np.ndarray:
        found = [getattr(t, name) for t in parts]
        if shifts is None:
            return np.concatenate([none, *found])
        return np.concatenate([none.astype(np.int64), *[f + n for f, n in zip(found, shifts, strict=False)]])

    return Trees(
        sum(t.texts for t in parts), level("phrases"), level("paragraphs"), level("sections"),
        level("phrase_parent", paragraphs), level("paragraph_parent", sections), level("section_parent", texts),
    )


def fingerprints(texts: pa.Array) -> tuple[list[str], Trees]:
    """The fingerprint of each text, written out and as a tree."""
    data, offsets = ta.utf8(texts)
    written, trees = [], []
    for i, j in ta.slices(offsets):
        own = offsets[i : j + 1] - offsets[i]
        part = data[offsets[i] : offsets[j]]
        if not len(part):
            written += [_EMPTY] * (j - i)
            trees.append(Trees(j - i, *[np.zeros(0, np.uint64)] * 3, *[np.zeros(0, np.int64)] * 3))
            continue
        starts, ends, _ = ta.word_spans(part, own)
        last = ends[ta.span_hashes(part, starts, ends) & np.uint64(1) == 0]
        # A phrase begins at the word after the last one's white space.
        after = np.searchsorted(starts, last)
        begin = np.zeros(len(part) + 1, bool)
        begin[starts[after[after < len(starts)]]] = True
        lines = np.zeros(len(part) + 1, bool)
        lines[1:][part == 10] = True
        lines[own] = True
        begin |= lines
        leaves = np.flatnonzero(begin[:-1])
        hashes = ta.span_hashes(part, leaves, np.append(leaves[1:], len(part)))
        paragraphs = np.flatnonzero(lines[leaves])  # as numbers of leaves
        paragraph_hashes = _parents(hashes, paragraphs)
        rows = np.searchsorted(leaves[paragraphs], own)  # first paragraph of each text
        opens = np.zeros(len(paragraphs) + 1, bool)
        opens[1:] = paragraph_hashes & np.uint64(7) == 0
        opens[rows] = True
        sections = np.flatnonzero(opens[:-1])
        section_hashes = _parents(paragraph_hashes, sections)
        full = np.flatnonzero(np.diff(rows))
        roots = iter(_parents(section_hashes, np.searchsorted(sections, rows[full])).tolist())
        small = (hashes >> np.uint64(40)).astype("<u4")
        letters = base64.urlsafe_b64encode(small.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()).decode()
        bounds = [*(4 * paragraphs).tolist(), len(letters)]
        spelled = [letters[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        marks = np.where(opens[:-1], "/", ".").tolist()
        trees.append(
            Trees(
                j - i, hashes, paragraph_hashes, section_hashes,
                np.cumsum(lines[leaves]) - 1,
                np.cumsum(opens[:-1]) - 1,
                np.searchsorted(rows, sections, side="right") - 1,
            )
        )
        rows = rows.tolist()
        for k in range(j - i):
            a, b = rows[k], rows[k + 1]
            if a == b:
                written.append(_EMPTY)
            else:
                body = "".join([x for pair in zip(marks[a:b], spelled[a:b], strict=True) for x in pair])
                written.append(f"{next(roots):016x}:{body[1:]}")
    return written, _joined(trees)


def _unmatched(a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes of either side have no partner in the same row of the other.
    A hash that occurs twice needs two partners."""
    keys = np.concatenate((ta.mix(a + a_rows.astype(np.uint64) * _CHILD), ta.mix(b + b_rows.astype(np.uint64) * _CHILD)))
    own = np.arange(len(keys)) >= len(a)
    order = np.lexsort((own, keys))
    ranked, side = keys[order], own[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(keys)])
    sizes = np.diff(np.append(first, len(keys)))
    right = np.add.reduceat(side.astype(np.int64), first) if len(first) else sizes
    left = np.repeat(sizes - right, sizes)
    place = np.arange(len(keys)) - np.repeat(first, sizes)
    place = np.where(side, place - left, place)
    alone = np.zeros(len(keys), bool)
    alone[order] = place >= np.minimum(left, np.repeat(right, sizes))
    return alone[: len(a)], alone[len(a) :]


def differences(a: Trees, b: Trees) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Where the k-th text of ``a`` and the k-th of ``b`` differ: for each side, the
    numbers of its paragraphs and of its phrases without a partner.

    Whole sections are compared first, then the paragraphs of those that differ,
    then the phrases of those paragraphs. Equal branches are never entered."""
    sections = _unmatched(a.sections, a.section_parent, b.sections, b.section_parent)
    found = []
    below = [np.flatnonzero(s[t.paragraph_parent]) for s, t in zip(sections, (a, b), strict=True)]
    rows = [t.section_parent[t.paragraph_parent[p]] for p, t in zip(below, (a, b), strict=True)]
    alone = _unmatched(a.paragraphs[below[0]], rows[0], b.paragraphs[below[1]], rows[1])
    paragraphs = [p[m] for p, m in zip(below, alone, strict=True)]
    for own, t in zip(paragraphs, (a, b), strict=True):
        entered = np.zeros(len(t.paragraphs), bool)
        entered[own] = True
        found.append(np.flatnonzero(entered[t.phrase_parent]))
    rows = [t.section_parent[t.paragraph_parent[t.phrase_parent[w]]] for w, t in zip(found, (a, b), strict=True)]
    alone = _unmatched(a.phrases[found[0]], rows[0], b.phrases[found[1]], rows[1])
    return (paragraphs[0], found[0][alone[0]]), (paragraphs[1], found[1][alone[1]])


def likeness(a: Trees, b: Trees) -> np.ndarray:
    """For each pair of texts, the share of all their phrases that lie in equal
    branches: 1 for equal trees, and for two empty ones."""
    total, differ = np.zeros(a.texts), np.zeros(a.texts)
    for tree, (_, phrases) in zip((a, b), differences(a, b), strict=True):
        rows = tree.section_parent[tree.paragraph_parent[tree.phrase_parent]]
        total += np.bincount(rows, minlength=a.texts)
        differ += np.bincount(rows[phrases], minlength=a.texts)
    return 1.0 - differ / np.maximum(total, 1)


def with_edits(rows: DataFrame, before: str = "before", after: str = "after") -> DataFrame:
    """``rows`` with removed_lines and added_lines: the lines (from 0) of the text
    in column ``before`` without an equal one in ``after``, and the other way
    round. Null texts count as empty, moved lines as equal. Columns of these names
    are replaced."""
    added = ["removed_lines", "added_lines"]
    kept = [c for c in rows.columns if c not in added]
    at = [kept.index(before), kept.index(after)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.released(batches):
            trees = [fingerprints(batch.column(k))[1] for k in at]
            lines = []
            for tree, (paragraphs, _) in zip(trees, differences(*trees), strict=True):
                texts = tree.section_parent[tree.paragraph_parent]
                place = paragraphs - np.searchsorted(texts, texts[paragraphs])
                ends = np.searchsorted(texts[paragraphs], np.arange(len(batch) + 1))
                lines.append(pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(place.astype(np.int32))))
            yield pa.RecordBatch.from_arrays([*batch.columns, *lines], [*kept, *added])

    rows = rows.select(*kept).withColumns({c: F.col(c).cast("string") for c in (before, after)})
    return rows.mapInArrow(run, T.StructType([*rows.schema, *[T.StructField(c, T.ArrayType(T.IntegerType())) for c in added]]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (stretch, guest, doc_id, text) in order to fingerprints of each
    text, of its edited text, and what the next text has in common."""

    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        """The last text only follows the others."""
        edited = []
        for text, following in zip(texts, texts[1:], strict=False):
            cut = len(text) // 4
            edited.append(text[: len(text) - cut] + following[:cut])
        prints, trees = fingerprints(pa.array(texts, pa.large_string()))
        edited_prints, edited_trees = fingerprints(pa.array(edited, pa.large_string()))
        own = trees.window(0, len(edited))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids[: len(edited)], pa.int64()),
                pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array(prints[:-1]),
                pa.array(edited_prints),
                pa.array(likeness(own, edited_trees)),
                pa.array(likeness(own, trees.window(1, len(texts)))),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    ids, texts, stretch, size, closed = [], [], None, 0, False
    for batch in ta.released(batches):
        stretches, guests = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        numbers = batch.column(2).to_pylist()
        for k, own in enumerate(stretches):
            if own != stretch:
                ids, texts, stretch, size, closed = [], [], own, 0, False
            if closed:
                continue
            text = batch.column(3)[k].as_py() or ""
            ids.append(numbers[k])
            texts.append(text)
            size += len(text)
            closed = guests[k]
            if len(texts) > 1 and (closed or size >= ta.SLICE_BYTES):
                yield compared(ids, texts)
                ids, texts, size = ids[-1:], texts[-1:], len(text)


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_chars, the
    fingerprint of its text and of an edited text, that text's edited_sha256,
    and the likeness of the first fingerprint to the edited text's
    (near_edited) and to the next document's (near_next).

    The edited text has its last quarter (rounded down) replaced by as many
    characters from the start of the next document in order of doc_id; the
    last is followed by the first. Null texts count as empty. Rows without
    doc_id come last; rows with equal ids are ordered by text.

    Ids are cut into stretches of about equal size. The first document of a
    stretch also visits the stretch before it, so every text moves once and
    no task needs more than its own stretch."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    count = 4 * max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    shares = [k / count for k in range(1, count)]
    edges = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 10 * count)).first()[0] or []))
    limits = F.array(*[F.lit(e).cast("long") for e in edges]) if edges else F.array().cast("array<long>")
    last = F.lit(len(edges) + 1)  # rows without id
    stretch = F.when(F.col("doc_id").isNull(), last).otherwise(F.size(F.filter(limits, lambda e: e <= F.col("doc_id"))))
    rows = rows.withColumn("stretch", stretch)
    # At most one row per stretch reaches the driver.
    firsts = sorted((r[0], r[1]) for r in rows.groupBy("stretch").agg(F.min("doc_id")).collect())
    before = {own: firsts[k - 1][0] for k, (own, _) in enumerate(firsts)}
    visits = docs.sparkSession.createDataFrame(
        [(own, low, before[own]) for own, low in firsts], "own int, low long, visited int"
    )
    rows = rows.join(
        F.broadcast(visits), (F.col("stretch") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("low")), "left"
    )
    visit = F.struct(F.col("visited").alias("stretch"), F.lit(True).alias("guest"))
    stay = F.struct("stretch", F.lit(False).alias("guest"))
    at = F.explode(F.when(F.col("visited").isNull(), F.array(stay)).otherwise(F.array(stay, visit)))
    order = ["stretch", "guest", F.asc_nulls_last("doc_id"), "text"]
    dealt = rows.select(at.alias("at"), "doc_id", "text").select("at.stretch", "at.guest", "doc_id", "text")
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    return dealt.repartition("stretch").sortWithinPartitions(*order).mapInArrow(_compare, schema)
