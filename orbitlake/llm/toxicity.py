"""Toxicity scores from subword embeddings.

A word is the average of the vectors of its character n-grams, a window of a
few words the average of its words, and a linear softmax turns that into the
probability of being toxic. Vectors and softmax are trained together, so a
misspelling or a new compound of a known insult lands near it.

A text is as toxic as its worst window, however long the text is. Training
follows that: labels belong to texts, and in every round each labelled text
is represented by the window that now looks worst. Texts that are labelled
clean thereby teach the model what only looks toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm import text_arrays as ta

#: Labelled texts to learn from, about so many of each label; more are not read.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2_500, 4_000
WINDOW = 2
GRAMS = (3, 4, 5, 6)
BUCKETS, WIDTH = 1 << 17, 8
#: Words whose n-grams are held at once.
CHUNK_WORDS = 50_000
ROUNDS, STEPS, RATE = 5, 16, 0.05
#: Share of a vector that a step takes away, times the rate: what only one text supports fades.
DECAY = 1.0


class _Words:
    """The words of one slice of texts, each distinct word once."""

    def __init__(self, texts: pa.Array):
        data, offsets = ta.utf8(pc.utf8_lower(texts))
        self.data, self.offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        self.hashes = ta.byte_hashes(self.data)
        starts, ends, self.firsts = ta.word_spans(self.data, self.offsets, ta.PUNCTUATION)
        self.keys, one, self.which = np.unique(
            self.hashes.of(starts, ends), return_index=True, return_inverse=True
        )
        self.starts, self.ends = starts[one], ends[one]

    def grams(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``words``, bucket) for every n-gram of the words, with
        their borders marked, and for each word itself."""
        starts, ends = self.starts[words], self.ends[words]
        owners, buckets = [np.arange(len(words))], [self.keys[words]]
        for n in GRAMS:
            counts = np.maximum(ends - starts - n + 1, 0)
            owner = np.repeat(np.arange(len(words)), counts)
            begin = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            marks = (begin == starts[owner]).astype(np.uint64) + (begin + n == ends[owner]).astype(np.uint64) * np.uint64(2)
            owners.append(owner)
            buckets.append(ta.mix(self.hashes.of(begin, begin + n) + marks))
        return np.concatenate(owners), (np.concatenate(buckets) & np.uint64(BUCKETS - 1)).astype(np.int64)

    def weights(self, scores: np.ndarray) -> np.ndarray:
        """The average score of each distinct word's n-grams."""
        means = [np.zeros(0)]
        for at in range(0, len(self.keys), CHUNK_WORDS):
            words = np.arange(at, min(at + CHUNK_WORDS, len(self.keys)))
            owners, buckets = self.grams(words)
            means.append(np.bincount(owners, scores[buckets], len(words)) / np.bincount(owners, minlength=len(words)))
        return np.concatenate(means)

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and average weight of the worst window of each
        text. Shorter texts are one window; texts without words get length 0."""
        values = weights[self.which]
        sums = np.concatenate(([0.0], np.cumsum(values)))
        sizes = np.diff(self.firsts)
        begin, length = self.firsts[:-1].copy(), np.minimum(sizes, WINDOW)
        if len(values) >= WINDOW:
            windows = (sums[WINDOW:] - sums[:-WINDOW]) / WINDOW
            for k in np.flatnonzero(sizes > WINDOW):
                begin[k] += int(np.argmax(windows[self.firsts[k] : self.firsts[k + 1] - WINDOW + 1]))
        return begin, length, (sums[begin + length] - sums[begin]) / np.maximum(length, 1)


def _vocabulary(texts: pa.Array) -> _Words:
    """All ``texts`` in one, slice by slice: only the distinct words are kept
    as text, and a number for every word."""
    tokens, sizes, seen, spelled = [], [], np.zeros(0, np.uint64), []
    for i, j in ta.slices(ta.utf8(texts)[1]):
        part = _Words(texts.slice(i, j - i))
        tokens.append(part.keys[part.which])
        sizes.append(np.diff(part.firsts))
        new = np.flatnonzero(~np.isin(part.keys, seen))
        seen = np.concatenate((seen, part.keys[new]))
        raw = part.data.tobytes()
        spelled += [raw[a:b] for a, b in zip(part.starts[new], part.ends[new], strict=True)]
    words = _Words(pa.array([b" ".join(spelled).decode()], pa.large_string()))
    words.which = np.searchsorted(words.keys, np.concatenate(tokens)).astype(np.int32)
    words.firsts = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
    return words


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> tuple[np.ndarray, float]:
    """The trained score of each n-gram bucket, and the intercept."""
    words = _vocabulary(texts)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    # To begin with, a word is as suspicious as the share of toxic texts that have it.
    rows = np.repeat(np.arange(len(texts)), np.diff(words.firsts))
    seen = np.unique(words.which * np.int64(len(texts)) + rows)  # each word once a text
    in_word, in_row = seen // len(texts), seen % len(texts)
    toxic = np.bincount(in_word, labels[in_row], len(words.keys))
    clean = np.bincount(in_word, 1 - labels[in_row], len(words.keys))
    weights = np.log((toxic + 1) / (labels.sum() + 10)) - np.log((clean + 1) / ((1 - labels).sum() + 10))

    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    pool, step = set(), 0
    for _ in range(ROUNDS):
        begin, length, _ = words.worst(weights)
        pool = {w for w in pool if not labels[w[0]]} | {
            (k, int(b), int(n)) for k, (b, n) in enumerate(zip(begin, length, strict=True)) if n
        }
        windows = np.array(sorted(pool), np.int64).reshape(-1, 3)
        if not len(windows):
            break
        own = np.repeat(np.arange(len(windows)), windows[:, 2])
        place = np.arange(len(own)) - np.repeat(np.cumsum(windows[:, 2]) - windows[:, 2], windows[:, 2])
        used, at = np.unique(words.which[windows[own, 1] + place], return_inverse=True)
        owners, buckets = words.grams(used)
        order = np.argsort(owners, kind="stable")
        owners, buckets = owners[order], buckets[order]
        counts = np.bincount(owners, minlength=len(used)).astype(np.int32)
        firsts = np.cumsum(counts) - counts
        shares = (1 / counts).astype(np.float32)[:, None]
        by_bucket = np.argsort(buckets, kind="stable")
        some, bucket_firsts = np.unique(buckets[by_bucket], return_index=True)
        by_word = np.argsort(at, kind="stable")
        word_firsts = np.searchsorted(at[by_word], np.arange(len(used)))
        window_firsts = np.searchsorted(own, np.arange(len(windows)))
        wanted = np.eye(2, dtype=np.float32)[labels[windows[:, 0]]]
        lengths = windows[:, 2:].astype(np.float32)
        for _ in range(STEPS):
            step += 1
            word_vectors = np.add.reduceat(vectors[buckets], firsts) * shares
            hidden = np.add.reduceat(word_vectors[at], window_firsts) / lengths
            logits = hidden @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - wanted) / len(windows)
            back = (error @ softmax.T / lengths)[own]
            back = np.add.reduceat(back[by_word], word_firsts) * shares
            slope = np.add.reduceat(back[owners[by_bucket]], bucket_firsts)
            steps = ((vectors, some, slope), (softmax, slice(None), hidden.T @ error), (bias, slice(None), error.sum(axis=0)))
            for (value, rows_, grad), (first, second) in zip(steps, state, strict=True):
                first[rows_] = 0.9 * first[rows_] + 0.1 * grad
                second[rows_] = 0.99 * second[rows_] + 0.01 * grad**2
                scale = np.sqrt(second[rows_] / (1 - 0.99**step)) + 1e-8
                value[rows_] *= 1 - RATE * DECAY
                value[rows_] -= RATE * first[rows_] / (1 - 0.9**step) / scale
        scores = vectors @ (softmax[:, 1] - softmax[:, 0])
        weights = words.weights(scores)
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, which training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of a bounded sample of the labelled rows that are not
    held out. Ids that are labelled both ways are left out."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).groupBy("doc_id")
    known = known.agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    totals = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    share = F.when(F.col("toxic") == 1, TOXIC_SAMPLE / totals.get(1, 1)).otherwise(CLEAN_SAMPLE / totals.get(0, 1))
    chosen = known.where(part < share)  # about 6,500 ids, whatever there is
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    table = rows.where("text is not null").dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "toxic").toArrow()
    texts = table.column("text").combine_chunks()
    return texts if isinstance(texts, pa.Array) else pa.array([], pa.string()), table.column("toxic").to_numpy().astype(np.int64)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, held_out,
    score (0 to 1) and predicted (1 from a score of 0.5 on).

    ``labels`` (doc_id, toxic) marks some documents with 0 or 1. Texts without
    letters or digits, null and empty ones score 0. Without labels of both
    kinds every score is 0. Other columns are ignored."""
    texts, marks = labelled_sample(docs, labels)
    able = len(set(marks.tolist())) == 2
    scores, bias = train(texts, marks) if able else (np.zeros(BUCKETS, np.float32), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.released(batches):
            rows = batch.column(2).fill_null("")
            for i, j in ta.slices(ta.utf8(rows)[1]):
                words = _Words(rows.slice(i, j - i))
                _, length, weight = words.worst(words.weights(scores))
                score = np.where((length > 0) & able, 1 / (1 + np.exp(-np.clip(weight + bias, -50, 50))), 0.0)
                own = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
