"""A quality classifier learned without labels.

Simple heuristics each look at one symptom of junk and vote good, bad or
nothing. Expectation-maximisation estimates from all documents how often each
heuristic is right, using only how the votes agree, and turns every pattern
of votes into a probability. Those probabilities are the labels of a linear
scorer over hashed features of word shapes, which gives every document a
score, also where few heuristics had an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm import text_arrays as ta

#: Symptoms as shares of a text's words: at most the first number is a vote
#: for good, from the second on a vote for bad, between them no vote.
HEURISTICS = {
    "word repeats the one before": (0.05, 0.2),
    "word repeats one of the three before": (0.2, 0.45),
    "word and its neighbour both repeat": (0.02, 0.1),
    "word has a sign that prose does not use": (0.05, 0.2),
    "word is written in capitals": (0.1, 0.4),
    "word is no word but signs alone": (0.03, 0.15),
    "word carries two signs or more": (0.05, 0.2),
}
#: Fewer words say too little for a vote.
LEAST_WORDS = 5
#: Documents whose probabilities train the scorer, about.
SAMPLE = 8_000
FEATURES = 1 << 10
RIDGE = 1e-3

_LETTER, _CAPITAL, _DIGIT, _SIGN, _ODD = 1, 2, 4, 8, 16
_FLAGS = np.zeros(256, np.uint8)
for _b in range(33, 256):
    _c = chr(_b)
    if _b >= 128 or _c.islower():
        _FLAGS[_b] = _LETTER
    elif _c.isupper():
        _FLAGS[_b] = _CAPITAL
    elif _c.isdigit():
        _FLAGS[_b] = _DIGIT
    else:
        _FLAGS[_b] = _SIGN if _c in ".,;:'\"()-?/@+" else _SIGN | _ODD


def _look(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By slice: votes (1 good, 0 bad, -1 none; a column per heuristic), the
    hashed shape of every word, and the first word of each text."""
    data, offsets = ta.utf8(texts)
    for i, j in ta.slices(offsets):
        own, part = offsets[i : j + 1] - offsets[i], data[offsets[i] : offsets[j]]
        starts, ends, firsts = ta.word_spans(part, own)
        if not len(starts):
            yield np.full((j - i, len(HEURISTICS)), -1, np.int8), np.zeros(0, np.int64), firsts
            continue
        hashes = ta.span_hashes(part, starts, ends)
        flags = np.bitwise_or.reduceat(_FLAGS[part], starts)
        signs = np.add.reduceat((_FLAGS[part] & _SIGN > 0).astype(np.int32), starts)
        place = np.arange(len(starts)) - np.repeat(firsts[:-1], np.diff(firsts))
        back = [np.concatenate((np.zeros(k, bool), hashes[k:] == hashes[:-k]))[: len(hashes)] & (place >= k) for k in (1, 2, 3)]
        same, again = back[0], back[0] | back[1] | back[2]
        both = same & np.concatenate(([False], same[:-1]))
        alone = flags & (_LETTER | _CAPITAL | _DIGIT) == 0
        capitals = (flags & _CAPITAL > 0) & (flags & _LETTER == 0) & (ends - starts > 2)
        symptoms = np.stack([same, again, both, flags & _ODD > 0, capitals, alone, signs >= 2])
        sums = np.concatenate((np.zeros((len(symptoms), 1), np.int64), np.cumsum(symptoms, axis=1)), axis=1)
        sizes = np.diff(firsts)
        shares = (sums[:, firsts[1:]] - sums[:, firsts[:-1]]) / np.maximum(sizes, 1)
        low, high = np.array(list(HEURISTICS.values())).T[:, :, None]
        votes = np.where(shares <= low, 1, np.where(shares >= high, 0, -1))
        votes[:, sizes < LEAST_WORDS] = -1
        shape = flags.astype(np.uint64) | np.minimum(signs, 3).astype(np.uint64) << np.uint64(5)
        shape |= same.astype(np.uint64) << np.uint64(7) | np.minimum(ends - starts, 15).astype(np.uint64) << np.uint64(8)
        yield votes.T.astype(np.int8), (ta.mix(shape + np.uint64(1)) & np.uint64(FEATURES - 1)).astype(np.int64), firsts


def vote_patterns(docs: DataFrame) -> DataFrame:
    """(pattern, count) over all documents. A pattern has a digit for each
    heuristic: 2 good, 1 bad, 0 no vote. There are at most 3^7 of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 3 ** np.arange(len(HEURISTICS))
        for batch in ta.released(batches):
            for votes, _, _ in _look(batch.column(0)):
                patterns = np.where(votes == 1, 2, np.where(votes == 0, 1, 0)) @ powers
                found, counts = np.unique(patterns, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts, pa.int64())], ["pattern", "count"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "pattern long, count long")
    return rows.groupBy("pattern").agg(F.sum("count").alias("count"))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a document with each row of ``votes`` is good.

    ``accuracy[c, h]`` is how often heuristic h says good about documents of
    class c (0 bad, 1 good) when it votes; votes are taken as independent
    within a class. It starts from the majority."""
    given, good = votes >= 0, votes == 1
    chance = (good.sum(axis=1) + 1.0) / (given.sum(axis=1) + 2.0)
    chance = np.where((votes == 0).any(axis=1), np.minimum(chance, 0.6), chance)
    for _ in range(rounds):
        weights = np.stack([(1 - chance) * counts, chance * counts])
        accuracy = (weights @ good + [[0.5], [1.5]]) / (weights @ given + 2)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(prior) + good @ np.log(accuracy).T + (given & ~good) @ np.log(1 - accuracy).T
        chance = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return chance


def fit_scorer(texts: pa.Array, chance: dict[tuple, float]) -> np.ndarray:
    """Weights of the hashed word shapes, and the intercept at the end, by
    Newton steps for a logistic regression on the probabilities."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for votes, shapes, firsts in _look(texts):
        sizes = np.diff(firsts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        table = np.bincount(owner * FEATURES + shapes, minlength=len(sizes) * FEATURES).reshape(-1, FEATURES)
        x = np.ones((len(sizes), FEATURES + 1), np.float32)
        x[:, :-1] = table / np.maximum(sizes, 1)[:, None]
        parts.append((x, np.array([chance.get(tuple(v), 0.5) for v in votes.tolist()])))
    weights = np.zeros(FEATURES + 1)
    total = sum(len(y) for _, y in parts)
    if not total:
        return weights
    for _ in range(12):
        slope, curve = RIDGE * weights, RIDGE * np.eye(len(weights))
        for x, y in parts:  # slice by slice, so no second copy of the table is made
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (p - y) / total
            curve += (x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x / total
        weights -= np.linalg.solve(curve, slope)
    return weights


def quality(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (text and any other columns; of these ``keep``, by default
    all) with quality_score (0 to 1) and
    good (a score of 0.5 or more).

    Nothing is known about null, empty and blank texts: their score is that
    of a text without any symptom known, and they count as good when most
    documents are."""
    counted = vote_patterns(docs).collect()  # at most 2,187 rows
    patterns = np.array([r[0] for r in counted], np.int64)
    digits = patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3 if len(patterns) else np.zeros((0, len(HEURISTICS)), int)
    votes = np.where(digits == 2, 1, np.where(digits == 1, 0, -1))
    counts = np.array([r[1] for r in counted], float)
    chance = fit_votes(votes, counts)
    total = counts.sum()
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    sample = docs.where(part < SAMPLE / max(total, 1)).select(F.col("text").cast("string").alias("text")).distinct().toArrow()
    texts = sample.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.array([], pa.string())
    weights = fit_scorer(texts, dict(zip(map(tuple, votes.tolist()), chance.tolist(), strict=True)))
    added = ["quality_score", "good"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]

    names = kept if "text" in kept else [*kept, "text"]
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.released(batches):
            row = 0
            for _, shapes, firsts in _look(batch.column(at)):
                sums = np.concatenate(([0.0], np.cumsum(weights[shapes])))
                mean = (sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)
                score = 1 / (1 + np.exp(-np.clip(mean + weights[-1], -30, 30)))
                own = batch.slice(row, len(score)).columns[: len(kept)]
                row += len(score)
                yield pa.RecordBatch.from_arrays([*own, pa.array(score), pa.array(score >= 0.5)], [*kept, *added])

    rows = docs.select(*names).withColumn("text", F.col("text").cast("string"))
    schema = rows.select(*kept).schema.add("quality_score", "double").add("good", "boolean")
    return rows.mapInArrow(run, schema)
