import hashlib
import random
from collections import defaultdict

import pytest

from orbitlake.llm import exact_duplicates, near_duplicates
from orbitlake.llm.components import connected_components
from tests.llm.rows import SCHEMA, odd_rows, prose


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3)))


def linked_by_brute_force(rows):
    """Smallest id reachable over all pairs of sufficient similarity."""
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in sets}


def near_copies():
    rng, rows = random.Random(4), []
    for group in range(12):
        base = prose(group, rng.choice([3, 30, 90]))
        for _ in range(12):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(["new", "other", "word"])
            rows.append((1000 - len(rows), " ".join(words).title() if rng.random() < 0.3 else " ".join(words)))
    return rows


@pytest.mark.parametrize("part_rows", [2_000, 7])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, part_rows):
    """Also when clusters are cut into many small parts."""
    monkeypatch.setattr(near_duplicates, "PART_ROWS", part_rows)
    rows = near_copies()
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == linked_by_brute_force(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    found = near_duplicates.near_duplicates(docs).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(odd_rows())
    assert by_id[2].component_id == 1 and not by_id[2].kept
    assert [by_id[i].n_shingles for i in (3, 4, 5, 6)] == [0, 0, 0, 1]
    assert all(by_id[i].component_id == i for i in (3, 4, 5, 6, 7, 8))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates.without_near_duplicates(docs).columns == docs.columns


def test_estimate_is_close_to_similarity():
    import numpy as np

    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 1200, dtype=np.uint64)
    one, two = near_duplicates.minima(hashes[:1000]), near_duplicates.minima(hashes[200:])
    signatures = near_duplicates.packed(np.stack([one, two])).view(np.uint64)
    assert abs(near_duplicates.estimates(signatures[0], signatures[1:])[0] - 800 / 1200) < 0.15


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 160)}


def test_exact_duplicates_equal_grouping_by_text(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_duplicates.exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    assert len(found) == len(rows)
    for r in found:
        own = groups[r.text_sha256]
        assert r.doc_id in own and r.group_size == len(own)
        assert r.keep_id == max((i for i in own if i is not None), default=None)
    assert sum(r.kept for r in found) == len(groups)
    left = exact_duplicates.without_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted({r[1] or "" for r in rows})
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_equal_length_and_prefix_are_not_enough(spark):
    head = "h" * exact_duplicates.PREFIX_CHARS
    docs = spark.createDataFrame([(1, head + "a"), (2, head + "b"), (3, head + "a")], "doc_id long, text string")
    found = {r.doc_id: r.keep_id for r in exact_duplicates.exact_duplicates(docs).collect()}
    assert found == {1: 3, 2: 2, 3: 3}
