"""Openings of made-up conversations, compared with counting them one by one."""

import hashlib
import random

import pytest

from orbitlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every opening from a plain dictionary of openings."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return out


def made_up(count: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats over few texts, so that many share their openings."""
    rng = random.Random(seed)
    chats = {}
    for conv in range(count):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "yes", "no"])) for _ in range(rng.randint(0, 5))]
        # A third of all chats are the same.
        chats[conv] = [("user", "hello"), ("assistant", "hi")] if conv % 3 == 0 else turns
    return chats


@pytest.mark.parametrize("block", [1, 7, 200_000])
def test_trie_equals_counting(spark, monkeypatch, block):
    chats = made_up(120, seed=block)
    rows = [(c, i, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).select(*COLUMNS).collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_hand(chats)


def test_odd_turns(spark):
    """Nulls count as empty, null turns come first, repeated rows stay, and
    rows without a conversation take no part."""
    rows = [(1, 2, "user", "b", None), (1, None, None, None, None), (1, 2, "user", "b", None), (None, 1, "user", "c", None)]
    rows += [(2, 0, "", "", None), (2, 1, "user", "b", None), (3, 0, "u", "ser", None), (4, 0, "us", "er", None)]
    got = {tuple(r) for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).select(*COLUMNS).collect()}
    blank, b = ("", ""), ("user", "b")
    assert got == by_hand({1: [blank, b, b], 2: [blank, b], 3: [("u", "ser")], 4: [("us", "er")]})


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_long_conversation(spark):
    """A chat of thousands of made-up turns and a copy that ends earlier."""
    long = [("user", str(i % 7)) for i in range(3_000)]
    rows = [(c, i, *t, None) for c, n in ((1, 3_000), (2, 1_500)) for i, t in enumerate(long[:n])]
    out = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert out.count() == 3_001
    assert out.where("n_convs = 2").count() == 1_501
    assert out.where("depth = 0").first()["saved_tokens"] == 1_500
