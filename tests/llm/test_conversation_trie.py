"""The conversation trie against a dictionary of rebuilt texts."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from purchaselens.llm import conversation_trie as trie


def by_hand(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].add(c)
        ends[rebuilt].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


def invented_turns():
    """Made-up chats over a few phrases, so that many prefixes are shared; one is far longer than the rest."""
    rng = random.Random(3)
    phrases = ["hi", "hello ☺", "why?", "", None, "ok " * 9]
    rows = [(c, t, rng.choice(["user", "assistant", None]) if t else "user", rng.choice(phrases[:2] if t < 2 else phrases))
            for c in [*range(0, 130), *range(205, 260), 400] for t in range(rng.randrange(1, 9))]
    rows += [(7, 100 + t, "user", rng.choice(phrases)) for t in range(300)]
    return rows + rows[:9] + [(3, None, "user", "first"), (None, 1, "user", "hi"), (3, None, None, None)]


@pytest.mark.parametrize("block", [20, 50_000])
def test_against_rebuilt_texts(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    rows = invented_turns()
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, node string").repartition(3)
    got = trie.conversation_trie(turns, lambda c: c - c % 100, lambda c: F.crc32(c.cast("string").cast("binary")) % 6, 5)
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got.collect()) == by_hand(rows)
    assert trie.conversation_trie(turns.where("false"), lambda c: c, lambda c: F.lit(0), 5).count() == 0


def test_products_compose_across_tasks(spark):
    turns = spark.createDataFrame([(c, t, "user", f"{t % 3}") for c, n in ((1, 500), (2, 3), (3, 900)) for t in range(n)],
                                  "conv_id long, turn long, role string, text string")
    found = defaultdict(list)
    for r in trie.running_products(turns).collect():
        found[r.conv_id].append(r)
    for rows in found.values():
        product = (0, 0)
        for at, row in enumerate(sorted(rows, key=lambda r: r["at"])):
            product = trie.compose(product, trie.symbols(bytes(row.ref)), 1)
            assert (row["at"], row.p, row.q) == (at, *product)


def test_equal_fingerprints_of_different_texts_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(trie, "symbols", lambda ref: (1, 1))
    turns = spark.createDataFrame([(1, 0, "user", "a"), (2, 0, "user", "b")], "conv_id long, turn long, role string, text string")
    with pytest.raises(ArithmeticError):
        trie.conversation_trie(turns, lambda c: c, lambda c: F.lit(0), 5)
