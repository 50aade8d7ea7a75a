"""Vector codes against the same rounds in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

from purchaselens.llm.vector_codes import coded_embeddings, learn_codes
from purchaselens.session import new_run_dir


def by_hand(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows)
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for _, v in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut:
                members[near(v[p], books[p])[1]].append(v[p])
            for n, found in members.items():
                books[p][n] = tuple(sum(x) // len(found) for x in zip(*found))
    codes = {}
    for (i, _), v in zip(kept, cut):
        found = [near(v[p], books[p]) for p in range(parts)]
        codes[i] = [n for _, n in found], sum(e for e, _ in found)
    return codes, books


def invented_vectors(size: int):
    """Made-up vectors, a third of them near one point, some equal."""
    rng = random.Random(8)
    rows = []
    for i in range(700):
        v = [rng.gauss(0.3, 0.01) if i % 3 == 0 else rng.choice([-1, 1]) * rng.random() for _ in range(size)]
        rows.append((i * 3, [float(f"{x:.3f}") for x in v], i % 4 or None))
    return rows + [(5000 + i, rows[i][1], 1) for i in range(30)]


def test_against_plain_rounds(spark):
    rows = invented_vectors(12)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string").repartition(3)
    for rounds in (1, 3):
        codes, books = learn_codes(frame, parts=4, entries=9, rounds=rounds, salt_rows=100)
        want, want_books = by_hand(rows, 4, 9, rounds)
        assert {r.vec_id: (r.entries, r.error) for r in codes.collect()} == want
        assert [[tuple(e) for e in book] for book in books.tolist()] == want_books


def test_digest_of_a_table(spark):
    rows = invented_vectors(32)
    folder = new_run_dir(spark, "sample")
    odd = [(9001, None, 1), (9002, [None] * 32, 1), (9003, [float("nan")] * 32, 1), (9004, [float("inf")] * 32, None)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").write.parquet(f"{folder}/embeddings.parquet")
    want, books = by_hand(rows, 16, 64, 2)
    label = {i: x for i, _, x in rows}
    sums = defaultdict(int)
    for i, (_, error) in want.items():
        sums[label[i]] += error
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    got = {tuple(r) for r in coded_embeddings(spark, folder).collect()}
    assert got == {(i, "".join(f"{n:02x}" for n in code), error, sums[label[i]], hashlib.sha256(text.encode()).hexdigest())
                   for i, (code, error) in want.items()}


def test_odd_vectors(spark):
    rows = [(4, [1.0, 2.0], 1), (4, [1.0, 2.0], 1), (4, [3.0, 0.0], None), (5, [1e300, -1e300], 1), (6, [1.0], 1), (7, [], 1), (8, [1.0] * 4, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    codes, books = learn_codes(frame, parts=2, entries=2)
    assert sorted(r.vec_id for r in codes.collect()) == [4, 4, 4, 5] and books.shape == (2, 2, 1)
    codes, books = learn_codes(frame.where("false"), parts=2)
    assert codes.count() == 0 and books.size == 0
