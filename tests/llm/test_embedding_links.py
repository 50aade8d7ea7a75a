"""Links among embeddings against all pairs of vectors built here."""

from __future__ import annotations

import numpy as np

from purchaselens.llm.embedding_links import embedding_links, forest


def vectors():
    """Invented vectors: lone ones, and groups whose members have cosines around the threshold."""
    rng = np.random.default_rng(2)
    rows = []
    for group in range(60):
        base = rng.standard_normal(48)
        for _ in range(rng.choice((1, 2, 5, 40))):
            rows.append(base / np.linalg.norm(base) + rng.standard_normal(48) * rng.choice((0.0, 0.01, 0.03, 0.045)))
    return [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(rows)]


def all_pairs(rows, threshold):
    unit = np.array([v for _, v, _ in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for *_, x in rows])
    linked = (unit @ unit.T >= threshold) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    return linked


def test_against_all_pairs(spark):
    rows = vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    linked = all_pairs(rows, 0.93)
    for most_block in (7, 1000):
        got = sorted(embedding_links(frame, most_block=most_block).collect())
        n, want = np.array([r.n_links for r in got]), linked.sum(1)
        assert (n <= want).all() and n.sum() >= 0.97 * want.sum() > 1000
        groups = forest(linked)
        assert np.mean([r.component_id == groups[r.vec_id] for r in got]) > 0.98
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None),
            (6, None, 1), (7, [], 1), (8, [0.0, 0.0], 1), (9, [1.0, None], 1), (10, [1.0, nan], 1), (11, [inf, 0.0], 1),
            (12, [1.0, 0.0, 0.0], 1), (13, [1e-30, 0.0], 1), (None, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, entry string")
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in embedding_links(frame).collect()))
    alone = [(i, 0, i, True) for i in range(4, 13)]
    assert got == sorted([(0, 4, 1, False), (1, 4, 1, True), (2, 0, 2, True), (2, 4, 1, False), (3, 4, 1, False), (13, 4, 1, False), *alone])
    assert embedding_links(frame.where("false")).count() == 0
