"""Toxicity and quality classifiers on texts invented here, judged on documents they did not learn from."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchaselens.llm import quality_trees, toxicity
from purchaselens.llm.words import text_slices

ODD = [None, "", " \n", "x", "é👍" * 50, "word " * 20000]


def corpus(make, n=600):
    """(doc_id, text, label) with labels for half of the rows and odd texts at the end."""
    rng = random.Random(3)
    rows = []
    for d in range(n):
        label = int(rng.random() < 0.25)
        words = [f"w{rng.randrange(300)}" if rng.random() < 0.5 else rng.choice(["the", "of", "and", "to"]) for _ in range(rng.randrange(30, 400))]
        rows.append((d, make(words, label, rng), label))
    return rows + [(n + i, t, 0) for i, t in enumerate(ODD)]


def insulting(words, label, rng):
    for _ in range(3 * label):
        words[rng.randrange(len(words))] = rng.choice(["Badword,", "slur", "INSULT!"])
    return " ".join(words)


def messy(words, label, rng):
    return " ".join(words) + "." if label else rng.choice([" ".join(words).upper().replace(" ", "!! "), "$$ ".join(words), "a b.\n" * 90])


@pytest.mark.parametrize(("make", "column"), [(insulting, "toxic"), (messy, "quality")])
def test_held_out_accuracy(spark, make, column):
    rows = corpus(make)
    docs = spark.createDataFrame([(d, t, "x", 0.5) for d, t, _ in rows], "doc_id long, text string, lang string, score double").repartition(3)
    labels = spark.createDataFrame([(d, y) for d, _, y in rows if d % 2], f"doc_id long, {column} int")
    module, score = (toxicity, toxicity.score_toxicity) if column == "toxic" else (quality_trees, quality_trees.score_quality)
    model = module.train(docs, labels, F.col("doc_id") % 3 != 1)
    got = {r.doc_id: r for r in score(docs, model).collect()}
    assert len(got) == len(rows) and got[0].lang == "x"
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    held = [(got[d].predicted, y) for d, _, y in rows[:600] if d % 3 == 1]
    assert np.mean([p == y for p, y in held]) > 0.95
    assert np.mean([p for p, y in held if not y]) < 0.03


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, toxic int, quality int")
    assert [r.predicted for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels, F.lit(True))).collect()] == [0, 0]
    assert [r.predicted for r in quality_trees.score_quality(docs, quality_trees.train(docs, labels, F.lit(True))).collect()] == [1, 1]
    empty = docs.where("false")
    assert toxicity.score_toxicity(empty, toxicity.train(empty, labels, F.lit(True))).count() == 0


def test_statistics_do_not_depend_on_neighbours():
    import pyarrow as pa

    texts = [t for _, t, _ in corpus(messy, 20)]
    whole = np.vstack([quality_trees.text_statistics(d, o) for *_, d, o in text_slices(pa.array(texts))])
    alone = np.vstack([quality_trees.text_statistics(d, o) for t in texts for *_, d, o in text_slices(pa.array([t], pa.string()))])
    assert whole == pytest.approx(alone) and whole.shape[1] == len(quality_trees.STATISTICS)


def test_trees_fit_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(float)
    model = quality_trees.fit_trees(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
