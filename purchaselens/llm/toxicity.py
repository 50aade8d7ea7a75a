"""Toxic-text detection learnt from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so there are no negatives to learn
from. The classifier minimises the non-negative positive-unlabelled risk of
Kiryo et al. (NeurIPS 2017): the loss of unlabelled text as negatives, less the
share of it that the class prior says is toxic. When that difference turns
negative, the model has begun to overfit, and the step goes the other way.

Features are the presence of single words (letters and digits, A-Z as a-z), of
which training keeps those that toxic texts hold clearly more often.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.llm.holdout import held_out, sample_by_hash
from purchaselens.llm.words import AT_PUNCTUATION, text_slices, word_hashes


@dataclass
class ToxicityModel:
    """Weights of the chosen words, by sorted word hash."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each text of a slice."""
        hashes, firsts = word_hashes(data, offsets, AT_PUNCTUATION)
        logits = np.full(len(offsets) - 1, self.bias)
        if len(self.words) and len(hashes):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == hashes)
            row = np.searchsorted(firsts, hit, "right") - 1
            once = np.unique(row * len(self.words) + at[hit])
            np.add.at(logits, once // len(self.words), self.weights[once % len(self.words)])
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def choose_words(positive: list[np.ndarray], unlabelled: list[np.ndarray], least_z: float = 4.0) -> np.ndarray:
    """Sorted hashes of the words that toxic texts hold more often, by a two-sample z value."""
    seen = [np.unique(np.concatenate(texts), return_counts=True) for texts in (positive, unlabelled)]
    words = np.union1d(seen[0][0], seen[1][0])
    share = np.zeros((2, len(words)))
    for row, (own, counts), texts in zip(share, seen, (positive, unlabelled)):
        row[np.searchsorted(words, own)] = counts / len(texts)
    n = np.array([[len(positive)], [len(unlabelled)]])
    pooled = (share * n).sum(0) / n.sum()
    z = (share[0] - share[1]) / np.sqrt(pooled * (1 - pooled) * (1 / n).sum() + 1e-12)
    return words[z > least_z]


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 1000, rate: float = 0.05, penalty: float = 3e-6) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model under the non-negative PU risk with logistic loss (Adam steps)."""
    both = np.vstack((positive, unlabelled)).astype(np.float32)
    both = np.hstack((both, np.ones((len(both), 1), np.float32)))
    n = len(positive)
    w, mean, square = (np.zeros(both.shape[1]) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        logit = np.clip(both @ w.astype(np.float32), -30, 30)
        p = 1 / (1 + np.exp(-logit))
        as_negative = np.logaddexp(0, logit)
        rest = as_negative[n:].mean() - prior * as_negative[:n].mean()
        slope = np.concatenate((-prior * p[:n] / n, p[n:] / (len(both) - n)))
        if rest >= 0:
            slope[:n] -= prior * (1 - p[:n]) / n
        else:
            slope = -slope
        gradient = both.T @ slope.astype(np.float32) + penalty * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, usable: Column, most_positive: int = 4000,
          most_unlabelled: int = 10000, prior: float | None = None) -> ToxicityModel:
    """Fit on at most so many toxic and unlabelled documents, the ones with the smallest id hashes.

    ``usable`` says which ids may serve. The unlabelled texts are drawn from all of
    them, confirmed ones included, so that their toxic share is the corpus's:
    ``prior``, or without it the share among the usable labels. Every word that toxic
    texts clearly hold more often gets a weight. Without a toxic
    document every text scores 0.
    """
    labels = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    known = labels.agg(F.avg("toxic").alias("share")).first()["share"]
    toxic = labels.where("toxic = 1").select("doc_id").distinct()
    chosen = sample_by_hash(toxic, "doc_id", most_positive).withColumn("positive", F.lit(True))
    others = docs.where(usable & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    others = sample_by_hash(others, "doc_id", most_unlabelled).withColumn("positive", F.lit(False))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.unionByName(others)), "doc_id")

    def vocabulary(batches):
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                hashes, firsts = word_hashes(data, offsets, AT_PUNCTUATION)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("positive").slice(first, end - first), pa.array(sets, pa.binary())], ["positive", "words"])

    rows = sample.select("positive", "text").mapInArrow(vocabulary, "positive boolean, words binary").toArrow()
    groups = {True: [], False: []}
    for flag, words in zip(rows["positive"].to_pylist(), rows["words"]):
        groups[flag].append(np.frombuffer(words.as_buffer(), np.uint64))
    if not groups[True] or not groups[False]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -50.0)
    words = choose_words(groups[True], groups[False])
    tables = [np.array([np.isin(words, text, assume_unique=True) for text in groups[flag]]) for flag in (True, False)]
    prior = min(max(prior if prior is not None else known or 0.0, 0.01), 0.9)
    return ToxicityModel(words, *fit_positive_unlabelled(*tables, prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from the threshold up) in place of columns so named.

    A null text scores as an empty one, and ids and other columns play no part.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def apply(batches):
        for batch in batches:
            scores = [model.score(data, offsets) for _, _, data, offsets in text_slices(batch.column("text"))]
            scores = np.concatenate([np.zeros(0), *scores])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*kept, "score", "predicted"])

    schema = docs.select(*kept).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*kept).mapInArrow(apply, schema)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), ~held_out("doc_id", 3, 1))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")
