"""Quality classifier: histogram gradient-boosted trees over statistics of a text.

The statistics describe a text's make-up (length, kinds of characters, words,
repetition), not its vocabulary, so they serve every language. Trees grow level
by level from binned statistics and are kept as flat arrays, which score a
whole batch with one array step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.llm.holdout import held_out, sample_by_hash
from purchaselens.llm.words import breaks, mix, text_slices, word_bounds, word_hashes

#: Kinds of bytes whose share of the text is a statistic.
KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
         "stop": b".!?", "pause": b",;:'\"()-", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "line": b"\n\r"}
STATISTICS = ["bytes", "words", *KINDS, "other", "word_length", "word_length_spread", "joined_to_mark",
              "distinct_words", "distinct_pairs", "distinct_lines", "line_words"]

_KIND = np.full(256, len(KINDS), np.uint8)
_KIND[list(range(33))] = len(KINDS) + 1
for _i, _bytes in enumerate(KINDS.values()):
    _KIND[list(_bytes)] = _i
_AT_LINES = breaks(b"\n\r")


def _distinct_share(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Distinct values over all values in each group, 1 for an empty group."""
    counts = np.diff(firsts)
    out = np.ones(len(counts))
    for i in np.flatnonzero(counts > 1):
        own = np.sort(values[firsts[i]:firsts[i + 1]])
        out[i] = (1 + np.count_nonzero(own[1:] != own[:-1])) / len(own)
    return out


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS for each text of a slice; an empty text has zeros and full distinct shares."""
    n, size = len(offsets) - 1, np.diff(offsets)
    kinds = len(KINDS) + 2
    text_of = np.repeat(np.arange(n), size)
    counts = np.bincount(text_of * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds)
    begin, last, firsts = word_bounds(data, offsets)
    hashes, _ = word_hashes(data, offsets)
    length = np.append(0.0, np.cumsum(last - begin + 1.0))
    square = np.append(0.0, np.cumsum((last - begin + 1.0) ** 2))
    marked = np.append(0, np.cumsum(_KIND[data[last]] == list(KINDS).index("symbol")))
    marked = marked + np.append(0, np.cumsum(data[last] == ord("!")))
    words = np.diff(firsts)
    some = np.maximum(words, 1)
    mean = np.diff(length[firsts]) / some
    lines, line_firsts = word_hashes(data, offsets, _AT_LINES)
    following = np.roll(hashes, -1)
    following[firsts[1:][words > 0] - 1] = 0
    pairs = mix(hashes + following * np.uint64(3))
    return np.column_stack([
        np.log1p(size), np.log1p(words), counts[:, :len(KINDS) + 1] / np.maximum(size, 1)[:, None], mean,
        np.sqrt(np.maximum(0, np.diff(square[firsts]) / some - mean**2)), np.diff(marked[firsts]) / some,
        _distinct_share(hashes, firsts), _distinct_share(pairs, firsts), _distinct_share(lines, line_firsts),
        words / np.maximum(np.diff(line_firsts), 1)])


@dataclass
class Trees:
    """Complete binary trees of equal depth; node i's children are 2i+1 and 2i+2."""

    feature: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray  # go right above it
    value: np.ndarray  # (trees, leaves)
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 1.0, least_weight: float = 2.0) -> Trees:
    """Boost trees on the logistic loss; each level's splits come from one histogram of gradients."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)])
    features, inner = rows.shape[1], 2**depth - 1
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                  float(np.log(share / (1 - share))))
    total = np.full(len(rows), model.base)
    slots = binned + np.arange(features) * bins
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            wide, first = 2**level, 2**level - 1
            at = ((node - first)[:, None] * features * bins + slots).ravel()
            g, h = (np.bincount(at, np.repeat(v, features), wide * features * bins).reshape(wide, features, bins).cumsum(2)
                    for v in (slope, weight))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (whole_g - g)**2 / (whole_h - h + penalty) - whole_g**2 / (whole_h + penalty)
            gain[(h < least_weight) | (whole_h - h < least_weight)] = 0
            best = gain.reshape(wide, -1).argmax(1)
            for i in np.flatnonzero(gain.reshape(wide, -1).max(1) > 1e-6):
                feature, cut = divmod(int(best[i]), bins)
                model.feature[tree, first + i], model.limit[tree, first + i] = feature, cuts[feature][cut]
            feature = model.feature[tree, node]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature] > model.limit[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, weight))
        model.value[tree] = rate * g / (h + penalty)
        total += model.value[tree, leaf]
    return model


def train(docs: DataFrame, labels: DataFrame, usable: Column, most_rows: int = 20000) -> Trees | None:
    """Fit on at most ``most_rows`` labelled documents, those with the smallest id hashes.

    Returns None where no usable label exists, which scores every text 1:
    nothing speaks against any of them.
    """
    labels = labels.where(usable & F.col("quality").isNotNull()).select("doc_id", "quality")
    chosen = sample_by_hash(labels, "doc_id", most_rows)

    def describe(batches):
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                rows = text_statistics(data, offsets)
                values = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(first, end - first), values],
                                                 ["quality", "statistics"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
    sample = sample.mapInArrow(describe, "quality int, statistics array<double>").toArrow()
    if not len(sample):
        return None
    return fit_trees(np.array(sample["statistics"].to_pylist()), sample["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: Trees | None, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from the threshold up) in place of columns so named.

    A null text scores as an empty one, and ids and other columns play no part.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def apply(batches):
        for batch in batches:
            scores = [model.score(text_statistics(data, offsets)) if model else np.ones(end - first)
                      for first, end, data, offsets in text_slices(batch.column("text"))]
            scores = np.concatenate([np.zeros(0), *scores])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*kept, "score", "predicted"])

    schema = docs.select(*kept).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*kept).mapInArrow(apply, schema)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), ~held_out("doc_id", 4, 2))
    return score_quality(docs, model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")
