"""The n-gram join against all pairs of small texts built here."""

from __future__ import annotations

import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from purchaselens.llm.ngram_join import _pairs_apart, most_apart, ngram_jaccard_components, segment_keys, size_bands, smallest_bits

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ngrams(text, n):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def expected(rows, n, threshold):
    sets = [ngrams(t, n) for _, t in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and Fraction(len(x & sets[j]), len(x | sets[j])) >= threshold:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((d, len(s), min(rows[j][0] for j in range(len(rows)) if group[j] == g))
                  for (d, _), s, g in zip(rows, sets, group))


def corpus(seed):
    """Invented texts: copies with a few words changed, in a chain and around a hub, and odd rows."""
    rng = random.Random(seed)
    texts = []
    for length in (4, 9, 12, 13, 25, 60, 150, 400):
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        chain = list(base)
        for _ in range(12):
            hub = list(base)
            for words in (hub, chain):
                for _ in range(rng.randrange(0, max(2, length // 60 + 1))):
                    words[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
                texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "ONE", "one two", "one two three", "One  two\nthree", "é É", " ", "a " * 3000]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize(("n", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (1, Fraction(1, 2))])
def test_equals_all_pairs(spark, n, threshold):
    rows = corpus(n)
    docs = spark.createDataFrame([(d, t, "other") for d, t in rows], "doc_id long, text string, class string").repartition(3)
    got = ngram_jaccard_components(docs, n, threshold)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == expected(rows, n, threshold)


def test_empty_table(spark):
    assert ngram_jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "g h i j k l"), (2, "g h i j k l"), (None, "m")]
    got = ngram_jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id or 0, r.component_id or 0) for r in got.collect())) == [(0, 0), (0, 3), (2, 2), (3, 2), (3, 3)]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)])
def test_linked_sets_always_share_a_key(threshold):
    """Sets of random hashes that are just similar enough, many of them tiny."""
    rng = np.random.default_rng(7)

    def keys(found):
        limits, differ, segments = size_bands(threshold, 12)
        own = int(np.searchsorted(limits, len(found), "right")) - 1
        return {k for b in (own, own + 1) if segments[b] for k in segment_keys(found, b, segments[b], differ[b], threshold).tolist()}

    tried = 0
    for _ in range(12_000):
        pool = np.unique(rng.integers(0, 2**64, rng.choice([2, 3, 5, 8, 13, 30, 90]), dtype=np.uint64))
        common = math.ceil(len(pool) * threshold)
        cut = common + rng.integers(0, len(pool) - common + 1)
        order = rng.permutation(len(pool))
        left, right = np.sort(pool[order[:cut]]), np.sort(pool[np.append(order[:common], order[cut:])])
        if len(left) != len(right) or (left != right).any():
            tried += 1
            assert keys(left) & keys(right)
    assert tried > 2000


def similar_sets(rng, size, threshold):
    """Two sets of random hashes, together ``size`` of them, that are just similar enough."""
    pool = rng.permutation(np.unique(rng.integers(0, 2**64, size, dtype=np.uint64)))
    common = math.ceil(len(pool) * threshold)
    cut = (common + len(pool)) // 2
    return np.sort(pool[:cut]), np.sort(np.append(pool[:common], pool[cut:]))


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(9, 10)])
def test_large_sets_need_few_keys(threshold):
    rng = np.random.default_rng(5)
    limits, differ, segments = size_bands(threshold, 15)
    for size in (1500, 4000, 9000) * 20:
        pair = similar_sets(rng, size, threshold)
        band = int(np.searchsorted(limits, max(map(len, pair)), "right")) - 1
        left, right = (set(segment_keys(s, band, segments[band], differ[band], threshold).tolist()) for s in pair)
        assert left & right and len(left) < 130
        assert np.bitwise_count((smallest_bits(pair[0]) ^ smallest_bits(pair[1])).view(np.uint64)).sum() <= most_apart(threshold)


def test_each_pair_is_tried_once(spark):
    """Two sets that share ten keys make one pair, and a large set of other members makes none with them."""
    rng = np.random.default_rng(6)
    found = [*similar_sets(rng, 6000, Fraction(4, 5)), similar_sets(rng, 6000, Fraction(4, 5))[0]]
    odd = [np.packbits(np.bincount((s >> np.uint64(55)).view(np.int64), minlength=512) & 1).view(np.int64).tolist() for s in found]
    sets = spark.createDataFrame([(c, len(s), odd[c], smallest_bits(s).tolist()) for c, s in enumerate(found)],
                                 "class long, n long, odd array<long>, low array<long>")
    members = spark.createDataFrame([(k, c, c) for k in range(10) for c in range(3)], "key long, class long, component long")
    assert [tuple(r) for r in _pairs_apart(members, sets, Fraction(4, 5)).collect()] == [(0, 1)]
