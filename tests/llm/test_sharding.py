"""Shards against their law: near-equal sizes, whole rows, gapless slots, copies side by side."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from purchaselens.llm.sharding import write_shards
from purchaselens.session import new_run_dir


def written(spark, docs, **settings):
    stored = write_shards(docs, new_run_dir(spark, "shards"), **settings)
    return [(r.shard, r.slot, r.size, r.document) for r in stored.collect()]


def invented_texts(count: int):
    rng = random.Random(5)
    texts = ["é" * rng.randrange(300) for _ in range(count)]
    return texts + ["copy " * 20] * (count // 2) + [None, "", "x" * 2000]


@pytest.mark.parametrize("task_bytes", [1 << 30, 20_000])
def test_sizes_slots_and_rows(spark, task_bytes):
    texts = invented_texts(4000)
    rows = [(d, t, f"s{d % 3}") for d, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    got = written(spark, docs, shards=7, tolerance=0.01, task_bytes=task_bytes)
    assert sorted(tuple(d) for *_, d in got) == rows
    shards = defaultdict(list)
    for shard, slot, size, document in got:
        assert size == 8 + len((document.text or "").encode())
        shards[shard].append((slot, size, document.text))
    assert sorted(shards) == list(range(7))
    share = sum(size for _, _, size, _ in got) / 7
    for members in shards.values():
        members.sort(key=lambda m: m[0])
        assert [slot for slot, _, _ in members] == list(range(len(members)))
        assert abs(sum(size for _, size, _ in members) - share) <= max(0.02 * share, 2008)
    # The copies fill whole shards: only the first and the last one of them also hold other texts.
    mixed = [s for s, m in shards.items() if 0 < sum(t == texts[4000] for _, _, t in m) < len(m)]
    assert len(mixed) <= 2


def test_small_groups_of_copies_stay_together(spark):
    rng = random.Random(6)
    texts = [f"text {rng.random()} " * 5 for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts * 3)), "doc_id long, text string")
    places = defaultdict(set)
    for shard, _, _, document in written(spark, docs, shards=10):
        places[document.text].add(shard)
    assert all(len(shards) == 1 for shards in places.values())


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b" * 50)], "doc_id long, text string")
    got = written(spark, docs, shards=3)
    assert sorted((size, d.text) for _, _, size, d in got if d.text) == [(9, "a"), (9, "a"), (58, "b" * 50)] and len(got) == 4
    assert len({shard for shard, _, _, d in got if d.text == "a"}) == 1
    assert written(spark, docs.where("false")) == []
