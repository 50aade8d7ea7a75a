"""Near duplicates among embeddings through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), and an
inverted list for each pair of pivots holds the vectors that have both among
their nearest. Two vectors meet in a list when they share at least two pivots,
and only then is their cosine worked out. The pivots are random directions, so
that copies in the data cannot crowd them, and their number grows with the
square root of the table, which keeps the lists short at every size.

Equal vectors are one entry with a count. A list too long for one task is cut
into blocks, and every pair of blocks is compared by itself. Pairs leave a task
as one count for each vector and a spanning forest of their links.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.operators.components import connected_components
from purchaselens.session import materialize


def nearest_pivots(vectors: np.ndarray, pivots: int, nearest: int) -> np.ndarray:
    """Ascending numbers of each unit vector's nearest pivots, out of so many random directions."""
    points = np.random.default_rng(11).standard_normal((pivots, vectors.shape[1])).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    found = [np.argpartition(-(part @ points.T), nearest - 1, axis=1)[:, :nearest]
             for part in np.array_split(vectors.astype(np.float32), 1 + len(vectors) // 1000)]
    return np.sort(np.concatenate(found), axis=1).astype(np.int64)


def first_shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows of ascending pivots, the list (first shared pivot << 32 | second) in which the pair counts."""
    shared = (left[:, :, None] == right[:, None, :]).any(2)
    rows, first = np.arange(len(left)), shared.argmax(1)
    shared[rows, first] = False
    return left[rows, first] << 32 | left[rows, shared.argmax(1)]


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row it is connected with."""
    linked = linked | np.eye(len(linked), dtype=bool)
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(linked)).min(1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def embedding_links(vectors: DataFrame, threshold: float = 0.93, nearest: int | None = None, most_block: int = 1000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of (vec_id, embedding, label).

    Rows link when their labels are equal and their cosine reaches ``threshold``.
    A null label, and a vector that is null, empty, zero or holds a null or
    non-finite number, links with nothing, and vectors of different length never
    link. ``component_id`` is the smallest id that links lead to. Rows that
    repeat an id are linked each on their own; a null id links but names no
    group. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists("v", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(~bad, F.lit(False))
    rows = rows.select("vec_id", F.when(usable, F.struct("label", F.xxhash64("v").alias("h"), F.xxhash64(F.lit(1), "v").alias("g"))).alias("same"),
                       "label", "v")
    entries = rows.where("same is not null").groupBy("same").agg(
        F.count(F.lit(1)).alias("n"), F.first("label").alias("label"), F.first("v").alias("v"))
    entries = materialize(entries.select(F.xxhash64("same").alias("entry"), "same", "n", F.xxhash64("label", F.size("v")).alias("within"), "v"))
    size = entries.count()
    pivots = max(32, int(4 * size ** 0.5))
    # Among more pivots two near vectors share fewer, so each tenfold growth from a million on adds one.
    nearest = nearest or 6 + max(0, len(str(size)) - 6)

    def describe(batches):
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                near = nearest_pivots(_matrix(part.column("v")), pivots, nearest)
                near = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), nearest).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("entry"), near], ["entry", "near"])

    near = entries.select("entry", "v").mapInArrow(describe, "entry long, near array<long>")
    pairs = [F.shiftleft(F.col("near")[i], 32).bitwiseOR(F.col("near")[j]) for i, j in combinations(range(nearest), 2)]
    listed = materialize(entries.select("entry", "within", "n").join(near, "entry").withColumn("list", F.explode(F.array(*pairs))))
    lists = listed.groupBy("within", "list").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / most_block).cast("int")
    placed = (listed.join(lists, ["within", "list"]).withColumn("own", F.pmod(F.hash("entry"), parts))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))))
    # One task compares many short lists, so lists are dealt to groups of about 10,000 entries.
    groups = 1 + listed.count() // 10_000
    placed = placed.select(
        "within", "list", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "entry", "n", "near"
    ).withColumn("task", F.pmod(F.xxhash64("within", "list", "a", "b"), F.lit(groups)))

    def compare(table: pa.Table) -> pa.Table:
        keys = np.column_stack([table[c].to_numpy() for c in ("within", "list", "a", "b")])
        order = np.lexsort(keys.T[::-1])
        keys = keys[order]
        edges = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        entry, n, own = (table[c].to_numpy()[order] for c in ("entry", "n", "own"))
        near = table["near"].combine_chunks().flatten().to_numpy().reshape(-1, nearest)[order]
        unit = _matrix(table["v"])[order]
        out = []
        for first, end in zip(edges, np.append(edges[1:], len(keys))):
            at = slice(first, end)
            linked = unit[at] @ unit[at].T >= threshold
            np.fill_diagonal(linked, False)
            if keys[first, 2] != keys[first, 3]:
                linked &= own[at][:, None] != own[at]
            x, y = np.nonzero(linked)
            if len(x):
                counts = first_shared(near[at][x], near[at][y]) == keys[first, 1]
                out.append((entry[at], np.bincount(x, n[at][y] * counts, end - first).astype(np.int64), entry[at][forest(linked)]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["entry", "links", "root"])

    found = placed.join(entries.select("entry", "v"), "entry").groupBy("task").applyInArrow(compare, "entry long, links long, root long")
    found = materialize(found.where("links > 0 or entry != root"))
    joined = connected_components(found, "entry", "root").select(F.col("node").alias("entry"), "component")
    counted = found.groupBy("entry").agg(F.sum("links").alias("links"))
    told = entries.select("entry", "same", "n").join(counted, "entry", "left").join(joined, "entry", "left").select(
        "same", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "entry").alias("component"))
    rows = rows.select("vec_id", "same").join(told, "same", "left")
    least = rows.groupBy("component").agg(F.min("vec_id").alias("least"))
    own = F.coalesce("least", "vec_id")
    return rows.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        F.col("vec_id").eqNullSafe(own).alias("kept"))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, groups and kept vectors of all embeddings."""
    return embedding_links(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
