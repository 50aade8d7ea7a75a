"""Vectors as short codes, with codebooks learned where the members live.

A vector is cut into equal parts, and each part is coded by the nearest entry of
its position's codebook. The parts lie in storage by position, entry and salt, so
the task that owns an entry finds its members at home and adds them up there.
After an update only the parts whose nearest entry has changed move to another
owner; all others stay where they are. Salts split an entry that holds many parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.session import materialize

#: Larger components count as this, so that every squared distance fits a long.
MOST = 1 << 26


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the number of the nearest entry (the lowest of equally near ones) and the exact squared distance."""
    apart = (parts ** 2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries ** 2).sum(1)
    found = apart.argmin(1)
    return found, apart[np.arange(len(parts)), found]


def assign(parts: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(row, position, part) rows with the number of their nearest entry and their distance from it; ``was`` is the entry before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            values = batch.column("part").flatten().to_numpy().astype(np.int64).reshape(len(position), -1)
            entry, error = np.zeros((2, len(position)), np.int64)
            for p in np.unique(position):
                at = position == p
                entry[at], error[at] = nearest(values[at], codebooks[p])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "position", "part", "entry")), pa.array(entry.astype(np.int32)), pa.array(error)],
                ["row", "position", "part", "was", "entry", "error"])

    return parts.select("row", "position", "part", "entry").mapInArrow(
        run, "row long, position int, part array<int>, was int, entry int, error long")


def updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of its members; an entry without members stays."""
    sums = [F.sum(F.col("part")[i]).alias(f"s{i}") for i in range(codebooks.shape[2])]
    codebooks = codebooks.copy()
    for position, entry, n, *total in members.groupBy("position", "entry").agg(F.count(F.lit(1)), *sums).collect():
        codebooks[position, entry] = [s // n for s in total]
    return codebooks


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, floored; null for a vector that is null or holds null or non-finite components."""
    vector = vector.cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(F.least(F.greatest(
        x, F.lit(-float(MOST))), F.lit(float(MOST))) * scale))).cast("int"))
    return F.when(~bad, scaled)


def learn_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                salt_rows: int = 200_000) -> tuple[DataFrame, np.ndarray]:
    """The codes of (vec_id, embedding, label) rows, and the codebooks as an array (position, entry, component).

    Codebooks start from the vectors with the smallest ids. Each of ``rounds``
    rounds assigns every part to its nearest entry and moves the entries to the
    means of their members; at the end the parts are assigned once more. All of it
    is exact in whole numbers. The result has vec_id, label, ``entries`` (one
    number for each position) and ``error``, the sum of squared distances.

    Vectors that are null, or hold null or non-finite components, are left out;
    so are those whose length is not a positive multiple of ``parts``, or not that
    of the smallest id left. Components beyond 2**26 after scaling count as that.
    Rows that repeat an id are coded each. An empty table has no codes and empty
    codebooks. Other columns are ignored.
    """
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole_numbers(F.col("embedding"), scale).alias("v"))
    whole = whole.where(f"v is not null and size(v) > 0 and size(v) % {parts} = 0").withColumn("row", F.monotonically_increasing_id())
    whole = materialize(whole)
    width = (whole.agg(F.min_by(F.size("v"), F.struct("vec_id", "v"))).first()[0] or 0) // parts
    whole = whole.where(F.size("v") == width * parts)
    first = [r["v"] for r in whole.orderBy("vec_id", "v").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("v", i * width + 1, F.lit(width)))
    loose = whole.select("row", F.posexplode(cut).alias("position", "part"), F.lit(-1).alias("entry"))
    salts = 1 + whole.count() // salt_rows

    def settle(moving: DataFrame) -> DataFrame:
        return moving.repartition("position", "entry", F.pmod(F.xxhash64("row"), F.lit(salts)))

    members = materialize(settle(assign(loose, codebooks)))
    for left in reversed(range(rounds)):
        codebooks = updated(members, codebooks)
        if left:
            members = assign(members, codebooks)
            members = materialize(members.where("entry = was").unionAll(settle(members.where("entry != was"))))
    coded = assign(members, codebooks).groupBy("row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda x: x["entry"]).alias("entries"),
        F.sum("error").alias("error"))
    return whole.select("row", "vec_id", "label").join(coded, "row").drop("row"), codebooks


def coded_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every embedding, its error, the error of its label, and the hash of the codebooks."""
    codes, codebooks = learn_codes(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    codes = materialize(codes)
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0")))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))
