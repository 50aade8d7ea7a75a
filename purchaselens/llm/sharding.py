"""Documents dealt to shards of nearly equal size by a histogram sort.

Documents are ordered by a key made of hashes: equal texts are neighbours. The
shards are stretches of that order, so all that has to be found is where to cut.
Each round sends a few probe keys to every task; the tasks count the exact bytes
and rows below each probe, and the next probes lie where a cut is still further
from its target than the tolerance. The texts themselves move once, after the
last round, straight to their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchaselens.session import materialize, new_run_dir

#: Low bits of a key, which tell copies of a text apart; the bits above them belong to the text.
COPY_BITS = 24
#: Every key lies from LOW up to, but not at, HIGH.
LOW, HIGH = -1 << 62, 1 << 62


def order_key(text: Column, doc_id: Column) -> Column:
    """A uniform key of 63 bits that is the same in its upper bits for equal texts."""
    low = (1 << COPY_BITS) - 1
    return F.shiftright(F.xxhash64(text), 1).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def below(keys: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows of (key, size) rows whose key is smaller than each ascending probe."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, len(edges) + 1), np.int64)
        for batch in batches:
            cell = np.searchsorted(edges, batch.column("key").to_numpy(), "right")
            np.add.at(held[0], cell, batch.column("size").to_numpy())
            held[1] += np.bincount(cell, minlength=len(edges) + 1)
        cells = np.flatnonzero(held[1])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cells, held[0][cells], held[1][cells])], ["cell", "size", "n"])

    found = keys.mapInArrow(count, "cell long, size long, n long").groupBy("cell").agg(F.sum("size"), F.sum("n")).collect()
    totals = np.zeros((2, len(edges) + 1), np.int64)
    for cell, size, rows in found:
        totals[:, cell] = size, rows
    size, rows = np.cumsum(totals, axis=1)[:, :-1]
    return size, rows


def find_cuts(keys: DataFrame, ranges: int, tolerance: float, probes: int = 8) -> tuple[list[int], list[int]]:
    """The first key of every range but the first, and the rows before each.

    A cut is settled when the bytes below it miss their target by at most
    ``tolerance`` of a range, or when no more than one row or one key lies between
    its two nearest probes. Probes fall between two texts for as long as there is more than one
    text between them, so copies are parted only where a range cannot do without.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    rows = keys.count()
    aims = [total * i / ranges for i in range(1, ranges)]
    # For every cut: the nearest probe at or below its target and the nearest one above, each as (key, bytes, rows).
    under, over = [(LOW, 0, 0)] * len(aims), [(HIGH, total, rows)] * len(aims)
    done = [rows == 0] * len(aims)
    while not all(done):
        wanted = set()
        for i, aim in enumerate(aims):
            if not done[i]:
                (a, at_a, _), (b, at_b, _) = under[i], over[i]
                # Keys are uniform, so the target most likely lies near where a straight line puts it.
                guess = a + int((b - a) * (aim - at_a) / max(1, at_b - at_a))
                spots = [guess + (b - a) * j // 256 for j in (-2, -1, 0, 1, 2)]
                spots += [a + (b - a) * j // (probes + 1) for j in range(1, probes + 1)]
                if b - a > 2 << COPY_BITS:
                    spots = [s >> COPY_BITS << COPY_BITS for s in spots]
                    spots.append(((a >> COPY_BITS) + 1) << COPY_BITS)
                wanted |= {min(max(s, a + 1), b - 1) for s in spots}
        tried = sorted(wanted)
        known = list(zip(tried, *(x.tolist() for x in below(keys, tried))))
        edges = np.array([size for _, size, _ in known])
        for i, aim in enumerate(aims):
            if not done[i]:
                at = int(np.searchsorted(edges, aim, "right"))
                under[i] = max([under[i], *known[max(0, at - 1):at]])
                over[i] = min([over[i], *known[at:at + 1]])
                between = min(over[i][0] - under[i][0], over[i][2] - under[i][2])
                done[i] = between <= 1 or min(aim - under[i][1], over[i][1] - aim) <= tolerance * total / ranges
    cuts = [min(pair, key=lambda p: abs(p[1] - aim)) for *pair, aim in zip(under, over, aims)]
    return [key for key, _, _ in cuts], [before for _, _, before in cuts]


def write_shards(docs: DataFrame, path: str, shards: int = 24, tolerance: float = 0.01, task_bytes: int = 1 << 30) -> DataFrame:
    """Write documents to a new folder with one subfolder ``shard=N`` for each shard, and return what it holds.

    A document's size is that of its text in UTF-8 plus 8 bytes, and a shard's
    size misses an equal share by at most ``tolerance`` of it, or by one document
    where that is larger. Each row holds ``slot`` (its place in the shard, from
    0), ``size`` and the whole input row as ``document``, so its columns may have
    any name. Equal texts lie next to each other. A null text has size 8; rows
    that repeat an id and a text are kept and stay together; a shard with nothing
    in it has no folder. A task sorts about ``task_bytes``, whatever a shard's size.
    """
    text, whole = docs["text"].cast("string"), F.struct(*[docs[c] for c in docs.columns])
    sized = docs.select(order_key(text, docs["doc_id"]).alias("key"),
                        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"), whole.alias("document"))
    keys = materialize(sized.select("key", "size"))
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(1, -(-total // (shards * task_bytes)))
    cuts, before = find_cuts(keys, shards * parts, tolerance)
    edges = np.array(cuts, np.int64)
    # Rows of a shard before each of its parts.
    starts = [0, *before]
    starts = np.array([n - starts[i - i % parts] for i, n in enumerate(starts)], np.int64)

    @F.pandas_udf("struct<part int, first long>")
    def place(key: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(edges, key.to_numpy(), "right")
        return pd.DataFrame({"part": part.astype(np.int32), "first": starts[part]})

    placed = sized.withColumn("place", place("key")).select("*", "place.*").drop("place")
    placed = placed.withColumn("shard", F.floor(F.col("part") / parts).cast("int")).repartitionById(shards * parts, "part")
    order = [F.col("key"), F.col("document.doc_id"), F.xxhash64("document.text")]
    in_part = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*order))
    stored = placed.select((F.col("first") + in_part - 1).alias("slot"), "size", "document", "shard")
    stored.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(stored.schema).parquet(path)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to 24 shards of nearly equal size and list where each one lies."""
    stored = write_shards(spark.read.parquet(f"{source_dir}/documents.parquet"), new_run_dir(spark, "shards"))
    text = F.coalesce(F.col("document.text"), F.lit("")).cast("binary")
    return stored.select(
        F.col("document.doc_id").alias("doc_id"), "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
