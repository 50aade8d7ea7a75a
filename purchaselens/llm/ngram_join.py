"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

The universe of n-gram hashes is cut into equal ranges (segments). Two sets of
at most ``u`` members with similarity t differ in at most
``2u * (1 - t) / (1 + t)`` members, so with ``g + 1`` segments more than that they
agree in at least ``g + 1`` whole segments. Sets are handled in size bands, each with
its own number of segments; a set is indexed in its own band and in the next,
where its larger partners are.

What a set is indexed by follows from what it costs. The content of a filled
segment is one key. An empty segment would match every other set with that gap,
so it has none, and two sets that agree in filled segments nowhere both have more
than ``g`` empty ones. Only such sets get more keys: the one-deletion neighbourhoods
of their segments where these are sure to meet, and otherwise their smallest members,
of which two similar sets always share one. A larger ``g`` means more segments but
fewer such sets; each band takes the ``g`` with the fewest keys to be expected.
Large sets have hundreds of segments, of which about a hundred are indexed: the chance
that two linked sets agree in none of those is below 2 ** -64, that of two words with one hash.

Sets that share a key are candidates, and every link is verified on the full
sets. Equal sets are one class from the start. A group of near copies shares
many keys, so its pairs are not all tried: in each pass every key's members are
compared with one pivot, and members that are connected by then are not
compared again. The few pairs left between different components are then all
tried, so that no link is lost.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.llm.words import mix, shingle_sets, text_slices, word_hashes
from purchaselens.operators.components import connected_components
from purchaselens.session import compact, materialize


def spare_segments(size: int, differ: int) -> int:
    """The ``g`` with which sets of a size that may differ in so many members need the fewest keys."""
    spare = np.arange(4 * differ + 8)
    segments = differ + 1 + spare
    load = size / segments
    empty = segments * np.exp(-load)
    spread = np.sqrt(np.maximum(empty * (1 - (1 + load) * np.exp(-load)), 1e-9))
    too_many = np.array([math.erfc(x) / 2 for x in ((spare + 0.5 - empty) / spread / math.sqrt(2)).tolist()])
    return int(np.argmin(segments - empty + too_many * size))


@functools.lru_cache
def size_bands(threshold: Fraction, doublings: int) -> tuple[list[int], list[int], list[int]]:
    """For sets below ``2 ** doublings`` members: each band's lower size limit, largest difference and number of segments.

    Where no difference is allowed only equal sets can link, and there are no segments.
    """
    limits = [1]
    while limits[-1] <= 1 << doublings:
        limits.append(int(limits[-1] / threshold) + 1)
    differ = [int(2 * (end - 1) * (1 - threshold) / (1 + threshold)) for end in limits[1:]]
    return limits, differ, [n + 1 + spare_segments(size, n) if n else 0 for size, n in zip(limits, differ)]


@functools.lru_cache
def enough_segments(segments: int, differ: int, threshold: Fraction) -> int:
    """How many segments two linked sets need so that the chance to agree in no filled one is below 2 ** -64.

    Hashes fall into any segment alike. One agrees if none of at most ``differ`` members falls into it,
    and is filled if one of the common members does.
    """
    common = threshold ** 2 * differ * (1 + threshold) / (2 * (1 - threshold))
    alike = (1 - 1 / segments) ** differ * (1 - (1 - 1 / segments) ** float(common))
    return min(segments, math.ceil(-64 * math.log(2) / math.log1p(-alike)))


def segment_keys(found: np.ndarray, band: int, segments: int, differ: int, threshold: Fraction) -> np.ndarray:
    """Index keys of one sorted set for a band whose linked sets differ in at most ``differ`` members."""
    edges = np.searchsorted(found, (np.arange(1, segments, dtype=np.uint64) * np.uint64(2**64 // segments)))
    edges = np.concatenate(([0], edges, [len(found)]))
    members = mix(found + np.uint64(1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(members, dtype=np.uint64)))
    content = sums[edges[1:]] - sums[edges[:-1]]
    salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
    held = np.diff(edges)
    full = held > 0
    keys = mix(content[full] + salt[full])
    if segments - len(keys) < segments - differ:
        return keys[:full[:enough_segments(segments, differ, threshold)].sum()]
    # Sets that agree in empty segments only differ by one member or more in each filled one. Where both hold
    # something and differ by one, a deletion meets the other's content; else a segment of several members counts double.
    of = np.repeat(np.arange(segments), held)
    keys = np.concatenate((keys, mix(content[of] - members + salt[of])[held[of] > 1]))
    if full.sum() + (held > 1).sum() > differ:
        return keys
    smallest = members[:len(members) - math.ceil(len(members) * threshold) + 1]
    return np.concatenate((keys, mix(smallest + mix(np.array([band], np.uint64) + np.uint64(1 << 63)))))


def _sets(batches: Iterator[pa.RecordBatch], ngram: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text")):
            words, firsts = word_hashes(data, offsets)
            yield batch.column("node").slice(first, end - first), list(shingle_sets(words, firsts, ngram))


def _identity(found: np.ndarray) -> int:
    """One 63-bit value for a whole set."""
    return int(mix(mix(found).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(found)))[0] >> np.uint64(1))


def outline(found: np.ndarray) -> bytes:
    """Which of ``2 ** k`` slots, given by the low bits of the hashes, hold an odd number of a set's members.

    The two halves of an outline combine to the one with half as many slots.
    """
    slots = 1 << max(6, (4 * len(found) - 1).bit_length())
    return np.packbits(np.bincount((found & np.uint64(slots - 1)).view(np.int64), minlength=slots) & 1, bitorder="little").tobytes()


def ngram_sets(docs: DataFrame, ngram: int) -> DataFrame:
    """(node, n_shingles, class) per row of (node, text); rows with equal sets share a class."""
    def describe(batches):
        for nodes, sets in _sets(batches, ngram):
            yield pa.RecordBatch.from_arrays(
                [nodes, pa.array([len(s) for s in sets], pa.int64()), pa.array([_identity(s) for s in sets], pa.int64())],
                ["node", "n_shingles", "class"])
    return docs.select("node", "text").mapInArrow(describe, "node long, n_shingles long, class long")


def _keys(docs: DataFrame, ngram: int, threshold: Fraction) -> DataFrame:
    """(key, class) index entries of every set."""
    def index(batches):
        for _, sets in _sets(batches, ngram):
            limits, differ, segments = size_bands(threshold, max(map(len, sets), default=1).bit_length() + 1)
            keys, classes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for found in sets:
                own = int(np.searchsorted(limits, len(found), "right")) - 1
                for band in (own, own + 1):
                    if len(found) and segments[band]:
                        keys.append(segment_keys(found, band, segments[band], differ[band], threshold))
                        classes.append(np.full(len(keys[-1]), _identity(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(classes))], ["key", "class"])
    return docs.select("node", "text").mapInArrow(index, "key long, class long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and class, the distinct ones whose key occurs with another class."""
    key, owner, linked = np.zeros(0, np.int64), np.zeros(0, np.int64), False

    def rows(keep):
        return pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(owner[keep])], ["key", "class"])

    for batch in batches:
        # The last row waits for the next batch, which may begin with the same key.
        key = np.append(key[-1:], batch.column("key").to_numpy())
        owner = np.append(owner[-1:], batch.column("class").to_numpy())
        new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[:len(key)]
        key, owner = key[new], owner[new]
        same = key[1:] == key[:-1]
        before = np.append(linked, same)[:len(key)]
        yield rows(np.flatnonzero(before[:-1] | same))
        linked = bool(len(before) and before[-1])
    if linked:
        yield rows(slice(-1, None))


def _maybe_in(rows: DataFrame, column: str, wanted: DataFrame, wanted_column: str, buckets: int = 1 << 20) -> DataFrame:
    """The rows whose value may occur among the wanted ones, before anything is shuffled.

    Values are compared by hash bucket only, so what is broadcast has a fixed
    largest size; the join that follows decides.
    """
    found = wanted.select(F.pmod(F.xxhash64(wanted_column), F.lit(buckets)).alias("bucket")).distinct()
    return rows.join(F.broadcast(found), F.pmod(F.xxhash64(rows[column]), F.lit(buckets)) == found["bucket"], "left_semi")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough.

    Members are dealt to slots, at least four for each, and a set's outline says
    which slots hold an odd number. Every slot where two outlines disagree stands for
    a member of one set only, so full sets, sixteen times as large, only travel for
    pairs that can pass.
    """
    def enough(common: float, total: int) -> bool:
        return common * threshold.denominator >= (total - common) * threshold.numerator

    def possible(x: bytes, y: bytes, total: int) -> bool:
        x, y = (np.frombuffer(outline, np.uint8) for outline in sorted((x, y), key=len))
        while len(y) > len(x):
            y = y[:len(y) // 2] ^ y[len(y) // 2:]
        return enough((total - int(np.bitwise_count(x ^ y).sum())) / 2, total)

    def similar(x: bytes, y: bytes, total: int) -> bool:
        both = np.sort(np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))))
        return enough(int((both[1:] == both[:-1]).sum()), total)

    def passing(test):
        def run(batches):
            for batch in batches:
                total = np.add(batch.column("n_a"), batch.column("n_b")).tolist()
                rows = zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), total)
                kept = pa.array([test(*row) for row in rows], pa.bool_())
                yield batch.select(["a", "b"]).filter(kept)
        return run

    for column, test in (("outline", possible), ("members", similar)):
        pairs = compact(materialize(pairs))
        left = _maybe_in(sets, "class", pairs, "a").select(F.col("class").alias("a"), F.col("n").alias("n_a"), F.col(column).alias("left"))
        right = _maybe_in(sets, "class", pairs, "b").select(F.col("class").alias("b"), F.col("n").alias("n_b"), F.col(column).alias("right"))
        fits = F.least("n_a", "n_b") * threshold.denominator >= F.greatest("n_a", "n_b") * threshold.numerator
        pairs = pairs.join(left, "a").join(right, "b").where(fits).mapInArrow(passing(test), "a long, b long")
    return pairs


def most_apart(threshold: Fraction, places: int = 512) -> int:
    """In how many bits of :func:`smallest_bits` linked sets differ at most, but for a chance below 2 ** -64.

    Each bit differs with a chance of ``(1 - threshold) / 2`` or less; this is the Chernoff bound.
    """
    chance = float(1 - threshold) / 2
    for apart in range(math.ceil(places * chance), places):
        x = apart / places
        if x > chance and places * (x * math.log(x / chance) + (1 - x) * math.log((1 - x) / (1 - chance))) > 64 * math.log(2):
            return apart
    return places


def smallest_bits(found: np.ndarray) -> np.ndarray:
    """For each of 512 ranges the lowest bit of a sorted set's smallest member there; the same member is the smallest of most similar sets."""
    ranges = found >> np.uint64(55)
    first = np.append(True, ranges[1:] != ranges[:-1])[:len(found)]
    bits = np.zeros(512, np.uint8)
    bits[ranges[first].astype(np.int64)] = found[first] & np.uint64(1)
    return np.packbits(bits).view(np.int64)


def _pairs_apart(open_members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs of classes that share a key, lie in different components and may be similar enough.

    Each row carries which of 512 ranges hold an odd number of its set's members.
    Where two sets disagree in that, they differ in a member, so most pairs of small sets just
    below the threshold end inside the join. Large sets differ in most ranges anyway; what
    drops their pairs is how often the smallest members of the ranges differ. A row also has
    the first of its class's smaller keys: two classes that share one of those met there already.
    """
    sketched = sets.select("class", "n", *[F.col(name)[i].alias(f"{name}{i}") for name in ("odd", "low") for i in range(8)])
    keys = open_members.groupBy("class", "component").agg(F.sort_array(F.collect_set("key")).alias("keys"))
    rows = keys.join(sketched, "class").select("*", F.posexplode("keys").alias("place", "key"))
    rows = rows.withColumn("met", F.slice("keys", F.lit(1), F.least("place", F.lit(12)))).drop("keys", "place")
    other = rows.select("key", *[F.col(c).alias(f"{c}_b") for c in rows.columns if c != "key"])
    odd, low = (sum(F.bit_count(F.col(f"{name}{i}").bitwiseXOR(F.col(f"{name}{i}_b"))) for i in range(8)) for name in ("odd", "low"))
    up, down = threshold.numerator, threshold.denominator
    return rows.join(other, "key").where(
        (F.col("class") < F.col("class_b")) & (F.col("component") != F.col("component_b"))
        & (F.least("n", "n_b") * down >= F.greatest("n", "n_b") * up)
        & (odd * (up + down) <= (F.col("n") + F.col("n_b")) * (down - up)) & (low <= most_apart(threshold))
        & ~F.arrays_overlap("met", "met_b")
    ).select(F.col("class").alias("a"), F.col("class_b").alias("b"))


def _components(members: DataFrame, sets: DataFrame, threshold: Fraction, most_passes: int) -> DataFrame:
    """(class, component) of the classes that share keys, from verified links."""
    spark = members.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    labels = members.select("class").distinct().withColumn("component", F.col("class"))
    before = None
    for turn in range(most_passes + 1):
        at = members.join(labels, "class")
        keys = at.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
        keys = keys.groupBy("key").agg(F.sum("n").alias("n"), (F.sum("n") ** 2 - F.sum(F.col("n") ** 2)).alias("apart"))
        keys = keys.where("apart > 0")
        size = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum("apart"), F.lit(0)).alias("apart")).first()
        if not size["rows"]:
            break
        open_members = at.join(keys.select("key"), "key")
        # One pass of pivots joins most groups, and more are worth it while much stays apart and groups still join.
        # The rest is tried pair by pair.
        settled = before is not None and size["apart"] > 0.95 * before
        few = size["apart"] <= (256 if turn else 8) * size["rows"]
        rest = turn == most_passes or settled or few
        before = size["apart"]
        if rest:
            pairs = _pairs_apart(open_members, sets, threshold)
        else:
            pivots = open_members.groupBy("key").agg(
                F.min_by(F.struct("class", "component"), F.xxhash64("class", F.lit(turn))).alias("pivot"))
            pairs = (open_members.join(pivots, "key").where("component != pivot.component")
                     .select(F.least("class", "pivot.class").alias("a"), F.greatest("class", "pivot.class").alias("b")))
        links = compact(materialize(links.unionByName(_verified(pairs.distinct(), sets, threshold))))
        found = connected_components(links, "a", "b").withColumnRenamed("node", "class")
        labels = compact(materialize(members.select("class").distinct().join(found, "class", "left")
                                     .select("class", F.coalesce("component", "class").alias("component"))))
        if rest:
            break
    return labels


def ngram_jaccard_components(docs: DataFrame, ngram: int = 5, threshold: Fraction = Fraction(4, 5),
                             id_column: str = "doc_id", text_column: str = "text", most_passes: int = 12) -> DataFrame:
    """(id, n_shingles, component_id) per document: groups connected by n-gram Jaccard >= threshold.

    Words are runs of non-space bytes with A-Z lower-cased; a text with fewer
    than ``ngram`` words is one n-gram. A null, empty or blank text has no
    n-grams and links with nothing. ``component_id`` is the smallest id of the
    group. Rows that repeat an id are compared each on their own. A row with a null
    id links like any other but never names a group. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    told = materialize(ngram_sets(docs, ngram))
    entries = _keys(docs, ngram, threshold)
    shared = entries.repartition("key").sortWithinPartitions("key", "class").mapInArrow(_shared, "key long, class long")
    shared = compact(materialize(shared))
    # Two near copies share most of their keys, and one of the keys with the same members is enough.
    alike = shared.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("all"),
                                      F.bit_xor(F.xxhash64("class", F.lit(1))).alias("again"))
    members = compact(materialize(
        shared.join(alike.groupBy("n", "all", "again").agg(F.min("key").alias("key")).select("key"), "key")))
    near = members.select("class").distinct()
    first = told.where("n_shingles > 0").groupBy("class").agg(F.min("node").alias("first"))

    def contents(batches):
        for _, sets in _sets(batches, ngram):
            yield pa.RecordBatch.from_arrays(
                [pa.array([_identity(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([outline(s) for s in sets], pa.binary()),
                 pa.array([np.packbits(np.bincount((s >> np.uint64(55)).view(np.int64), minlength=512) & 1).view(np.int64)
                           for s in sets], pa.list_(pa.int64())),
                 pa.array([smallest_bits(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["class", "n", "outline", "odd", "low", "members"])

    first = materialize(first.join(near, "class").select("first"))
    one_each = _maybe_in(docs, "node", first, "first").join(first, F.col("node").eqNullSafe(F.col("first")), "left_semi")
    sets = one_each.mapInArrow(contents, "class long, n long, outline binary, odd array<long>, low array<long>, members binary")
    sets = compact(materialize(sets), rows_per_partition=10_000)
    labels = _components(members, sets, threshold, most_passes)
    labels = labels.select("class", F.col("component").alias("joined"))
    told = told.join(labels, "class", "left").select(
        "node", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("joined", "class")).alias("group"))
    least = told.groupBy("group").agg(F.min("node").alias("least"))
    return told.join(least, "group", "left").select(
        F.col("node").alias(id_column), "n_shingles", F.coalesce("least", "node").alias("component_id"))


def triple_word_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by nine tenths or more."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return ngram_jaccard_components(docs, ngram=3, threshold=Fraction(9, 10))
