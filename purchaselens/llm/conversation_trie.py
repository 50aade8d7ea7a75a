"""The prefix trie of conversations that begin with turns of another one.

A conversation is rebuilt from the first turns of its base and its own later
turns, but the rebuilt texts are never put together. Every turn is known by a
reference, the SHA-256 of its role and text, and a sequence of turns by a
fingerprint: the polynomial of its references modulo a prime. Fingerprints of
neighbouring stretches compose to that of both together, in any grouping. So the
running product of each conversation gives, with one factor for its base, the
fingerprint of every prefix of the rebuilt one.

Prefixes of equal fingerprint form a node. Each node then checks that all its
members have the same last turn and the same parent, which proves by induction
that their whole sequences are equal.

Subtree sums need no walk through the trie. Each node belongs to its smallest
member, whose nodes are one stretch down to its own end. A node's subtree is
that stretch from the node on, and the whole stretches of its other members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchaselens.session import materialize

PRIME = (1 << 61) - 1
#: Two polynomials make one fingerprint of 122 bits.
BASES = (0x1B873593CC9E2D51, 0x0A5B85F17E3779B9)
#: Turns of one conversation, or members of one node, that a task handles at a time.
BLOCK = 50_000


def symbols(reference: bytes) -> tuple[int, int]:
    """The two numbers, never 0, that stand for a turn in the polynomials."""
    return 1 + int.from_bytes(reference[:8], "big") % (PRIME - 1), 1 + int.from_bytes(reference[8:16], "big") % (PRIME - 1)


def compose(left: tuple[int, int], right: tuple[int, int], length: int) -> tuple[int, int]:
    """The product of a stretch and the one after it, which has ``length`` turns."""
    return tuple((a * pow(base, length, PRIME) + b) % PRIME for a, b, base in zip(left, right, BASES))


def running_products(turns: DataFrame) -> DataFrame:
    """(conv_id, at, chars, ref, product) per turn: its place from 0 and the product of all turns up to it.

    A conversation may reach over many tasks. Each one multiplies what it holds;
    then the last product of every task, one small row each, gives the factor for
    the conversation that goes on in the next.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    ordered = turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    reference = F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256))
    ordered = ordered.select("conv_id", F.char_length("text").cast("long").alias("chars"), reference.alias("ref"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, at, product = TaskContext.get().partitionId(), None, 0, (0, 0)
        for batch in batches:
            places, left, right = [], [], []
            for conv, ref in zip(batch.column("conv_id").to_pylist(), batch.column("ref").to_pylist()):
                if conv != last:
                    last, at, product = conv, 0, (0, 0)
                product = compose(product, symbols(ref), 1)
                places.append(at)
                left.append(product[0])
                right.append(product[1])
                at += 1
            columns = [pa.array([task] * len(places), pa.int32()), *batch.columns, *(pa.array(x, pa.int64()) for x in (places, left, right))]
            yield pa.RecordBatch.from_arrays(columns, ["task", "conv_id", "chars", "ref", "at", "p", "q"])

    parts = materialize(ordered.mapInArrow(multiply, "task int, conv_id long, chars long, ref binary, at long, p long, q long"))
    ends = parts.groupBy("task").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "at", "p", "q")).alias("last")).orderBy("task")
    open_conv, length, product, carried = None, 0, (0, 0), {}
    for row in ends.collect():
        end = row["last"]
        if row["first"] == open_conv:
            carried[row["task"]] = (open_conv, length, product)
        goes_on = end["conv_id"] == open_conv
        product = compose(product if goes_on else (0, 0), (end["p"], end["q"]), end["at"] + 1)
        open_conv, length = end["conv_id"], end["at"] + 1 + (length if goes_on else 0)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            for i, (task, conv) in enumerate(zip(columns["task"], columns["conv_id"])):
                before = carried.get(task)
                if before and before[0] == conv:
                    own = columns["p"][i], columns["q"][i]
                    columns["p"][i], columns["q"][i] = compose(before[2], own, columns["at"][i] + 1)
                    columns["at"][i] += before[1]
            yield pa.RecordBatch.from_pydict(columns, batch.schema)

    return (parts.mapInArrow(carry, parts.schema) if carried else parts).drop("task")


def prefixes(turns: DataFrame, base: Callable[[Column], Column], shared: Callable[[Column], Column], most_shared: int) -> DataFrame:
    """(conv_id, depth, node, parent, ref, chars, last) for every prefix of every rebuilt conversation, the empty one included."""
    products = running_products(turns)
    opening = F.array_sort(F.collect_list(F.when(F.col("at") < most_shared, F.struct("at", "p", "q", "ref", "chars"))))
    known = materialize(products.groupBy("conv_id").agg((F.max("at") + 1).alias("n"), opening.alias("opening")))
    heads = known.select(F.col("conv_id").alias("base"), F.col("opening").alias("head"))
    plans = known.select("conv_id", "n", "opening", base(F.col("conv_id")).cast("long").alias("base"),
                         shared(F.col("conv_id")).cast("int").alias("skip")).join(heads, "base", "left")
    plans = plans.withColumn("head", F.coalesce(F.slice("head", 1, F.col("skip")), F.array().cast(heads.schema["head"].dataType)))
    plans = plans.withColumn("length", F.size("head") + F.greatest(F.col("n") - F.col("skip"), F.lit(0)))
    plans = materialize(plans)
    # Turns of the head, and the conversation itself as a prefix without turns.
    nothing = F.array(F.struct(F.lit(-1).cast("long").alias("at"), *(F.lit(0).cast("long").alias(c) for c in "pq"),
                               F.lit(None).cast("binary").alias("ref"), F.lit(0).cast("long").alias("chars")))
    headed = plans.select("conv_id", "length", F.inline(F.concat(nothing, "head")))
    headed = headed.select("conv_id", (F.col("at") + 1).alias("depth"), "length", "p", "q", "ref", "chars",
                           *(F.lit(0).cast("long").alias(c) for c in ("later", "p0", "q0", "p1", "q1")))
    # A long conversation's plan is repeated for each block of its turns, so no task gets them all.
    before_own = F.when(F.size("head") > 0, F.element_at("head", -1))
    skipped = F.when(F.col("skip") > 0, F.get("opening", F.col("skip") - 1))
    spread = plans.where("n > skip").select(
        "conv_id", "skip", "length", F.size("head").alias("headed"), F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / BLOCK))).alias("block"),
        *(F.coalesce(side[c], F.lit(0)).alias(f"{c}{i}") for i, side in enumerate((before_own, skipped)) for c in "pq"))
    own = products.withColumn("block", F.floor(F.col("at") / BLOCK)).join(spread, ["conv_id", "block"]).where("at >= skip")
    later = F.col("at") - F.col("skip") + 1
    own = own.select("conv_id", (F.col("headed") + later).alias("depth"), "length", "p", "q", "ref", "chars", later.alias("later"), "p0", "q0", "p1", "q1")
    inverses = [pow(b, -1, PRIME) for b in BASES]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, parents = [], []
            for p, q, ref, later, p0, q0, p1, q1 in zip(*(batch.column(c).to_pylist() for c in ("p", "q", "ref", "later", "p0", "q0", "p1", "q1"))):
                # The base's turns stand where the skipped ones stood.
                node = compose((p0 - p1, q0 - q1), (p, q), later) if later else (p, q)
                nodes.append(b"".join(x.to_bytes(8, "big") for x in node))
                parents.append(ref and b"".join(((x - s) * inverse % PRIME).to_bytes(8, "big")
                                                for x, s, inverse in zip(node, symbols(ref), inverses)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "depth", "length", "ref", "chars")), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())],
                ["conv_id", "depth", "length", "ref", "chars", "node", "parent"])

    named = headed.unionByName(own).mapInArrow(name, "conv_id long, depth long, length long, ref binary, chars long, node binary, parent binary")
    return named.withColumn("last", F.col("depth") == F.col("length")).drop("length")


def listed_hashes(members: DataFrame) -> DataFrame:
    """(depth, node, ends_sha256): the SHA-256 of each node's ascending conv_ids, joined by commas.

    Ids are first joined in blocks. A task then reads a node's blocks one after
    another and keeps only the state of the hash.
    """
    blocks = members.groupBy("depth", "node", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for depth, node, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "node", "ids"))):
                if (depth, node) == key:
                    state.update(b",")
                else:
                    done += [(*key, state.hexdigest())] if key else []
                    key, state = (depth, node), hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(HASHED.names, row)) for row in done], HASHED)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(HASHED.names, (*key, state.hexdigest())))], HASHED)

    ordered = blocks.repartition("depth", "node").sortWithinPartitions("depth", "node", "block")
    return ordered.mapInArrow(digest, "depth long, node binary, ends_sha256 string")


HASHED = pa.schema([("depth", pa.int64()), ("node", pa.binary()), ("ends_sha256", pa.string())])


def conversation_trie(turns: DataFrame, base: Callable[[Column], Column], shared: Callable[[Column], Column], most_shared: int) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations.

    ``turns`` has (conv_id, turn, role, text). ``base`` and ``shared`` give, from a
    column of conv_ids, the conversation that each one begins with and how many of
    that one's first turns replace as many of its own; ``most_shared`` is the largest
    such number. A base that does not exist has no turns.

    Turns are ordered by turn (null first), then role and text; a null role or text
    is empty, repeated rows are turns of their own, and rows without a conv_id are
    left out. An empty table has no nodes. Other columns are ignored.
    """
    steps = materialize(prefixes(turns, base, shared, most_shared))
    same = F.min("ref").eqNullSafe(F.max("ref")) & F.min("parent").eqNullSafe(F.max("parent"))
    nodes = materialize(steps.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.max("parent").alias("parent"), same.alias("same")))
    if not nodes.where("not same").isEmpty():
        raise ArithmeticError("different conversations have the same fingerprint; choose other BASES")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["depth", "node"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("chars"), "block": F.floor(F.col("depth") / BLOCK)})
    nodes = materialize(nodes.drop("same"))

    # What a conversation's own nodes hold: all of them, and those from each one on.
    blocks = nodes.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    below = blocks.select("conv_id", "block", F.sum("saved").over(later).alias("below")).where("below > 0")
    onward = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    nodes = nodes.withColumn("onward", F.sum("saved").over(onward)).join(below, ["conv_id", "block"], "left")
    owned = blocks.groupBy("conv_id").agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("leaves")).where("all_saved > 0 or leaves > 0")
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    owned = owned.join(lengths, "conv_id").withColumn("block", F.explode(F.sequence(F.lit(0), F.floor(F.col("depth") / BLOCK)))).drop("depth")
    sums = steps.withColumn("block", F.floor(F.col("depth") / BLOCK)).join(owned, ["conv_id", "block"]).groupBy("depth", "node").agg(
        F.sum("all_saved").alias("members_saved"), F.sum("leaves").alias("n_leaves"), F.min_by("all_saved", "conv_id").alias("first_saved"),
        F.min("conv_id").alias("first"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    told = nodes.join(sums, ["depth", "node"], "left").join(listed_hashes(steps.where("last")), ["depth", "node"], "left")
    told = told.join(parents, ["depth", "parent"], "left")
    # The smallest member counts from this node on; it is the first of the summed ones if it owns anything.
    others = F.coalesce(F.col("members_saved") - F.when(F.col("first") == F.col("conv_id"), F.col("first_saved")).otherwise(0), F.lit(0))
    return told.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("onward") + F.coalesce("below", F.lit(0)) + others).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def shared_openings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trie of all conversations, each begun with up to five turns of the first one of its hundred."""
    return conversation_trie(spark.read.parquet(f"{source_dir}/conversations.parquet"), base=lambda c: c - c % 100,
                             shared=lambda c: F.crc32(c.cast("string").cast("binary")) % 6, most_shared=5)
