"""Token ids stored as Re-Pair grammars, readable document by document.

Documents are laid out in ascending id order and cut into blocks of whole
documents. In each block frequent pairs of neighbouring symbols are replaced by
a new symbol, again and again; the pairs are the block's rules. Pairs never hold
the end id, so no symbol reaches across two documents.

A store is a folder of Parquet files with one row per block:

* ``shard``, ``block``: the blocks' order; ``before``: ids in the shard's earlier blocks
* ``doc_ids``: the documents; ``symbol_ends``: where each one's symbols end
* ``terminals``: the smallest rule symbol; ``rules``: left and right symbol of
  each rule, little-endian uint32; ``lengths``: how many ids each rule expands to
* ``symbols``: the block itself, uint16 where every symbol fits, else uint32
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchaselens.llm.token_ids import encoder, tokenizer_path
from purchaselens.llm.words import text_slices
from purchaselens.session import new_run_dir

BLOCK = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("before", pa.int64()), ("n_ids", pa.int64()),
                   ("doc_ids", pa.list_(pa.int64())), ("symbol_ends", pa.list_(pa.int64())), ("terminals", pa.int64()),
                   ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
BLOCK_SQL = ("shard long, block long, before long, n_ids long, doc_ids array<long>, symbol_ends array<long>, "
             "terminals long, rules binary, lengths binary, symbols binary")


def choose_pairs(codes: np.ndarray, least: int, most: int) -> np.ndarray:
    """Sorted codes (left << 32 | right) of the commonest pairs that cannot overlap each other."""
    codes, counts = np.unique(codes, return_counts=True)
    often = np.flatnonzero(counts >= least)
    lefts, rights, chosen = set(), set(), []
    for code in codes[often[np.argsort(-counts[often], kind="stable")]][:4 * most].tolist():
        left, right = code >> 32, code & 0xFFFFFFFF
        if left not in rights and right not in lefts and len(chosen) < most:
            lefts.add(left)
            rights.add(right)
            chosen.append(code)
    return np.sort(np.array(chosen, np.uint64))


def compress(ids: np.ndarray, end_id: int, terminals: int, least: int = 64,
             most_rules: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules): each round replaces many frequent pairs at once, until none is left; rules has one row (left, right) each."""
    symbols, rules, used = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)], 0
    while True:
        # Counts by a short hash rule out most pairs before the exact count.
        slots = (symbols[:-1] * np.uint32(0x9E3779B1) ^ symbols[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(14)
        often = np.bincount(slots, minlength=1 << 18) >= least
        at = np.flatnonzero(often[slots] & (symbols[:-1] != end_id) & (symbols[1:] != end_id))
        codes = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        pairs = choose_pairs(codes, least, most_rules)
        if not len(pairs):
            break
        rule = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
        hit = pairs[rule] == codes
        at, rule = at[hit], rule[hit]
        # Only a pair of equal symbols can overlap itself: in a run of neighbouring hits every other one counts.
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) == 1, 0, place))
        alone = (place - run) % 2 == 0
        at, rule = at[alone], rule[alone]
        symbols[at] = terminals + used + rule
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(np.column_stack((pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF))).astype(np.uint32))
        used += len(pairs)
    return symbols, np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, terminals: int) -> np.ndarray:
    """How many ids each rule stands for; a rule only uses symbols of earlier rules."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append(sum(1 if x < terminals else lengths[x - terminals] for x in (left, right)))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The ids of any stretch of symbols."""
    symbols = symbols.astype(np.uint32)
    while len(at := np.flatnonzero(symbols >= terminals)):
        pairs = rules[symbols[at] - terminals]
        grown = np.repeat(symbols, np.where(symbols >= terminals, 2, 1))
        first = at + np.arange(len(at))
        grown[first], grown[first + 1] = pairs[:, 0], pairs[:, 1]
        symbols = grown
    return symbols


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 1_000_000) -> None:
    """Encode (doc_id, text) rows and write them to a new folder.

    A null text counts as empty, and ``end_id`` closes every document. Null ids
    come first; rows that repeat an id are stored each. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        terminals = max(encode.tokenizer.get_vocab_size(), end_id + 1)
        shard, block, before, names, texts, held = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            symbols, rules = compress(ids, end_id, terminals)
            width = "<u2" if terminals + len(rules) <= 1 << 16 else "<u4"
            # Every document closes with the end id, which only a text's own end id could also hold.
            per_symbol = np.append(np.ones(terminals, np.int64), expansion_lengths(rules, terminals))[symbols]
            ends = np.searchsorted(np.cumsum(per_symbol), np.cumsum([len(t) // 4 for t in texts])) + 1
            row = {"shard": shard, "block": block, "before": before, "n_ids": len(ids), "doc_ids": names,
                   "symbol_ends": ends.tolist(), "terminals": terminals, "rules": rules.astype("<u4").tobytes(),
                   "lengths": expansion_lengths(rules, terminals).astype("<u4").tobytes(),
                   "symbols": symbols.astype(width).tobytes()}
            return pa.RecordBatch.from_pylist([row], BLOCK)

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for first, last, _, _ in text_slices(batch.column("text"), 16_000_000):
                    part = batch.slice(first, last - first)
                    yield from zip(part.column("doc_id").to_pylist(), encode.encode_all(part.column("text")).to_pylist())

        for name, ids in encoded():
            names.append(name)
            texts.append(ids + end)
            held += len(texts[-1]) // 4
            if held >= block_ids:
                yield packed()
                block, before, names, texts, held = block + 1, before + held, [], [], 0
        if names:
            yield packed()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCK_SQL).write.parquet(path)


def read_documents(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) per stored document.

    ``start`` counts the ids of all documents before it in the whole store;
    ``ids`` are little-endian uint32 (null without ``keep_ids``).
    """
    blocks = spark.read.parquet(path)
    # One row per shard, so this window is as small as the number of files.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                wide = row["terminals"] + len(rules) > 1 << 16
                symbols = np.frombuffer(row["symbols"], "<u4" if wide else "<u2")
                lengths = np.append(np.ones(row["terminals"], np.int64), np.frombuffer(row["lengths"], "<u4"))
                ends = np.cumsum(lengths[symbols])[np.array(row["symbol_ends"]) - 1]
                starts = np.append(0, ends[:-1])
                ids = expand(symbols, rules, row["terminals"]).astype("<u4")
                parts = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + row["first"]), pa.array(ends - starts),
                     pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                     pa.array(parts if keep_ids else [None] * len(parts), pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    blocks = blocks.join(F.broadcast(shards), "shard").select(
        "before", "first", "doc_ids", "symbol_ends", "terminals", "rules", "lengths", "symbols")
    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new store and list what it holds."""
    path = new_run_dir(spark, "token-ids")
    write_store(spark.read.parquet(f"{source_dir}/documents.parquet"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_documents(spark, path, keep_ids=False).drop("ids")
