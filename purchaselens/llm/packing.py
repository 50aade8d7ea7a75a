"""Packing documents into training sequences by order-preserving dynamic programming.

The documents of a task are laid end to end and cut into windows of at most
``size`` tokens. A cut is best at the end of a document, costs a little at the
end of a sentence and more within one; padding costs one per token. The
cheapest cut list follows from one pass over the possible cuts: a window that
ends at cut j begins at the cut i within reach for which cost(i) + i is least,
and a monotone queue keeps that minimum at hand.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from purchaselens.llm.token_ids import encoder, tokenizer_path

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def possible_cuts(document_ends: np.ndarray, sentence_ends: np.ndarray, sentence_cost: float, word_cost: float,
                  step: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Ascending cut positions from 0 to the last document's end, and the cost of each.

    Stretches without a sentence end can be cut after every ``step`` tokens.
    """
    known = np.union1d(np.append(0, document_ends), sentence_ends)
    gaps = np.flatnonzero(np.diff(known) > step)
    inner = [np.arange(known[i] + step, known[i + 1], step) for i in gaps]
    cuts = np.union1d(known, np.concatenate([known[:0], *inner]))
    cost = np.full(len(cuts), word_cost)
    cost[np.searchsorted(cuts, known)] = sentence_cost
    cost[np.searchsorted(cuts, document_ends)] = 0
    return cuts, cost


def choose_cuts(cuts: np.ndarray, cost: np.ndarray, size: int) -> list[int]:
    """Window ends (ascending positions) with the least padding plus cut costs.

    The last window's padding is not counted: :func:`window_ends` removes it.
    """
    places, costs = cuts.tolist(), cost.tolist()
    total, before = [0.0] * len(places), [0] * len(places)
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, 0)])  # cost(i) + i, position i, index; both first ones ascend
    for j in range(1, len(places)):
        here = places[j]
        while queue[0][1] < here - size:
            queue.popleft()
        least, _, before[j] = queue[0]
        total[j] = value = least + size - here + costs[j]
        value += here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    last = len(places) - 1
    near = range(int(np.searchsorted(cuts, places[last] - size)), last)
    at = min(near, key=total.__getitem__, default=0)
    ends = [places[last]]
    while at:
        ends.append(places[at])
        at = before[at]
    return ends[::-1]


def window_ends(cuts: np.ndarray, cost: np.ndarray, size: int) -> np.ndarray:
    """The chosen window ends, with the last window cut into powers of two, which need no padding."""
    ends = choose_cuts(cuts, cost, size)
    at, last = (ends[-2] if len(ends) > 1 else 0), ends.pop()
    for bit in reversed(range(size.bit_length())):
        if (last - at) >> bit & 1:
            at += 1 << bit
            ends.append(at)
    return np.array(ends)


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, sentence_cost: float = 4.0,
         word_cost: float = 16.0, most_tokens: int = 1_000_000, keep_ids: bool = True,
         most_words: int = 400_000) -> DataFrame:
    """One row per piece of a document in a sequence, documents in the order in which each task reads them.

    ``start`` and ``length`` say which of the document's ids the piece holds and
    ``offset`` where it lies in the sequence; ``ids`` has them as little-endian
    uint32 (null without ``keep_ids``). Every document ends with ``end_id``, so a
    null or empty text is that id alone. Repeated rows are packed each. A task
    lays out about ``most_tokens`` ids at a time, always whole documents, so its
    memory does not grow with its share of the corpus. Fewer ``most_words`` kept with
    their ids save memory and cost time. Other columns are ignored.
    """
    def lay_out(names: list, texts: list[bytes], first: int, ends_sentence: np.ndarray) -> tuple[pa.RecordBatch, int]:
        ids = np.frombuffer(b"".join(texts), "<u4")
        ends = np.cumsum([len(t) // 4 for t in texts])
        starts = np.append(0, ends[:-1])
        cuts, cost = possible_cuts(ends, np.flatnonzero(ends_sentence[ids]) + 1, sentence_cost, word_cost)
        windows = window_ends(cuts, cost, size)
        window_starts = np.append(0, windows[:-1])
        last = np.union1d(ends, windows)
        begin = np.append(0, last[:-1])
        doc = np.searchsorted(starts, begin, "right") - 1
        window = np.searchsorted(window_starts, begin, "right") - 1
        pieces = [ids[a:b].tobytes() for a, b in zip(begin.tolist(), last.tolist())]
        columns = [pa.array(names, pa.int64()).take(pa.array(doc)), begin - starts[doc], last - begin,
                   np.array([zlib.crc32(p) for p in pieces], np.int64), (ends - starts)[doc], first + window,
                   begin - window_starts[window], pa.array(pieces if keep_ids else [None] * len(pieces), pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PIECES.split(", ")]), len(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, most_words), np.array([end_id], "<u4").tobytes()
        marks = encode.ends_sentence()
        marks = np.append(marks, np.zeros(max(0, end_id + 1 - len(marks)), bool))
        number = TaskContext.get().partitionId() << 40
        names, texts, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                names.append(name)
                texts.append(encode.encode(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= most_tokens:
                    rows, used = lay_out(names, texts, number, marks)
                    yield rows
                    names, texts, held, number = [], [], 0, number + used
        if names:
            yield lay_out(names, texts, number, marks)[0]

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's ids lie in sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, keep_ids=False).drop("ids")
