"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

A text is the best-scoring sequence of vocabulary pieces. No piece reaches over
the blank before a word, so each distinct word is solved once, and words of
equal length are solved together: at every position, the hashes of all
substrings that end there are looked up among the sorted piece hashes, and one
maximum over the substrings sets the best score and the way back for all words.

Characters outside the vocabulary become byte pieces, so decoding gives back the
text; only a text's own U+2581 signs come back as blanks, which the format writes
with that sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from purchaselens.llm.token_ids import tokenizer_path
from purchaselens.llm.words import mix

BLANK = "▁"
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _characters(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


class PieceEncoder:
    """A model file's pieces with scores, and the words solved so far.

    ``ranked`` is for models whose scores are merge ranks (BPE) and not log
    probabilities: the score of rank r is then -log(1000 + r), as word
    frequencies fall with their rank.
    """

    def __init__(self, processor: SentencePieceProcessor, ranked: bool = False, most_words: int = 300_000):
        m, self.most_words = processor, most_words
        every = range(m.get_piece_size())
        usable = [i for i in every if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        pieces = [m.id_to_piece(i) for i in usable]
        scores = np.array([m.get_score(i) for i in usable])
        scores = -np.log(1000 - scores) if ranked else scores
        keys = np.zeros(len(pieces), np.uint64)
        lengths = np.array([len(p) for p in pieces])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            keys[at] = self._sums(_characters([pieces[i] for i in at]))[:, -1]
        order = np.argsort(keys)
        self.keys, self.scores, self.ids = keys[order], scores[order], np.array(usable)[order]
        self.longest, self.unknown = int(lengths.max()), scores.min() - 10
        self.byte_ids = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.content = [bytes([self.byte_ids.index(i)]) if m.is_byte(i) else b"" if m.is_control(i) else
                        m.id_to_piece(i).encode() for i in every]
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _sums(characters: np.ndarray) -> np.ndarray:
        """Running sums from which the hash of any substring is read."""
        values = mix(characters.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, characters.shape[1])
        return np.hstack((np.zeros((len(values), 1), np.uint64), np.cumsum(values, axis=1, dtype=np.uint64)))

    def solve(self, words: list[str]) -> list[bytes]:
        """Ids (little-endian uint32) of equally long words."""
        characters = _characters(words)
        n, length = characters.shape
        sums, inverse = self._sums(characters), _powers(_INVERSE, length)
        best, back, piece = np.zeros((n, length + 1)), np.zeros((n, length + 1), int), np.zeros((n, length + 1), int)
        rows = np.arange(n)
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            hashes = (sums[:, end, None] - sums[:, starts]) * inverse[starts]
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            found = self.keys[at] == hashes
            score = np.where(found, self.scores[at], -np.inf)
            score[:, -1] = np.where(found[:, -1], score[:, -1], self.unknown)
            total = best[:, starts] + score
            pick = total.argmax(1)
            best[:, end], back[:, end] = total[rows, pick], starts[pick]
            piece[:, end] = np.where(found[rows, pick], self.ids[at[rows, pick]], -1)
        # Walk all words back together; a word that has arrived stays at 0.
        out, place, used = np.zeros((n, length), "<i4"), np.full(n, length), np.zeros(n, int)
        while (going := np.flatnonzero(place)).size:
            used[going] += 1
            here = place[going]
            out[going, length - used[going]] = np.where(piece[going, here] < 0, -1 - characters[going, here - 1].astype(int), piece[going, here])
            place[going] = back[going, here]
        odd = (out < 0).any(1)
        return [self._with_bytes(row[length - u:]) if o else row[length - u:].tobytes() for row, u, o in zip(out, used, odd)]

    def _with_bytes(self, ids: np.ndarray) -> bytes:
        found: list[int] = []
        for i in ids.tolist():
            found += [i] if i >= 0 else [self.byte_ids[b] for b in chr(-1 - i).encode("utf-8", "surrogatepass")]
        return np.array(found, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian uint32; a null text has none."""
        split = [_WORD.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(self.known) > self.most_words:
            self.known.clear()
        new: dict[int, list[str]] = {}
        for word in {w for words in split for w in words} - self.known.keys():
            new.setdefault(len(word), []).append(word)
        for length, words in new.items():
            step = 1 + 50_000 // length
            for i in range(0, len(words), step):
                self.known.update(zip(words[i:i + step], self.solve(words[i:i + step])))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian uint32 ids."""
        text = b"".join(map(self.content.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
        return text.replace(BLANK, " ")[1:]


_encoders: dict[tuple[str, bool], PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model_path: str, ranked: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) per row of (doc_id, text).

    ``ids`` are little-endian uint32 and ``decoded`` is the text made from them. A
    null or empty text has no ids and decodes to an empty one. Repeated rows are
    encoded each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = model_path, ranked
        if key not in _encoders:
            _encoders[key] = PieceEncoder(SentencePieceProcessor(model_file=model_path), ranked)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                ids = _encoders[key].encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([_encoders[key].decode(i) for i in ids], pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded string")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length and checksum of every document's piece ids, and the checksum of the text decoded from them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), ranked=True)
    return found.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), F.char_length("decoded").cast("long").alias("n_chars"),
                        F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))
