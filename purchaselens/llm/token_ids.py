"""Token ids of whole texts from a tokenizer file, encoding each distinct word once per worker."""

from __future__ import annotations

import codecs
import os
import re
import string
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


def byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be printed, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Known(dict):
    """Ids of pieces as little-endian uint32 bytes, encoded when first asked for.

    Only short pieces are kept, so their number bounds the memory also where
    writing without blanks makes a piece of a whole text.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self.encode(piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts exactly as the tokenizers library does, without adding special tokens.

    It serves tokenizers that drop white space, or that put one blank at the
    front of the word after it. Both encode a text as the sum of its words, so
    words are looked up in a bounded table, and a comma or full stop after a
    letter is a token of its own. Where the blanks count, a text with white space
    that is not a single blank or line break between two words is given to the
    library as a whole.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.characters = self.tokenizer.model, byte_characters()
        self.blanks_count = self._whole(" a") != self._whole("a")
        self.case_counts = self._whole("A") != self._whole("a")
        letters = [c for c in map(chr, range(0x80, 0x250)) if c.isalpha() and c.lower().isalpha()]
        self.plain_letters = self.blanks_count or all(self._whole(c) == self._letters(c if self.case_counts else c.lower()) for c in letters)
        self.marks = {mark: self._whole(mark) for mark in ",.\n"}
        self.first = _Known(self._first, most_words)
        self.later = _Known(self._later, most_words)

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str, blank: str = "") -> bytes:
        """Ids of a word of letters alone, which needs no splitting, only its bytes in the vocabulary's characters."""
        if not word.isascii():
            word = codecs.charmap_decode(word.encode(), "strict", self.characters)[0]
        return _packed([t.id for t in self.model.tokenize(self.characters[32] + word if blank else word)])

    def _simple(self, word: str) -> bool:
        """Whether the tokenizer changes nothing in a word but its case: accents stay, and letters do not combine."""
        return word.isascii() or self.plain_letters and max(word) < "\u0250"

    def _word(self, word: str, blank: str = "") -> bytes:
        """Ids of a word, after a blank or not."""
        if word.isalpha() and (self.blanks_count or self._simple(word)):
            return self._letters(word, blank)
        return self._whole(blank + word)

    def _first(self, piece: str) -> bytes | None:
        if self.blanks_count and (not piece or piece[0].isspace() or piece[-1].isspace()):
            return None
        if piece[-1:] in self.marks and piece[-2:-1].isalpha():
            return self._sum(self.first[piece[:-1]], self.marks[piece[-1]])
        if not self.case_counts and piece != (lower := piece.lower()) and self._simple(piece):
            return self.first[lower]
        return self._word(piece)

    def _later(self, piece: str) -> bytes | None:
        if piece[:1] == "\n":
            return self._sum(self.marks["\n"], self.first[piece[1:]])
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return None
        if piece[-1] in self.marks and piece[-2:-1].isalpha():
            return self._sum(self.later[piece[:-1]], self.marks[piece[-1]])
        return self._word(piece, " ")

    @staticmethod
    def _sum(left: bytes | None, right: bytes | None) -> bytes | None:
        return None if left is None or right is None else left + right

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian uint32 bytes; a null text has none."""
        if not text:
            return b""
        if not self.blanks_count:
            return b"".join(map(self.first.__getitem__, text.replace("\n", " ").split(" ")))
        pieces = text.replace("\n", " \n").split(" ")
        parts = [self.first[pieces[0]], *map(self.later.__getitem__, pieces[1:])]
        return self._whole(text) if None in parts else b"".join(parts)

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words of letters that follow a blank."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " ")[0].as_py()
        blank, tokenize = self.characters[32], self.model.tokenize
        text = codecs.charmap_decode(text.encode(), "strict", self.characters)[0]
        ids = pa.array([[t.id for t in tokenize(blank + word)] for word in text.split(blank)], pa.large_list(pa.uint32()))
        ends = pc.multiply(ids.offsets, 4)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, ends.buffers()[1], ids.values.buffers()[1]])

    def _after_blanks(self, pieces: pa.Array) -> pa.Array:
        """Ids of distinct pieces that follow a blank. Words of letters are encoded once, whatever marks close them."""
        stems = pc.utf8_rtrim(pieces, string.punctuation)
        plain = pc.utf8_is_alpha(stems)
        if not pc.any(plain).as_py():
            return pa.array(map(self.later.__getitem__, pieces.to_pylist()), pa.large_binary())
        words = stems.filter(plain).dictionary_encode()
        marks = pc.replace_substring_regex(pieces.filter(plain), f"(?s)^.*[^{re.escape(string.punctuation)}]", "").dictionary_encode()
        closing = pa.array(map(self._whole, marks.dictionary.to_pylist()), pa.large_binary())
        found = pc.binary_join_element_wise(self._words(words.dictionary).take(words.indices), closing.take(marks.indices),
                                            pa.scalar(b"", pa.large_binary()))
        others = pa.array(map(self.later.__getitem__, pieces.filter(pc.invert(plain)).to_pylist()), pa.large_binary())
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([found, others]).take(pa.array(np.argsort(order)))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """What :meth:`encode` gives for each text. Where blanks count, a piece is looked up once for all places where it occurs."""
        if not self.blanks_count or not len(texts):
            return pa.array(map(self.encode, texts.to_pylist()), pa.large_binary())
        texts = texts.cast(pa.large_string()).fill_null("")
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        lengths = pc.list_value_length(lists).to_numpy()  # an empty text is one empty piece
        ends = np.cumsum(lengths)
        firsts = ends - lengths
        pieces = lists.flatten()
        heads = pa.array(map(self.first.__getitem__, pieces.take(pa.array(firsts)).to_pylist()), pa.large_binary())
        pieces = pieces.dictionary_encode()
        known = pa.concat_arrays([self._after_blanks(pieces.dictionary), heads])
        at = pieces.indices.to_numpy().astype(np.int64)
        at[firsts] = np.arange(len(known) - len(heads), len(known))
        if known.null_count:
            odd = np.flatnonzero(np.logical_or.reduceat(known.is_null().to_numpy(zero_copy_only=False)[at], firsts)).tolist()
            whole = [self._whole(texts[text].as_py()) for text in odd]
            for i, text in enumerate(odd, len(known) + 1):
                at[firsts[text]:ends[text]] = len(known)
                at[firsts[text]] = i
            known = pa.concat_arrays([known, pa.array([b"", *whole], pa.large_binary())])
        _, offsets, ids = known.take(pa.array(at)).buffers()
        offsets = np.frombuffer(offsets, np.int64)[np.append(firsts, len(at))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), ids])

    def ends_sentence(self) -> np.ndarray:
        """For every id, whether its token ends with a full stop, question or exclamation mark."""
        table = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            table[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
        return table


_encoders: dict[tuple[str, int], TextEncoder] = {}


def encoder(path: str, most_words: int = 400_000) -> TextEncoder:
    """The encoder of a file, kept for as long as the worker lives."""
    if (path, most_words) not in _encoders:
        _encoders[path, most_words] = TextEncoder(path, most_words)
    return _encoders[path, most_words]


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
