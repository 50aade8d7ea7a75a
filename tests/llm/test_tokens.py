"""Token ids against the library, the grammar store as a round trip, and packed sequences put together again."""

from __future__ import annotations

import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from purchaselens.llm import grammar_store, packing
from purchaselens.llm.token_ids import TextEncoder, encoder, tokenizer_path
from purchaselens.session import new_run_dir

#: Invented texts with unusual white space, marks and scripts.
ODD = ["a  b", " a", "a ", "a\n\nb", "a \nb", "a\r\nb", "x́ ́y", "ΟΔΟΣ ΟΔΟΣ\nΣ", "don't 's  's", "<|endoftext|> x",
       "a\tb\t c", "x　y z", "漢字 かな", "", None, "  ", "\n", " \n", "a\n", "\na b", "👍🏽 é", "a\xa0 b", "a \x1cb c",
       "ha " * 9000, "!" * 5000, "ab" * 4000]


def texts():
    rng = random.Random(4)
    return ODD + [" ".join(rng.choice(["the", "of", "Then.", "why?", f"w{rng.randrange(999)}"]) for _ in range(rng.randrange(900)))
                  for _ in range(40)] + ["same text here."] * 3


def expected(name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in texts()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_library(name):
    encoder = TextEncoder(tokenizer_path(name), most_words=50)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts()] == [ids[:-1] for ids in expected(name, 0)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_many_texts_at_once_equal_library(name):
    encode = TextEncoder(tokenizer_path(name), most_words=50)
    # Invented texts whose words close with marks, or only seem to.
    marked = ["it's ' 's a' b's", "x ,. a.b, c!? --- d***", "é, \u0301, e\u0301! \ua7cb?", "1, 2nd. <|endoftext|> a<|endoftext|>"]
    for some in (texts() + marked, marked, ["7 7", None], [None], []):
        want = [encode.tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encode.encode_all(pa.array(some, pa.string())).to_pylist()] == want


def test_words_of_many_texts_are_encoded_once():
    encode = TextEncoder(tokenizer_path("byte_bpe_50k.json"), most_words=5)
    asked, model = [], encode.model
    encode.model = SimpleNamespace(tokenize=lambda word: asked.append(word) or model.tokenize(word))
    encode.encode_all(pa.array([f"1 {' '.join(word + mark for word in ('some', 'more', 'words'))}" for mark in ("", ",", ".", "!?", "***")] * 9))
    assert len(asked) == 3


def test_grammar_round_trip():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 9, 5000), np.zeros(999, int), np.array([2]), np.tile([5, 5, 5, 2], 300), np.arange(500)):
        symbols, rules = grammar_store.compress(ids, 2, 1000, least=4)
        assert grammar_store.expand(symbols, rules, 1000).tolist() == ids.tolist()
        assert len(symbols) < len(ids) / 2 or len(set(ids.tolist())) in (1, 500) and len(ids) < 600 or len(rules)


def test_store_keeps_every_document(spark):
    rows = [(d * 7 - 20, t, 1) for d, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3)
    path = new_run_dir(spark, "token-ids")
    grammar_store.write_store(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2, block_ids=3000)
    got = sorted(grammar_store.read_documents(spark, path).collect())
    start = 0
    for row, (name, _, _), ids in zip(got, rows, expected("byte_bpe_50k.json", 2), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (name, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.ids_crc32 == zlib.crc32(row.ids)
        start += len(ids)


@pytest.mark.parametrize("most_tokens", [500, 10**6])
def test_packing_keeps_every_id(spark, most_tokens):
    docs = spark.createDataFrame([(d, t, 1) for d, t in enumerate(texts())], "doc_id long, text string, length int").repartition(2)
    got = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, size=256, most_tokens=most_tokens).collect()
    for name, ids in enumerate(expected("word_bpe_49k.json", 1)):
        pieces = sorted((r for r in got if r.doc_id == name), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(r.ids) for r in pieces)
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    padding = sum(256 - n for n in sequences.values() if n & (n - 1))
    assert padding < 0.06 * sum(sequences.values())


def test_cheapest_cuts_against_all_choices():
    rng = random.Random(8)
    for _ in range(200):
        cuts = np.array([0, *sorted(rng.sample(range(1, 60), 8))])
        cost = np.array([rng.choice((0.0, 3.0, 9.0)) for _ in cuts])
        size = max(16, int(np.diff(cuts).max()))

        def least(at):
            if cuts[-1] - cuts[at] <= size:
                return 0.0
            return min(cost[j] + size - (cuts[j] - cuts[at]) + least(j)
                       for j in range(at + 1, len(cuts)) if cuts[j] - cuts[at] <= size)

        ends = packing.choose_cuts(cuts, cost, size)
        found = sum(cost[cuts.tolist().index(b)] + size - (b - a) for a, b in zip([0, *ends], ends[:-1]))
        assert ends[-1] == cuts[-1] and found == pytest.approx(least(0))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=1).count() == 0
    path = new_run_dir(spark, "token-ids")
    grammar_store.write_store(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    assert grammar_store.read_documents(spark, path).count() == 0


def test_accented_words_are_encoded_without_splitting(monkeypatch):
    encode = TextEncoder(tokenizer_path("word_bpe_49k.json"))
    text = "École été, ÇA œuvre größe. Æther ŉ"
    want = encode.tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(encode, "_whole", None)
    assert np.frombuffer(encode.encode(text), "<u4").tolist() == want


def test_fewer_words_can_be_kept():
    path = tokenizer_path("word_bpe_49k.json")
    few = encoder(path, 30)
    assert few is encoder(path, 30) and few is not encoder(path)
    few.encode(" ".join(f"w{i}" for i in range(500)))
    assert len(few.first) <= 30
