"""The Viterbi search against the SentencePiece library's own unigram encoder."""

from __future__ import annotations

import random

import numpy as np
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from purchaselens.llm.piece_encoding import PieceEncoder, encode_pieces
from purchaselens.llm.token_ids import tokenizer_path

#: Invented texts with unusual white space and scripts.
ODD = ["", "a", " ", "  a", "a  b ", "\n", "a\nb\tc", "naïve café", "漢字かな交じり", "👍🏽 x", "x" * 300, "a" * 70 + " b", "\x00\x7f", "the the"]


def unigram_model():
    """The vocabulary file as a unigram model, with scores that add up exactly."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    rng = random.Random(6)
    for piece in model.pieces:
        if piece.type == 1:
            piece.score = -rng.randrange(8 * 4, 8 * 16) / 8 - len(piece.piece) / 4
    model.trainer_spec.model_type = 1
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def test_scores_equal_library():
    library = unigram_model()
    encoder = PieceEncoder(library, most_words=40)
    rng = random.Random(7)
    texts = ODD + [" ".join("".join(rng.choice("etaoinshrdlu,.ñ") for _ in range(rng.randrange(1, 14))) for _ in range(60)) for _ in range(40)]
    value = lambda ids: sum(library.get_score(i) for i in ids)
    for text, ids in zip(texts, encoder.encode(texts)):
        ids = np.frombuffer(ids, "<u4").tolist()
        assert value(ids) == value(library.encode(text))  # ties may be cut differently
        assert library.decode(ids) == text == encoder.decode(np.array(ids, "<u4").tobytes())


def test_rows(spark):
    rows = [(d, t, b"x") for d, t in enumerate([*ODD, None, "a"])]
    got = sorted(encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids binary"), tokenizer_path("piece_bpe_32k.model"), True).collect())
    assert [(r.doc_id, r.decoded) for r in got] == [(d, t or "") for d, t, _ in rows]
    assert all(r.n_tokens == len(r.ids) // 4 for r in got)
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path("piece_bpe_32k.model")).count() == 0
