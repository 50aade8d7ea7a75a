"""Fingerprints: neighbours and edited texts against plain Python, anchors against their definition."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from purchaselens.llm.fingerprints import edited_text_likeness, fingerprint, likeness, syncmer_anchors, with_next


def texts(n):
    """Invented texts of very different lengths, with odd ones among them."""
    rng = random.Random(n)
    rows = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice((1, 3, 20, 200, 2000)))) for _ in range(n)]
    return rows + ["", None, " \n ", "é👍" * 9, "abc", "x" * 5000, rows[0], rows[0]]


def test_edited_texts_and_neighbours(spark):
    rows = list(enumerate(texts(60), 3))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(d * d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string").repartition(3)
    got = {r.doc_id: r for r in edited_text_likeness(docs).collect()}
    assert len(got) == len(rows)
    order = sorted(((d * d, t or "") for d, t in rows), reverse=True)
    for (d, text), (following, other) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert got[d].n_chars == len(text)
        assert got[d].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if text == other:
            assert got[d].near_next == 1
        if len(text) > 1500 and len(text.split()) > 100:
            assert 0.15 < got[d].near_edited < 0.75
            assert got[d].near_next < 0.1 or text == other
        assert 0 <= got[d].near_edited <= 1
    assert len({r.fingerprint for r in got.values() if r.n_chars > 3}) == len({t for _, t in order if len(t) > 3})


def test_next_with_null_and_repeated_ids(spark):
    ids = [None, None, 5, 5, 5, 9, 2, 1, 0, -4]
    docs = spark.createDataFrame([(d, f"t{i}") for i, d in enumerate(ids)], "doc_id long, text string")
    for buckets in (1, 3, 50):
        got = {r.text: r.next_text for r in with_next(docs, ["text"], buckets=buckets).collect()}
        assert got == {"t5": "t2", "t2": "t3", "t3": "t4", "t4": "t6", "t6": "t7", "t7": "t8", "t8": "t9",
                       "t9": "t0", "t0": "t1", "t1": "t5"}


def test_anchors_do_not_depend_on_context(spark):
    words = [f"w{i % 70}" for i in range(200)]
    changed = words[:100] + ["new"] + words[101:]
    frame = spark.createDataFrame([(" ".join(words), " ".join(changed))], "a string, b string")
    row = frame.select(syncmer_anchors(F.col("a")).alias("a"), syncmer_anchors(F.col("b")).alias("b"),
                       likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).first()
    at = len("".join(words[:100]))
    far = lambda anchors: {(x.position, x.hash) for x in anchors if not at - 7 <= x.position < at + 3}
    assert far(row.a) == far(row.b) and len(row.a) > 60
    assert row.near > 0.8


def test_length_and_script_do_not_decide_whether_texts_match(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=6)) for _ in range(60)]
    signs = "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(400))
    pairs = [(" ".join(words[:n]), " ".join(words[:n - 3])) for n in range(6, 40)]
    pairs += [(signs, signs[:200] + " ".join(words[:40])), (" ".join(words), "\n".join(words))]
    frame = spark.createDataFrame(pairs, "a string, b string")
    near = [r[0] for r in frame.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert min(near) > 0.2 and near[-1] == 1


def test_empty_and_single_row(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert edited_text_likeness(docs).count() == 0
    row = edited_text_likeness(spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")).first()
    assert row.edited_sha256 == hashlib.sha256(b"a b a b"[:4] + b"a b").hexdigest() and row.near_next == 1


def test_fingerprint_writes_out_only_the_smallest_hashes(spark):
    frame = spark.createDataFrame([(t,) for t in texts(40)], "text string")
    found = frame.select(syncmer_anchors(F.col("text")).alias("anchors"), *[fingerprint(F.col("text"), n).alias(f"f{n}") for n in (3, 64)])
    for row in found.collect():
        digits = sorted({f"{a.hash % 2**64:016X}"[:8] for a in row.anchors})
        assert row.f3 == "".join(digits[:3]) and row.f64 == "".join(digits[:64])
    # Hex digits are made after the cut, so their number does not grow with the text.
    plan = frame.select(fingerprint(F.col("text")))._jdf.queryExecution().optimizedPlan().toString()
    assert "array_join(transform(slice(" in plan
