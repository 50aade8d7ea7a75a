"""The corpus pipeline on documents invented here."""

from __future__ import annotations

import random

import corpus_pipeline
from purchaselens.session import new_run_dir


def test_stages_keep_clean_documents_once(spark):
    rng = random.Random(9)
    docs, labels = [], []
    for d in range(400):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))]
        kind = ("clean", "toxic", "messy", "clean")[d % 4]
        if kind == "toxic":
            words[::20] = ["insult"] * len(words[::20])
        docs.append((d, ("$$ " if kind == "messy" else " ").join(words), "en", "s", 0))
        labels.append((d, int(kind != "messy"), int(kind == "toxic")))
    docs += [(1000 + d, docs[d][1] + " end", "en", "s", 0) for d in range(0, 400, 4)] + [docs[0], (2000, None, None, None, None)]
    folder = new_run_dir(spark, "sample")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    clean = {d for d in range(400) if d % 4 in (0, 3)}
    assert len(kept - clean - {2000}) <= 2 and len(clean - kept) <= 2
    assert packed.where("doc_id = 0 and start = 0").count() == 1


def test_extra_columns_and_empty_tables(spark):
    """Columns named like those that the stages work with keep their values."""
    rows = [(d, f"some words of text number {d} and so on", 0.5, 7, "k", "h", "d") for d in range(6)] + [(9, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, predicted int, kept string, text_hash string, document string")
    folder = new_run_dir(spark, "sample")
    spark.createDataFrame([(0, 1, 1), (1, 1, 0)], "doc_id long, quality int, toxic int").where("doc_id > 5").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, docs, folder).collect())) == rows
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
