"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, drops what it rejects and is written
to storage before the next one begins:

1. toxicity: documents that the toxicity classifier rejects go.
2. quality: documents that the quality classifier rejects go.
3. near duplicates: one document of each group of near copies stays.
4. packing: the rest becomes sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.llm import ngram_join, packing, quality_trees, toxicity
from purchaselens.llm.token_ids import tokenizer_path
from purchaselens.session import new_run_dir


def _apart(docs: DataFrame) -> tuple[DataFrame, list]:
    """Id and text beside all other columns as ``rest``, so that these may have any name, and the columns that undo it."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(F.lit(True).alias("present"), *[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(others)])
    back = [F.col(f"rest.c{others.index(c)}").alias(c) if c in others else F.col(c) for c in docs.columns]
    return docs.select("doc_id", "text", rest.alias("rest")), back


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier learnt from all toxicity labels does not reject.

    A null text counts as an empty one; repeated rows are judged alike. Without
    a toxic label, and from an empty table, nothing is dropped.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    rows, back = _apart(docs)
    return toxicity.score_toxicity(rows, model).where("predicted = 0").select(back)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier learnt from all quality labels accepts.

    A null text counts as an empty one; repeated rows are judged alike. Without
    labels nothing is dropped.
    """
    model = quality_trees.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    rows, back = _apart(docs)
    return quality_trees.score_quality(rows, model).where("predicted = 1").select(back)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; rows without an id stay, repeated rows count once."""
    groups = ngram_join.ngram_jaccard_components(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    rows, back = _apart(docs)
    rows = rows.withColumn("text_hash", F.xxhash64("text")).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return rows.dropDuplicates(["doc_id", "text_hash"]).select(back)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out the token ids of all documents in sequences, one row per piece (see :func:`purchaselens.llm.packing.pack`).

    The workers still hold memory of the earlier stages, so few words are kept with their ids.
    """
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, most_words=80_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
