"""Document fingerprints from closed syncmers, with DataFrame functions only.

A k-mer is a run of ``k`` neighbouring characters, blanks left out. Characters
serve texts of every length and script alike, so any two texts can be compared.
Each k-mer holds ``k - s + 1`` shorter runs of ``s`` characters. It is a closed
syncmer when the run with the smallest hash is its first or its last one. That
depends on the k-mer alone and not on the text around it, so an edit changes only
the syncmers that overlap it, and the others stay as anchors by which two texts
can be matched by position.

A fingerprint is the sorted list of a text's smallest syncmer hashes, each as
eight hex digits, so it has a fixed largest size and is compared without the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Work out ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def syncmer_anchors(text: Column, k: int = 8, s: int = 5) -> Column:
    """array<struct<position int, hash bigint>>: the closed syncmers of a text, in text order.

    ``position`` is the k-mer's first character, from 0, blanks not counted. K-mers
    may stand out by ``k - s`` characters at both ends of the text, so that short
    texts have enough of them. A text without any closed syncmer is one anchor at
    0; null and blank texts have none.
    """
    edge = k - s

    def anchors(letters: Column) -> Column:
        padded = F.concat(F.lit(" " * edge), letters, F.lit(" " * edge))
        runs = F.transform(F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{s}}}))."), F.lit(1)), lambda run: F.xxhash64(run))
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(letters).alias("hash")))
        found = _let(_let(runs, closed_runs), lambda a: F.when(F.size(a) > 0, a).otherwise(whole))
        return F.when(letters == "", F.array().cast("array<struct<position:int,hash:bigint>>")).otherwise(found)

    def closed_runs(runs: Column) -> Column:
        def closed(hash_: Column, i: Column) -> Column:
            inner = F.least(*[F.get(runs, i + j) for j in range(1, edge)]) if edge > 2 else F.get(runs, i + 1)
            ends = F.least(hash_, F.get(runs, i + edge))
            return F.when((i + edge < F.size(runs)) & (ends <= inner), F.struct(
                (i - edge).alias("position"), F.xxhash64(hash_, *[F.get(runs, i + j) for j in range(s, edge, s)],
                                                         F.get(runs, i + edge)).alias("hash")))
        return F.filter(F.transform(runs, closed), lambda a: a.isNotNull())

    return _let(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", ""), anchors)


def fingerprint(text: Column, size: int = 64, k: int = 8, s: int = 5) -> Column:
    """The text's fingerprint as a string of hex digits; empty for a null, empty or blank text.

    The upper half of each hash is compared as a number, which sorts as its digits
    do, and only the smallest ones are written out.
    """
    upper = F.transform(syncmer_anchors(text, k, s), lambda a: F.shiftrightunsigned(a["hash"], 32))
    smallest = F.slice(F.sort_array(F.array_distinct(upper)), 1, size)
    return F.array_join(F.transform(smallest, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def likeness(left: Column, right: Column, size: int = 64) -> Column:
    """Estimated share of syncmers that two texts have in common (0 to 1), from their fingerprints.

    Of the smallest hashes of both together, the share that both have. Two empty
    fingerprints are alike (1).
    """
    def parts(value: Column) -> Column:
        return F.regexp_extract_all(value, F.lit("[0-9A-F]{8}"), F.lit(0))

    def compare(pair: Column) -> Column:
        least = F.slice(F.sort_array(F.array_union(pair["x"], pair["y"])), 1, size)
        common = F.size(F.array_intersect(F.array_intersect(least, pair["x"]), pair["y"]))
        return F.when(F.size(least) == 0, 1.0).otherwise(common / F.size(least))

    return F.when(left == right, 1.0).otherwise(_let(F.struct(parts(left).alias("x"), parts(right).alias("y")), compare))


def with_next(docs: DataFrame, columns: list[str], id_column: str = "doc_id", buckets: int | None = None) -> DataFrame:
    """Each row with ``next_<column>`` of the row after it in descending id order; the last row gets the first's.

    The ids are cut into ranges at some of their own values. The first row of a
    range also closes the range before it, so every range finds all its
    successors by itself and each row moves once. Null ids come last, and rows
    that repeat an id follow each other in the order of ``columns``.
    """
    count = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count)]
    found = docs.agg(F.percentile_approx(id_column, shares or [0.5], 100 * count).alias("cuts"), F.max(id_column).alias("top"),
                     F.count_if(F.col(id_column).isNull()).alias("nulls")).first()
    cuts = sorted({c for c in found["cuts"] or [] if c is not None and c != found["top"]})
    # Range r holds the ids that have exactly r cuts at or above them, so a cut is the first id of its range.
    limits = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    own = F.size(F.filter(limits, lambda c: c >= F.col(id_column)))
    last = len(cuts) + bool(found["nulls"])
    own = F.when(F.col(id_column).isNull(), last).otherwise(own)
    leads = F.array_contains(limits, F.col(id_column))
    closes = F.when(leads, own - 1).when(F.col(id_column) == found["top"], last)
    if found["nulls"]:
        # The range of null ids is closed by the top row; the range before it by the first null row, which is any of them.
        closes = F.when(F.col(id_column).isNull(), last - 1).otherwise(closes)
    places = F.array_compact(F.array(F.struct(own.alias("range"), F.lit(False).alias("closing")), F.when(
        closes.isNotNull(), F.struct(closes.alias("range"), F.lit(True).alias("closing")))))
    rows = docs.withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.range").orderBy(
        F.col("_place.closing"), F.col(id_column).desc_nulls_last(), *columns)
    return (rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("not _place.closing").drop("_place"))


def edited_text_likeness(docs: DataFrame, size: int = 64) -> DataFrame:
    """How far fingerprints tell a half-replaced text and another document from the original.

    The last half of every text is replaced by the beginning of the next
    document (in descending id order). Returns doc_id, n_chars, edited_sha256,
    both fingerprints, and the likeness of the text's fingerprint to the edited
    text's (near_edited) and to the next document's (near_next). A null text
    counts as empty; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprint(F.col("text"), size))
    both = with_next(docs, ["text", "fingerprint"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    both = both.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    both = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                       fingerprint(F.col("edited"), size).alias("edited_fingerprint"), "next_fingerprint")
    return both.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint"), size).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint"), size).alias("near_next"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts."""
    return edited_text_likeness(spark.read.parquet(f"{source_dir}/documents.parquet"))
