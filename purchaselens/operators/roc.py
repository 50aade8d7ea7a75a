"""Classifier assessment: confusion counts, exact ROC curve and AUC, and a binned AUC.

A higher score always means the positive class. The exact curve has one
point per distinct score. Scores are first reduced to (score, positives,
negatives) by a partially aggregated shuffle, so heavy ties cost nothing;
the cumulative counts in descending score order come from
:func:`with_global_order`, which never puts all scores on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchaselens.operators.ordering import with_global_order


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def confusion_counts(df: DataFrame, actual: Column | str, predicted: Column | str) -> DataFrame:
    """Four rows (actual, predicted) in {0,1}x{0,1} with their counts (0 when none); one pass."""
    a, p = _c(actual), _c(predicted)
    cells = [(x, y) for x in (0, 1) for y in (0, 1)]
    counts = df.agg(*[F.count_if((a == x) & (p == y)).alias(f"_n{x}{y}") for x, y in cells])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"), F.col(f"_n{x}{y}").alias("count"))
        for x, y in cells])))


def score_counts(df: DataFrame, label: Column | str, score: Column | str) -> DataFrame:
    """(score, pos, neg) per distinct non-null score; every row counts, repeats included."""
    lab = _c(label)
    return (df.where(_c(score).isNotNull() & lab.isNotNull())
            .groupBy(_c(score).alias("score"))
            .agg(F.count_if(lab == 1).alias("pos"), F.count_if(lab != 1).alias("neg")))


def roc_points(counts: DataFrame) -> DataFrame:
    """Cumulative (tp, fp) at each distinct score, descending, with its 1-based position."""
    return with_global_order(counts, [F.col("score").desc()], position="position",
                             running={"tp": "pos", "fp": "neg"})


def class_totals(counts: DataFrame) -> tuple[int, int]:
    """Total positives and negatives (two numbers read back to the driver)."""
    row = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)), F.coalesce(F.sum("neg"), F.lit(0))).first()
    return int(row[0]), int(row[1])


def roc_curve(counts: DataFrame) -> DataFrame:
    """position, threshold, fpr, tpr: a start row (null, 0, 0), then one row per distinct score."""
    spark = counts.sparkSession
    positives, negatives = class_totals(counts)
    pts = roc_points(counts)
    curve = pts.select(F.col("position").cast("bigint").alias("position"),
                       F.col("score").cast("double").alias("threshold"),
                       (F.col("fp") / F.lit(negatives)).alias("fpr") if negatives else F.lit(None).cast("double").alias("fpr"),
                       (F.col("tp") / F.lit(positives)).alias("tpr") if positives else F.lit(None).cast("double").alias("tpr"))
    start = spark.range(1).select(F.lit(0).cast("bigint").alias("position"),
                                  F.lit(None).cast("double").alias("threshold"),
                                  F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(curve)


def auc_exact(counts: DataFrame) -> DataFrame:
    """positives, negatives and the trapezoidal AUC (ties count one half); null if a class is empty.

    Per distinct score s: neg(s) * (positives scored above s + pos(s)/2),
    summed and divided by positives * negatives.
    """
    positives, negatives = class_totals(counts)
    spark = counts.sparkSession
    if positives == 0 or negatives == 0:
        return spark.range(1).select(F.lit(positives).cast("bigint").alias("positives"),
                                     F.lit(negatives).cast("bigint").alias("negatives"),
                                     F.lit(None).cast("double").alias("auc"))
    pts = roc_points(counts)
    area = pts.agg(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)).alias("_a"))
    return area.select(F.lit(positives).cast("bigint").alias("positives"),
                       F.lit(negatives).cast("bigint").alias("negatives"),
                       (F.col("_a") / F.lit(float(positives) * float(negatives))).alias("auc"))


def auc_binned(df: DataFrame, label: Column | str, score: Column | str, bins: int = 1_000_000) -> DataFrame:
    """Approximate AUC from score counts in ``bins`` equal-width bins between the lowest and highest score.

    Every row is counted; only the order of scores inside one bin is lost
    (such pairs count one half). The binned table has at most ``bins`` rows,
    a fixed bound, so its running sum may run in one window.
    """
    lab, s = _c(label), _c(score)
    rows = df.where(s.isNotNull() & lab.isNotNull()).select(lab.alias("_y"), s.cast("double").alias("_s"))
    lo_hi = rows.agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi")).first()
    lo, hi = lo_hi["_lo"], lo_hi["_hi"]
    if lo is None:
        lo = hi = 0.0
    width = (hi - lo) / bins if hi > lo else 1.0
    binned = (rows.groupBy(F.least(F.floor((F.col("_s") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).alias("_b"))
              .agg(F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") != 1).alias("neg")))
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    with_above = binned.withColumn("_tp_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    total = with_above.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                           F.sum(F.col("neg") * (F.col("_tp_above") + F.col("pos") / 2.0)).alias("_a"))
    return total.select(F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
                        F.try_divide(F.col("_a"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"))
