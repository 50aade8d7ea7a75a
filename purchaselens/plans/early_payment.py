"""The early-payment classifier: baseline, logistic fit, scores and their assessment.

Model: unpenalised logistic regression with intercept of isearly on company,
debit/credit indicator and weekday of the invoice (baseline-coded), payment
term, year, month and its square, log item count, log(1 + distinct material
groups), log(1 + distinct requesters), log(1 + changes) and the price sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from purchaselens.constants import CLASS_THRESHOLD, CV_FOLDS, CV_SEED
from purchaselens.operators import models as md
from purchaselens.operators import roc
from purchaselens.operators.folds import fold_of
from purchaselens.session import materialize, new_run_dir

SCORE_KEYS = ["RBKPKEY", "BUZEI", "SHKZG"]

EARLY_PAYMENT_MODEL = md.ModelSpec(
    label="isearly",
    categorical=[("BUKRS", False), ("SHKZG", False), ("dayofweek", False)],
    numeric={
        "ZBD1T": lambda: F.col("ZBD1T"),
        "year": lambda: F.col("year"),
        "month": lambda: F.col("month"),
        "month_sq": lambda: F.pow(F.col("month"), 2),
        "log_numitems": lambda: F.log(F.col("numitems")),
        "log1p_dcountMATKL": lambda: F.log1p(F.col("dcountMATKL")),
        "log1p_dcountERNAM": lambda: F.log1p(F.col("dcountERNAM")),
        "log1p_sumchange": lambda: F.log1p(F.col("sumchange")),
        "sumNETPR": lambda: F.col("sumNETPR"),
    },
    order=["BUKRS", "ZBD1T", "SHKZG", "year", "month", "month_sq", "dayofweek", "log_numitems",
           "log1p_dcountMATKL", "log1p_dcountERNAM", "log1p_sumchange", "sumNETPR"],
)

COEFFICIENT_SCHEMA = StructType([StructField("term", StringType()), StructField("estimate", DoubleType()),
                                 StructField("std_error", DoubleType()), StructField("z_value", DoubleType()),
                                 StructField("p_value", DoubleType())])


def majority_baseline(features: DataFrame) -> DataFrame:
    """Accuracy of always predicting the commoner class of isearly."""
    return features.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("isearly") == 1).alias("positives"),
                        F.count_if(F.col("isearly") == 0).alias("negatives")).withColumn(
        "accuracy", F.try_divide(F.greatest("positives", "negatives").cast("double"), F.col("rows")))


def fold_assignment(features: DataFrame, k: int = CV_FOLDS, seed: int = CV_SEED) -> DataFrame:
    """Fold of every model row, from a hash of the seed and the invoice key."""
    return features.select(*SCORE_KEYS, fold_of("RBKPKEY", k, seed).alias("fold"))


def design_matrix(features: DataFrame) -> DataFrame:
    """The encoded design of the classifier on its complete rows: keys, label, intercept and terms."""
    spec = EARLY_PAYMENT_MODEL
    used = features.where(spec.source_complete())
    terms = md.term_columns(spec, md.build_design(spec, used))
    return used.select(*SCORE_KEYS, F.col(spec.label), F.lit(1.0).alias(md.INTERCEPT), *[c.alias(t) for t, c in terms.items()])


class EarlyPaymentModel:
    """The classifier fitted on the payment features, with its design and, when ``folds`` are asked for, a refit without each."""

    def __init__(self, features: DataFrame, k: int = CV_FOLDS, seed: int = CV_SEED, max_iter: int = 40, folds: bool = False):
        self.features = materialize(features)
        self.prepared = md.prepare(EARLY_PAYMENT_MODEL, self.features, fold=fold_of("RBKPKEY", k, seed))
        self.design = self.prepared.design
        wanted = [md.WHOLE, *(self.prepared.sums if folds else [])]
        self.fits = md.fit_logistic_models(self.prepared.frame, self.design, self.prepared.sums, wanted, max_iter=max_iter)
        self.fit = self.fits[md.WHOLE]
        self.model = md.Model.of(self.design, self.fit)

    @property
    def spark(self) -> SparkSession:
        return self.features.sparkSession

    def coefficients(self) -> DataFrame:
        return self.spark.createDataFrame(md.coefficient_rows(self.spark, self.design, self.fit, student=False), COEFFICIENT_SCHEMA)

    def scores(self, threshold: float = CLASS_THRESHOLD) -> DataFrame:
        """Every feature row with its fitted probability (null when a term is null) and prediction."""
        complete = EARLY_PAYMENT_MODEL.source_complete()
        prob = md.logistic(self.model.linear_predictor(EARLY_PAYMENT_MODEL))
        out = self.features.select(*SCORE_KEYS, F.col("isearly").cast("int").alias("isearly"), F.when(complete, prob).alias("prob"))
        return out.withColumn("pred", F.when(F.col("prob").isNotNull(),
                                             (F.col("prob") > F.lit(threshold)).cast("int")))

    def cross_validated_cost(self, cost, name: str = "cost") -> DataFrame:
        return md.cross_validate(self.prepared, self.fits, md.logistic, {name: cost})

    def cv_accuracy(self) -> DataFrame:
        return md.weighted_by_rows(self.cross_validated_cost(md.cost_accuracy, "cv_accuracy"), ["cv_accuracy"])

    def fit_summary(self) -> DataFrame:
        """Deviances, degrees of freedom and AIC, one row."""
        s = self.fit.summary
        row = (s["n"], self.fit.parameters, s["null_deviance"], s["deviance"], s["n"] - 1, s["df_residual"], s["aic"])
        return self.spark.createDataFrame([row], "n bigint, parameters int, null_deviance double, deviance double, df_null bigint, "
                                                 "df_residual bigint, aic double")

    def release(self) -> None:
        self.prepared.frame.unpersist()


def level_check(features: DataFrame) -> DataFrame:
    """Rows and early payments per level of each categorical term, on the rows that the classifier uses.

    A level with only one outcome has no finite estimate in a logistic regression.
    """
    names = [c for c, _ in EARLY_PAYMENT_MODEL.categorical]
    levels = F.inline(F.array(*[F.struct(F.lit(c).alias("term"), F.col(c).alias("level")) for c in names]))
    counts = features.where(EARLY_PAYMENT_MODEL.source_complete()).select("isearly", levels).groupBy("term", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("isearly") == 1).alias("early"))
    # Few rows, one per level, so a window over a term is small.
    first = F.min("level").over(Window.partitionBy("term"))
    return counts.withColumns({"baseline": F.col("level") == first, "one_outcome": F.col("early").isin(0) | (F.col("early") == F.col("rows"))})


def payment_forecast(open_lines: DataFrame, model: md.Model) -> DataFrame:
    """The probability that open payment lines are paid early, by a stored classifier.

    It is null where a term is null or holds a level that the model has not seen.
    """
    return open_lines.select("RBKPKEY", "BUKRS", "BUZEI", "SHKZG", "invoicetime", "ZBD1T",
                             md.logistic(model.linear_predictor(EARLY_PAYMENT_MODEL)).alias("prob"))


def confusion(scores: DataFrame) -> DataFrame:
    return roc.confusion_counts(scores.where(F.col("pred").isNotNull()), "isearly", "pred")


def roc_curve(scores: DataFrame) -> DataFrame:
    return roc.roc_curve(roc.score_counts(scores, "isearly", "prob"))


def auc(scores: DataFrame) -> DataFrame:
    return roc.auc_exact(roc.score_counts(scores, "isearly", "prob"))


def approx_auc(scores: DataFrame) -> DataFrame:
    return roc.auc_binned(scores, "isearly", "prob")


def model_run(features: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Fit and assess the classifier; keep the model and its coefficient table.

    Returns the one-row assessment and the folders of the saved model and
    coefficient table.
    """
    spark = features.sparkSession
    m = EarlyPaymentModel(features, folds=True)
    try:
        run = new_run_dir(spark, "early_payment_model")
        m.model.save(spark, f"{run}/model.json")
        m.coefficients().write.parquet(f"{run}/coefficients")
        scores = m.scores()
        base = majority_baseline(m.features).first()
        cells = {(r["actual"], r["predicted"]): r["count"] for r in confusion(scores).collect()}
        area = auc(scores).first()["auc"]
        cv = m.cv_accuracy().first()["cv_accuracy"]
        row = (base["rows"], m.prepared.rows_used, base["accuracy"], cells[(1, 1)], cells[(0, 1)], cells[(1, 0)],
               cells[(0, 0)], area, cv, bool(m.fit.summary["converged"]))
    finally:
        m.release()
    schema = "rows_in bigint, rows_used bigint, majority_accuracy double, tp bigint, fp bigint, fn bigint, " \
             "tn bigint, auc double, cv_accuracy double, converged boolean"
    return spark.createDataFrame([row], schema), {"model": f"{run}/model.json", "coefficients": f"{run}/coefficients"}


def term_rows(timeliness: DataFrame) -> DataFrame:
    """Payment lines with a payment term, scored by the term alone: label isearly (null as 0), score ZBD1T/100."""
    return timeliness.where(F.col("ZBD1T").isNotNull()).select(
        F.coalesce(F.col("isearly"), F.lit(0)).alias("label"), (F.col("ZBD1T") / 100.0).alias("score"))


def term_confusion(timeliness: DataFrame, threshold: float = CLASS_THRESHOLD) -> DataFrame:
    """Confusion counts of the term score at the threshold, with the cost-style accuracy on every row."""
    rows = term_rows(timeliness)
    cells = roc.confusion_counts(rows.withColumn("_pred", (F.col("score") > threshold).cast("int")),
                                 "label", "_pred")
    totals = rows.agg(F.count(F.lit(1)).alias("rows_total"),
                      md.cost_accuracy(F.col("label"), F.col("score")).alias("cost_accuracy"))
    return _with_totals(cells, totals)


def _with_totals(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """Put the one-row totals (read back as two numbers) on every cell row."""
    t = totals.first()
    return cells.select("actual", "predicted", "count", F.lit(t["rows_total"]).cast("bigint").alias("rows_total"),
                        F.lit(t["cost_accuracy"]).cast("double").alias("cost_accuracy"))


def term_roc_curve(timeliness: DataFrame) -> DataFrame:
    return roc.roc_curve(roc.score_counts(term_rows(timeliness), "label", "score"))


def term_auc(timeliness: DataFrame) -> DataFrame:
    return roc.auc_exact(roc.score_counts(term_rows(timeliness), "label", "score"))
