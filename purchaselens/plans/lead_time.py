"""The lead-time regression: least squares of log(1 + days to first receipt).

Terms: company, month of creation, weekday and item category (baseline-coded,
months and categories ordered as numbers), whether the item has a requester,
log(1 + changes) and log(1 + net price). Rows whose target is undefined
(GDdays <= -1) are left out and counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from purchaselens.constants import CASE_KEY, CHANGE_COLUMNS, CV_FOLDS, CV_SEED, ITEM_KEY
from purchaselens.functions.columns import row_total, utc_date
from purchaselens.operators import eventlog as ev
from purchaselens.operators import models as md
from purchaselens.operators.folds import fold_of
from purchaselens.operators.ordering import with_global_order
from purchaselens.plans import delivery as dl
from purchaselens.session import materialize, new_run_dir

LEAD_TIME_MODEL = md.ModelSpec(
    label="logGDdays",
    categorical=[("BUKRS", False), ("month", True), ("dayofweek", False), ("PSTYP", True)],
    numeric={
        "hasreq": lambda: F.col("ERNAM").isNotNull().cast("int"),
        "log1p_change": lambda: F.log1p(F.col("change")),
        "log1p_NETPR": lambda: F.log1p(F.col("NETPR")),
    },
    order=["BUKRS", "month", "dayofweek", "hasreq", "log1p_change", "log1p_NETPR", "PSTYP"],
)

OLS_SCHEMA = StructType([StructField("term", StringType()), StructField("estimate", DoubleType()),
                         StructField("std_error", DoubleType()), StructField("t_value", DoubleType()),
                         StructField("p_value", DoubleType())])


class LeadTimeModel:
    """The least-squares fit on the delivery features, with its design and the sums of each fold."""

    def __init__(self, features: DataFrame, k: int = CV_FOLDS, seed: int = CV_SEED):
        self.features = materialize(features)
        self.k = k
        self.prepared = md.prepare(LEAD_TIME_MODEL, self.features, fold=fold_of("X_CASE_KEY", k, seed))
        self.design = self.prepared.design
        self.fit = md.solve_least_squares(self.design, self.prepared.total())
        self.model = md.Model.of(self.design, self.fit)

    @property
    def spark(self):
        return self.features.sparkSession

    def coefficients(self) -> DataFrame:
        return self.spark.createDataFrame(md.coefficient_rows(self.spark, self.design, self.fit, student=True), OLS_SCHEMA)

    def predictions(self) -> DataFrame:
        """Every feature row with its fitted value (null when a term or the target is null) and residual."""
        complete = LEAD_TIME_MODEL.source_complete()
        out = self.features.select("X_CASE_KEY", "EBELN", "EBELP", "createtime", "logGDdays",
                                   F.when(complete, self.model.linear_predictor(LEAD_TIME_MODEL)).alias("prediction"))
        return out.withColumn("residual", F.col("logGDdays") - F.col("prediction"))

    def _cross_validate(self, costs) -> DataFrame:
        """Each fold's refit comes from the sums of the other folds; only the scoring reads the rows again."""
        refits = {k: md.solve_least_squares(self.design, self.prepared.total() - held) for k, held in self.prepared.sums.items()}
        return md.cross_validate(self.prepared, refits, md.identity, costs)

    def cv_errors(self) -> DataFrame:
        per_fold = self._cross_validate({"cv_mse": md.cost_mse, "cv_rmse": md.cost_rmse, "cv_mae": md.cost_mae})
        return md.weighted_by_rows(per_fold, ["cv_mse", "cv_rmse", "cv_mae"])

    def cross_validated_cost(self, cost) -> DataFrame:
        return self._cross_validate({"cost": cost})

    def glm_summary(self) -> DataFrame:
        """Deviance, dispersion and AIC of the same fit seen as a Gaussian identity-link GLM."""
        s, params = self.fit.summary, self.fit.parameters
        n, free, rss = s["n"], s["df_residual"], s["rss"]
        aic = n * math.log(2 * math.pi * rss / n) + n + 2 * (params + 1) if n and rss > 0 else None
        row = (n, params, s["tss"], rss, n - 1, free, rss / free if free > 0 else None, aic)
        schema = "n bigint, parameters int, null_deviance double, deviance double, df_null bigint, " \
                 "df_residual bigint, dispersion double, aic double"
        return self.spark.createDataFrame([row], schema)

    def statistics(self) -> dict:
        s, params = self.fit.summary, self.fit.parameters
        free = s["df_residual"]
        return {"rows_used": s["n"], "parameters": params, "aliased_terms": len(self.design.terms) + 1 - params,
                "r_squared": 1 - s["rss"] / s["tss"] if s["tss"] > 0 else None,
                "residual_se": math.sqrt(s["rss"] / free) if free > 0 else None}

    def residual_quantiles(self, shares=(0.0, 0.25, 0.5, 0.75, 1.0)) -> list[float | None]:
        """Exact quantiles of the residuals, interpolated between neighbours.

        Residuals are ordered across partitions, and only the few whose positions
        are asked for reach the Spark driver.
        """
        residuals = self.predictions().where("residual is not null").select("residual")
        places = [(self.fit.summary["n"] - 1) * q + 1 for q in shares]
        wanted = sorted({int(x) for p in places for x in (math.floor(p), math.ceil(p))})
        found = with_global_order(residuals, [F.col("residual")]).where(F.col("position").isin(wanted))
        at = {r["position"]: r["residual"] for r in found.collect()}
        return [at[math.floor(p)] + (at[math.ceil(p)] - at[math.floor(p)]) * (p - math.floor(p)) if at else None for p in places]

    def fit_summary(self) -> DataFrame:
        """Residual quartiles, adjusted R squared and the F test of the whole model, one row."""
        s, st = self.fit.summary, self.statistics()
        n, free, terms, r2 = s["n"], s["df_residual"], self.fit.parameters - 1, st["r_squared"]
        f = (s["tss"] - s["rss"]) / terms / (s["rss"] / free) if terms > 0 and free > 0 and s["rss"] > 0 else None
        p = md.upper_beta(self.spark, free / (free + terms * f), free / 2, terms / 2) if f is not None else None
        row = (*self.residual_quantiles(), st["residual_se"], r2, 1 - (1 - r2) * (n - 1) / free if free > 0 and r2 is not None else None,
               f, terms, free, p)
        schema = "resid_min double, resid_q1 double, resid_median double, resid_q3 double, resid_max double, residual_se double, " \
                 "r_squared double, adj_r_squared double, f_statistic double, df_model int, df_residual bigint, p_value double"
        return self.spark.createDataFrame([row], schema)

    def release(self) -> None:
        self.prepared.frame.unpersist()


def open_items(typed: DataFrame, ekpo: DataFrame, requesters: DataFrame) -> DataFrame:
    """Create events of order items without a goods receipt, with item attributes, requester and change total.

    Columns are those of the delivery features that the model needs, plus
    ``stored_BUKRS`` and ``stored_PSTYP`` from before rare levels were merged.
    """
    waiting = ev.case_create_events(typed).join(ev.case_summary(typed).where("numdelivery = 0"), CASE_KEY)
    items = ekpo.select(*ITEM_KEY, *dl.ITEM_ATTRIBUTES)
    rows = waiting.join(items, ITEM_KEY, "left").join(requesters, ITEM_KEY, "left")
    return rows.select(*CASE_KEY, "createtime", F.col("BUKRS").alias("stored_BUKRS"), F.col("PSTYP").alias("stored_PSTYP"), "ERNAM", "LOEKZ",
                       row_total(CHANGE_COLUMNS).alias("change"), "NETPR", *dl.model_levels())


def delivery_forecast(items: DataFrame, model: md.Model) -> DataFrame:
    """When open order items will arrive, by a stored model of the log of days.

    The forecast is null where a term is null or holds a level that the model has not seen.
    """
    days = F.expm1("predicted_log")
    arrival = F.unix_seconds("createtime") + F.round(days * 86400).cast("bigint")
    return items.withColumn("predicted_log", model.linear_predictor(LEAD_TIME_MODEL)).select(
        *CASE_KEY, "createtime", F.col("stored_BUKRS").alias("BUKRS"), F.col("stored_PSTYP").alias("PSTYP"), "ERNAM", "LOEKZ", "change",
        "predicted_log", days.alias("predicted_days"), utc_date(F.timestamp_seconds(arrival)).alias("expected_date"))


def model_run(features: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Fit and assess the regression; keep the model and its coefficient table."""
    spark = features.sparkSession
    m = LeadTimeModel(features)
    try:
        counts = m.features.agg(F.count(F.lit(1)).alias("rows_in"),
                                F.count_if(F.col("logGDdays").isNull()).alias("rows_dropped_log")).first()
        run = new_run_dir(spark, "lead_time_model")
        m.model.save(spark, f"{run}/model.json")
        m.coefficients().write.parquet(f"{run}/coefficients")
        st = m.statistics()
        cv = m.cv_errors().first()
        row = (counts["rows_in"], counts["rows_dropped_log"], st["rows_used"], st["parameters"],
               st["aliased_terms"], st["r_squared"], st["residual_se"], cv["cv_mse"], cv["cv_rmse"], cv["cv_mae"])
    finally:
        m.release()
    schema = "rows_in bigint, rows_dropped_log bigint, rows_used bigint, parameters int, aliased_terms int, " \
             "r_squared double, residual_se double, cv_mse double, cv_rmse double, cv_mae double"
    return spark.createDataFrame([row], schema), {"model": f"{run}/model.json", "coefficients": f"{run}/coefficients"}
