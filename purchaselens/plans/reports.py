"""Frequency reports analysts read before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchaselens.functions.columns import calendar_parts


def frequencies(df: DataFrame, frame: str, columns: Sequence[str]) -> DataFrame:
    """(frame, column, value, count) for every non-null value of each column; one pass over ``df``."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    long = df.select(F.inline(F.array(*pairs)))
    return (long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(frame).alias("frame"), "column", "value", "count"))


def mart_distribution_report(rollup: DataFrame, payment_mart: DataFrame, payment_features: DataFrame,
                             delivery_features: DataFrame) -> DataFrame:
    """Value counts: rollup distinct counts and flag; payment year (before the year filter), month and
    weekday; delivery year, month and weekday."""
    payment_years = payment_mart.select(calendar_parts("invoicetime")["year"].alias("year"))
    return (frequencies(rollup, "rollup", ["dcountMATKL", "dcountWERKS", "dcountERNAM", "posPSTYP"])
            .unionByName(frequencies(payment_years, "payment", ["year"]))
            .unionByName(frequencies(payment_features, "payment", ["month", "dayofweek"]))
            .unionByName(frequencies(delivery_features, "delivery", ["year", "month", "dayofweek"])))
