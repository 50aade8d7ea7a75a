"""The delivery mart and what is built from it.

The mart holds, per create event of a received order item, the lead time to
the first goods receipt, change and receipt counts, item attributes and the
requester. It is not unique per item: repeated item rows and several
requesters multiply its rows, as the downstream aggregates expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchaselens.constants import (
    CHANGE_COLUMNS, DELIVERY_RARE_COMPANIES, ITEM_KEY, MERGED_COMPANY, MERGED_ITEM_CATEGORIES,
    MERGED_ITEM_CATEGORY,
)
from purchaselens.functions.columns import calendar_parts, recode_levels, row_total, utc_date
from purchaselens.operators.eventlog import CASE_LEAD_TIME_SQL, LEAD_TIME_COLUMNS

ITEM_ATTRIBUTES = ["BUKRS", "NETPR", "MATNR", "MATKL", "LOEKZ", "PSTYP", "WERKS"]
DELIVERY_MART_COLUMNS = [*LEAD_TIME_COLUMNS, *ITEM_ATTRIBUTES, "ERNAM"]


def requisition_requesters(eban: DataFrame) -> DataFrame:
    """Distinct (EBELN, EBELP, ERNAM): requisition lines that differ only in date or other columns collapse."""
    return eban.select("EBELN", "EBELP", "ERNAM").distinct()


def delivery_mart(lead_times: DataFrame, ekpo: DataFrame, requesters: DataFrame) -> DataFrame:
    """Lead times with item attributes and requester, keeping unmatched rows and every match."""
    items = ekpo.select(*ITEM_KEY, *ITEM_ATTRIBUTES)
    return (lead_times.join(items, on=ITEM_KEY, how="left")
            .join(requesters, on=ITEM_KEY, how="left")
            .select(*DELIVERY_MART_COLUMNS))


def model_levels(rare_companies=DELIVERY_RARE_COMPANIES, merged_company: str = MERGED_COMPANY,
                 merged_categories=MERGED_ITEM_CATEGORIES, merged_category: int = MERGED_ITEM_CATEGORY) -> list[Column]:
    """Company and item category with rare ones merged, and the calendar parts of the creation."""
    parts = calendar_parts("createtime")
    return [recode_levels("BUKRS", rare_companies, merged_company).alias("BUKRS"),
            recode_levels("PSTYP", merged_categories, merged_category).cast("int").alias("PSTYP"),
            parts["year"].alias("year"), parts["month"].alias("month"), parts["dayofweek"].alias("dayofweek")]


def delivery_features(mart: DataFrame, rare_companies=DELIVERY_RARE_COMPANIES,
                      merged_company: str = MERGED_COMPANY, merged_categories=MERGED_ITEM_CATEGORIES,
                      merged_category: int = MERGED_ITEM_CATEGORY) -> DataFrame:
    """Model frame of the lead-time regression.

    Rare companies and item categories are merged, the ten change counters
    totalled, rows without a lead time removed, calendar parts of the
    creation added, and logGDdays = ln(1 + GDdays), null when GDdays <= -1.
    """
    company, category, *calendar = model_levels(rare_companies, merged_company, merged_categories, merged_category)
    return (mart.where(F.col("GDdays").isNotNull())
            .select("X_CASE_KEY", "EBELN", "EBELP", company, "createtime", "GDdays", "NETPR", category,
                    "ERNAM", row_total(CHANGE_COLUMNS).alias("change"), *calendar,
                    F.when(F.col("GDdays") > -1, F.log1p("GDdays")).alias("logGDdays")))


def _items():
    return F.count_distinct(F.struct(*ITEM_KEY)).alias("items")


def item_category_lead_time(mart: DataFrame) -> DataFrame:
    """Lead time, receipts and changes per stored item category (before merging)."""
    return mart.groupBy("PSTYP").agg(
        F.count(F.lit(1)).alias("rows"), _items(), F.avg("GDdays").alias("avg_gddays"),
        F.avg("numdelivery").alias("avg_numdelivery"),
        F.avg(row_total(CHANGE_COLUMNS)).alias("avg_changes"))


def monthly_lead_time_trend(mart: DataFrame) -> DataFrame:
    """Lead time by UTC month of order-item creation."""
    return (mart.where(F.col("createtime").isNotNull())
            .groupBy(F.trunc(utc_date("createtime"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("rows"), _items(), F.avg("GDdays").alias("avg_gddays"),
                 F.count_if(F.col("GDdays") < 0).alias("negative")))


def plant_lead_time(mart: DataFrame) -> DataFrame:
    """Lead time and receipt counts per plant."""
    return mart.groupBy("WERKS").agg(
        F.count(F.lit(1)).alias("rows"), _items(), F.avg("GDdays").alias("avg_gddays"),
        F.max("GDdays").alias("max_gddays"), F.sum("numdelivery").alias("deliveries"))


def material_group_change_intensity(mart: DataFrame) -> DataFrame:
    """Changes per material group: all ten types, price and quantity."""
    return (mart.groupBy("MATKL").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_total(CHANGE_COLUMNS)).alias("total_changes"),
        F.sum("changeprice").alias("price_changes"), F.sum("changequantity").alias("quantity_changes"))
        .withColumn("avg_changes", F.col("total_changes") / F.col("rows")))


def requester_lead_time(mart: DataFrame) -> DataFrame:
    """Lead time of the order items each requester asked for (ERNAM exactly as stored)."""
    return mart.groupBy("ERNAM").agg(F.count(F.lit(1)).alias("rows"), _items(),
                                     F.avg("GDdays").alias("avg_gddays"))


def approx_lead_time_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of lead time per company, rank error 1/accuracy."""
    q = F.percentile_approx("GDdays", [0.5, 0.9, 0.99], accuracy)
    return (mart.where(F.col("GDdays").isNotNull()).groupBy("BUKRS")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("BUKRS", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_requesters(mart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct requesters per company and creation month (HyperLogLog++)."""
    return (mart.where(F.col("createtime").isNotNull())
            .groupBy("BUKRS", F.trunc(utc_date("createtime"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("ERNAM", rsd).alias("requesters")))


# SQL statements of the delivery queries over the extracts as tables (DuckDB dialect), used to
# check the DataFrame plans above against an independent statement of each result.

REQUISITION_REQUESTERS_SQL = "SELECT DISTINCT EBELN, EBELP, ERNAM FROM eban"

DELIVERY_MART_SQL = f"""
WITH lt AS ({CASE_LEAD_TIME_SQL}), r AS ({REQUISITION_REQUESTERS_SQL})
SELECT lt.*, e.BUKRS, e.NETPR, e.MATNR, e.MATKL, e.LOEKZ, e.PSTYP, e.WERKS, r.ERNAM
FROM lt LEFT JOIN ekpo e ON lt.EBELN = e.EBELN AND lt.EBELP = e.EBELP
LEFT JOIN r ON lt.EBELN = r.EBELN AND lt.EBELP = r.EBELP"""

_CHANGE_TOTAL_SQL = " + ".join(CHANGE_COLUMNS)

ITEM_CATEGORY_LEAD_TIME_SQL = f"""
WITH m AS ({DELIVERY_MART_SQL})
SELECT PSTYP, count(*) AS rows, count(DISTINCT (EBELN, EBELP)) AS items, avg(GDdays) AS avg_gddays,
       avg(numdelivery) AS avg_numdelivery, avg({_CHANGE_TOTAL_SQL}) AS avg_changes
FROM m GROUP BY PSTYP"""

PLANT_LEAD_TIME_SQL = f"""
WITH m AS ({DELIVERY_MART_SQL})
SELECT WERKS, count(*) AS rows, count(DISTINCT (EBELN, EBELP)) AS items, avg(GDdays) AS avg_gddays,
       max(GDdays) AS max_gddays, sum(numdelivery) AS deliveries
FROM m GROUP BY WERKS"""

MONTHLY_LEAD_TIME_TREND_SQL = f"""
WITH m AS ({DELIVERY_MART_SQL})
SELECT CAST(date_trunc('month', createtime) AS DATE) AS month_start, count(*) AS rows,
       count(DISTINCT (EBELN, EBELP)) AS items, avg(GDdays) AS avg_gddays,
       count(*) FILTER (WHERE GDdays < 0) AS negative
FROM m WHERE createtime IS NOT NULL GROUP BY 1"""

MATERIAL_GROUP_CHANGE_INTENSITY_SQL = f"""
WITH m AS ({DELIVERY_MART_SQL})
SELECT MATKL, count(*) AS rows, sum({_CHANGE_TOTAL_SQL}) AS total_changes, sum(changeprice) AS price_changes,
       sum(changequantity) AS quantity_changes, sum({_CHANGE_TOTAL_SQL}) / count(*) AS avg_changes
FROM m GROUP BY MATKL"""

REQUESTER_LEAD_TIME_SQL = f"""
WITH m AS ({DELIVERY_MART_SQL})
SELECT ERNAM, count(*) AS rows, count(DISTINCT (EBELN, EBELP)) AS items, avg(GDdays) AS avg_gddays
FROM m GROUP BY ERNAM"""

DELIVERY_FEATURES_SQL = f"""
WITH m AS ({DELIVERY_MART_SQL})
SELECT X_CASE_KEY, EBELN, EBELP,
       CASE WHEN BUKRS IN ({", ".join(f"'{c}'" for c in DELIVERY_RARE_COMPANIES)}) THEN '{MERGED_COMPANY}'
            ELSE BUKRS END AS BUKRS,
       createtime, GDdays, NETPR,
       CAST(CASE WHEN PSTYP IN ({", ".join(str(c) for c in MERGED_ITEM_CATEGORIES)}) THEN {MERGED_ITEM_CATEGORY}
                 ELSE PSTYP END AS INTEGER) AS PSTYP,
       ERNAM, {_CHANGE_TOTAL_SQL} AS change, CAST(year(createtime) AS INTEGER) AS year,
       CAST(month(createtime) AS INTEGER) AS month, dayname(createtime) AS dayofweek,
       CASE WHEN GDdays > -1 THEN ln(1 + GDdays) END AS logGDdays
FROM m WHERE GDdays IS NOT NULL"""
