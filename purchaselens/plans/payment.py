"""Payment timeliness, the invoice-item bridge and the payment mart.

Payment lines (bseg) get their document header (bkpf), which names the
invoice they pay; invoice lines (rseg) link each invoice to order items; the
delivery mart rows of those items are rolled up per invoice and item company
and joined back to the payment lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchaselens.constants import (
    CHANGE_COLUMNS, MERGED_COMPANY, PAYMENT_RARE_COMPANIES, PAYMENT_YEAR_CUTOFF, SUM_CHANGE_COLUMNS,
)
from purchaselens.functions.columns import (
    calendar_parts, elapsed_days, recode_levels, round_hundredths, row_total,
)
from purchaselens.functions.timeparse import duckdb_time_rule, parse_event_time
from purchaselens.operators.components import connected_components
from purchaselens.plans.delivery import DELIVERY_MART_SQL
from purchaselens.operators.joins import join_keep_all
from purchaselens.operators.ordering import with_global_order

HEADER_DROPPED = ["MANDT", "BUDAT", "CPUDT", "XBLNR", "BLART", "BLDAT"]
INVOICE_LINE_DROPPED = ["MANDT", "RETDUEDT", "BUZEI"]
ROLLUP_KEY = ["RBKPKEY", "BUKRS"]


def payment_timeliness(bseg: DataFrame) -> DataFrame:
    """Label each payment line: days from invoice to payment, days left on the term, early flag.

    earlydays = ZBD1T - after, rounded to hundredths half to even; isearly is
    1 when earlydays > 0, 0 when <= 0 (paying on the term is not early) and
    null for unpaid lines.
    """
    df = bseg.drop("MANDT").withColumns({
        "invoicetime": parse_event_time("BLDAT"), "paytime": parse_event_time("AUGDT")})
    df = df.withColumn("after", elapsed_days("invoicetime", "paytime"))
    df = df.withColumn("earlydays", round_hundredths(F.col("ZBD1T") - F.col("after")))
    return df.withColumn("isearly", (F.col("earlydays") > 0).cast("int"))


def payment_document_links(timeliness: DataFrame, bkpf: DataFrame) -> DataFrame:
    """Payment lines with the invoice reference of their document header; every match kept."""
    headers = bkpf.drop(*HEADER_DROPPED)
    return join_keep_all(timeliness, headers, ["GJAHR", "BELNR", "BUKRS"]).drop("GJAHR", "BELNR")


def invoice_line_dedup(rseg: DataFrame) -> DataFrame:
    """Invoice lines without line number and unused columns, then whole-row duplicates removed."""
    return (rseg.drop(*INVOICE_LINE_DROPPED)
            .withColumnsRenamed({"GJAHR": "RSEG_GJAHR", "BELNR": "RSEG_BELNR"})
            .distinct())


def invoice_item_bridge(links: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """(RBKPKEY, EBELN, EBELP) per joined payment line and invoice line; repeats kept."""
    return (links.select("RSEG_GJAHR", "RSEG_BELNR", "RBKPKEY")
            .join(invoice_lines.select("RSEG_GJAHR", "RSEG_BELNR", "EBELN", "EBELP"),
                  on=["RSEG_GJAHR", "RSEG_BELNR"], how="inner")
            .select("RBKPKEY", "EBELN", "EBELP"))


def invoice_fanout(bridge: DataFrame) -> DataFrame:
    """Bridge rows per invoice with its place by count descending, then key ascending."""
    counts = bridge.groupBy("RBKPKEY").agg(F.count(F.lit(1)).alias("count"))
    return with_global_order(counts, [F.col("count").desc(), F.col("RBKPKEY").asc_nulls_last()])


def item_fanout(bridge: DataFrame) -> DataFrame:
    """Bridge rows per order item with its place by count descending, then key ascending."""
    counts = bridge.groupBy("EBELN", "EBELP").agg(F.count(F.lit(1)).alias("count"))
    return with_global_order(counts, [F.col("count").desc(), F.col("EBELN").asc_nulls_last(),
                                      F.col("EBELP").asc_nulls_last()])


def join_cardinality_audit(bridge: DataFrame) -> DataFrame:
    """How many invoices pay several items and how many items several invoices pay."""
    def side(name: str, keys: list[str]) -> DataFrame:
        counts = bridge.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
        return counts.agg(
            F.lit(name).alias("side"), F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("keys"), F.count_if(F.col("_c") > 1).alias("multi_keys"),
            F.max("_c").alias("max_rows"))
    both = side("invoice", ["RBKPKEY"]).unionByName(side("item", ["EBELN", "EBELP"]))
    return both.select("side", "rows", "keys", "multi_keys",
                       F.try_divide(F.col("multi_keys").cast("double"), F.col("keys")).alias("share"),
                       "max_rows")


def invoice_item_groups(bridge: DataFrame) -> DataFrame:
    """Reconciliation groups: invoices joined through shared order items, directly or by a chain.

    Invoice nodes are ``i:<RBKPKEY>`` and item nodes ``p:<len(EBELN)>:<EBELN><EBELP>``,
    so every invoice node sorts before every item node and invoice nodes sort
    as their keys do: the smallest node of a group holding an invoice is its
    smallest invoice, which becomes group_id. Bridge rows without an invoice
    link nothing.
    """
    item = F.concat(F.lit("p:"), F.length("EBELN").cast("string"), F.lit(":"), F.col("EBELN"), F.col("EBELP"))
    edges = (bridge.where(F.col("RBKPKEY").isNotNull() & F.col("EBELN").isNotNull() & F.col("EBELP").isNotNull())
             .select(F.concat(F.lit("i:"), F.col("RBKPKEY")).alias("src"), item.alias("dst")).distinct())
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(
        F.count_if(F.col("node").startswith("i:")).alias("group_invoices"),
        F.count_if(F.col("node").startswith("p:")).alias("group_items"))
    invoices = labels.where(F.col("node").startswith("i:"))
    return invoices.join(sizes, "component").select(
        F.substring("node", 3, 1 << 30).alias("RBKPKEY"),
        F.substring("component", 3, 1 << 30).alias("group_id"),
        "group_invoices", "group_items")


def _strict_min(c: str):
    """Minimum that is null when any value is null."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.min(c))


def _distinct_values(c: str):
    """Number of distinct values, null being one of them.

    The values are gathered as a set per group: an invoice names few plants,
    material groups and requesters, and rows need not be copied once per count.
    """
    return (F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")


def invoice_rollup(bridge: DataFrame, mart: DataFrame) -> DataFrame:
    """Twenty delivery aggregates per (invoice, item company) over joined bridge and mart rows.

    Sums count joined rows, not items, and are not weighted by quantity.
    Distinct counts treat null as one value.
    """
    joined = bridge.join(mart.drop("X_CASE_KEY"), on=["EBELN", "EBELP"], how="inner")
    pstyp_complete = F.count("PSTYP") == F.count(F.lit(1))
    return joined.groupBy(*ROLLUP_KEY).agg(
        F.count(F.lit(1)).alias("numitems"),
        _strict_min("createtime").alias("mincreatetime"),
        _strict_min("firstreceivetime").alias("minfirstreceivetime"),
        F.avg("GDdays").alias("avgGDdays"),
        F.coalesce(F.sum("NETPR"), F.lit(0.0)).alias("sumNETPR"),
        *[F.sum(c).alias(s) for c, s in zip(CHANGE_COLUMNS, SUM_CHANGE_COLUMNS)],
        _distinct_values("WERKS").alias("dcountWERKS"),
        _distinct_values("MATKL").alias("dcountMATKL"),
        _distinct_values("ERNAM").alias("dcountERNAM"),
        F.when(pstyp_complete, (F.sum("PSTYP") > 0).cast("int")).alias("posPSTYP"),
        F.sum("numdelivery").alias("sumnumdelivery"))


def payment_mart(links: DataFrame, rollup: DataFrame) -> DataFrame:
    """Payment lines joined to the rollup of the invoice they pay, for the same company."""
    return links.join(rollup, on=ROLLUP_KEY, how="inner").select(
        *links.columns, *[c for c in rollup.columns if c not in ROLLUP_KEY])


def payments_without_delivery(links: DataFrame, bridge: DataFrame, rollup: DataFrame) -> DataFrame:
    """Payment lines the payment mart drops, and why.

    'no_invoice': the line names no invoice or the invoice has no bridge
    row; 'not_delivered': bridge rows but no rollup row at all;
    'other_company': rollup rows only under other companies.
    """
    dropped = links.join(rollup.select(*ROLLUP_KEY), on=ROLLUP_KEY, how="left_anti")
    bridged = bridge.select("RBKPKEY").distinct().withColumn("_bridged", F.lit(True))
    rolled = rollup.select("RBKPKEY").distinct().withColumn("_rolled", F.lit(True))
    out = dropped.join(bridged, "RBKPKEY", "left").join(rolled, "RBKPKEY", "left")
    reason = (F.when(F.col("RBKPKEY").isNull() | F.col("_bridged").isNull(), F.lit("no_invoice"))
              .when(F.col("_rolled").isNull(), F.lit("not_delivered"))
              .otherwise(F.lit("other_company")))
    return out.select("RBKPKEY", "BUKRS", "BUZEI", "SHKZG", "invoicetime", "paytime", "isearly",
                      reason.alias("reason"))


PAYMENT_FEATURE_COLUMNS = ["RBKPKEY", "BUKRS", "BUZEI", "SHKZG", "ZBD1T", "invoicetime", "isearly",
                           "numitems", "dcountMATKL", "dcountERNAM", "sumNETPR", "sumchange",
                           "year", "month", "dayofweek"]


def payment_features(pmart: DataFrame, rare_companies=PAYMENT_RARE_COMPANIES,
                     merged_company: str = MERGED_COMPANY,
                     year_cutoff: int = PAYMENT_YEAR_CUTOFF) -> DataFrame:
    """Model frame of the early-payment classifier.

    Rare companies merged, unpaid lines counted as not early, changes
    totalled, calendar parts of the invoice date added, and only invoices
    after ``year_cutoff`` kept (a missing invoice date goes too).
    """
    parts = calendar_parts("invoicetime")
    df = pmart.select(
        "RBKPKEY", recode_levels("BUKRS", rare_companies, merged_company).alias("BUKRS"),
        "BUZEI", "SHKZG", "ZBD1T", "invoicetime",
        F.coalesce(F.col("isearly"), F.lit(0)).alias("isearly"),
        "numitems", "dcountMATKL", "dcountERNAM", "sumNETPR",
        row_total(SUM_CHANGE_COLUMNS).alias("sumchange"),
        parts["year"].alias("year"), parts["month"].alias("month"), parts["dayofweek"].alias("dayofweek"))
    return df.where(F.col("year") > F.lit(year_cutoff))


def company_early_payment_rate(timeliness: DataFrame) -> DataFrame:
    """Per stored company: lines, paid lines, early lines, early share and mean days left on the term."""
    return timeliness.groupBy("BUKRS").agg(
        F.count(F.lit(1)).alias("lines"), F.count("paytime").alias("paid"),
        F.count_if(F.col("isearly") == 1).alias("early"),
        F.try_divide(F.sum("isearly").cast("double"), F.count("isearly")).alias("early_share"),
        F.avg("earlydays").alias("avg_earlydays"))


def unpaid_invoice_backlog(timeliness: DataFrame) -> DataFrame:
    """Open credit lines per company and invoice year, with the oldest invoice date and amount."""
    open_lines = timeliness.where((F.col("SHKZG") == F.lit("H")) & F.col("paytime").isNull())
    return open_lines.groupBy("BUKRS", calendar_parts("invoicetime")["year"].alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(F.struct("GJAHR", "BELNR")).alias("documents"),
        F.min("invoicetime").alias("oldest"), F.coalesce(F.sum("DMBTR"), F.lit(0.0)).alias("amount"))


# SQL statements of the payment queries over the extracts as tables (DuckDB dialect), used to
# check the DataFrame plans above against an independent statement of each result.

_TIMELINESS_SQL = f"""
WITH t AS (SELECT * EXCLUDE (MANDT), {duckdb_time_rule('BLDAT')} AS invoicetime,
                  {duckdb_time_rule('AUGDT')} AS paytime FROM bseg),
a AS (SELECT *, (epoch(paytime) - epoch(invoicetime)) / 86400.0 AS after FROM t),
e AS (SELECT *, round_even((ZBD1T - after) * 100, 0) / 100 AS earlydays FROM a)
SELECT *, CAST(earlydays > 0 AS INTEGER) AS isearly FROM e"""

PAYMENT_TIMELINESS_SQL = _TIMELINESS_SQL

PAYMENT_DOCUMENT_LINKS_SQL = f"""
WITH p AS ({_TIMELINESS_SQL}),
h AS (SELECT * EXCLUDE (MANDT, BUDAT, CPUDT, XBLNR, BLART, BLDAT) FROM bkpf)
SELECT p.* EXCLUDE (GJAHR, BELNR), h.RSEG_GJAHR, h.RSEG_BELNR, h.RBKPKEY
FROM p JOIN h ON p.GJAHR = h.GJAHR AND p.BELNR = h.BELNR AND p.BUKRS = h.BUKRS"""

INVOICE_LINE_DEDUP_SQL = """
SELECT DISTINCT GJAHR AS RSEG_GJAHR, BELNR AS RSEG_BELNR, EBELN, EBELP, WRBTR, MENGE FROM rseg"""

INVOICE_ITEM_BRIDGE_SQL = f"""
WITH l AS ({PAYMENT_DOCUMENT_LINKS_SQL}), d AS ({INVOICE_LINE_DEDUP_SQL})
SELECT l.RBKPKEY, d.EBELN, d.EBELP FROM l JOIN d ON l.RSEG_GJAHR = d.RSEG_GJAHR AND l.RSEG_BELNR = d.RSEG_BELNR"""

INVOICE_FANOUT_SQL = f"""
WITH b AS ({INVOICE_ITEM_BRIDGE_SQL}), c AS (SELECT RBKPKEY, count(*) AS count FROM b GROUP BY RBKPKEY)
SELECT RBKPKEY, count, row_number() OVER (ORDER BY count DESC, RBKPKEY ASC NULLS LAST) AS position FROM c"""

ITEM_FANOUT_SQL = f"""
WITH b AS ({INVOICE_ITEM_BRIDGE_SQL}), c AS (SELECT EBELN, EBELP, count(*) AS count FROM b GROUP BY EBELN, EBELP)
SELECT EBELN, EBELP, count,
       row_number() OVER (ORDER BY count DESC, EBELN ASC NULLS LAST, EBELP ASC NULLS LAST) AS position FROM c"""

COMPANY_EARLY_PAYMENT_RATE_SQL = f"""
WITH t AS ({_TIMELINESS_SQL})
SELECT BUKRS, count(*) AS lines, count(paytime) AS paid, count(*) FILTER (WHERE isearly = 1) AS early,
       CASE WHEN count(isearly) > 0 THEN CAST(sum(isearly) AS DOUBLE) / count(isearly) END AS early_share,
       avg(earlydays) AS avg_earlydays
FROM t GROUP BY BUKRS"""

JOIN_CARDINALITY_AUDIT_SQL = f"""
WITH b AS ({INVOICE_ITEM_BRIDGE_SQL}),
i AS (SELECT count(*) AS c FROM b GROUP BY RBKPKEY),
t AS (SELECT count(*) AS c FROM b GROUP BY EBELN, EBELP)
SELECT 'invoice' AS side, coalesce(sum(c), 0) AS rows, count(*) AS keys, count(*) FILTER (WHERE c > 1) AS multi_keys,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE c > 1) AS DOUBLE) / count(*) END AS share,
       max(c) AS max_rows FROM i
UNION ALL
SELECT 'item', coalesce(sum(c), 0), count(*), count(*) FILTER (WHERE c > 1),
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE c > 1) AS DOUBLE) / count(*) END, max(c) FROM t"""


def _distinct_with_null_sql(c: str) -> str:
    return f"count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END AS dcount{c}"


INVOICE_ROLLUP_SQL = f"""
WITH b AS ({INVOICE_ITEM_BRIDGE_SQL}), m AS ({DELIVERY_MART_SQL}),
j AS (SELECT b.RBKPKEY, m.* EXCLUDE (X_CASE_KEY) FROM b JOIN m ON b.EBELN = m.EBELN AND b.EBELP = m.EBELP)
SELECT RBKPKEY, BUKRS, count(*) AS numitems,
       CASE WHEN count(createtime) = count(*) THEN min(createtime) END AS mincreatetime,
       CASE WHEN count(firstreceivetime) = count(*) THEN min(firstreceivetime) END AS minfirstreceivetime,
       avg(GDdays) AS avgGDdays, coalesce(sum(NETPR), 0.0) AS sumNETPR,
       {", ".join(f"sum({c}) AS {s}" for c, s in zip(CHANGE_COLUMNS, SUM_CHANGE_COLUMNS))},
       {_distinct_with_null_sql("WERKS")}, {_distinct_with_null_sql("MATKL")}, {_distinct_with_null_sql("ERNAM")},
       CASE WHEN count(PSTYP) = count(*) THEN CAST(sum(PSTYP) > 0 AS INTEGER) END AS posPSTYP,
       sum(numdelivery) AS sumnumdelivery
FROM j GROUP BY RBKPKEY, BUKRS"""

PAYMENT_MART_SQL = f"""
WITH l AS ({PAYMENT_DOCUMENT_LINKS_SQL}), r AS ({INVOICE_ROLLUP_SQL})
SELECT l.*, r.* EXCLUDE (RBKPKEY, BUKRS) FROM l JOIN r ON l.RBKPKEY = r.RBKPKEY AND l.BUKRS = r.BUKRS"""

UNPAID_INVOICE_BACKLOG_SQL = f"""
WITH t AS ({_TIMELINESS_SQL})
SELECT BUKRS, CAST(year(invoicetime) AS INTEGER) AS year, count(*) AS lines,
       count(DISTINCT (GJAHR, BELNR)) AS documents, min(invoicetime) AS oldest,
       coalesce(sum(DMBTR), 0.0) AS amount
FROM t WHERE SHKZG = 'H' AND paytime IS NULL GROUP BY 1, 2"""

PAYMENTS_WITHOUT_DELIVERY_SQL = f"""
WITH l AS ({PAYMENT_DOCUMENT_LINKS_SQL}), r AS ({INVOICE_ROLLUP_SQL}), b AS ({INVOICE_ITEM_BRIDGE_SQL})
SELECT l.RBKPKEY, l.BUKRS, l.BUZEI, l.SHKZG, l.invoicetime, l.paytime, l.isearly,
       CASE WHEN l.RBKPKEY IS NULL OR NOT EXISTS (SELECT 1 FROM b WHERE b.RBKPKEY = l.RBKPKEY) THEN 'no_invoice'
            WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.RBKPKEY = l.RBKPKEY) THEN 'not_delivered'
            ELSE 'other_company' END AS reason
FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.RBKPKEY = l.RBKPKEY AND r.BUKRS = l.BUKRS)"""


def _merge_sql(column: str, values, merged: str) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"CASE WHEN {column} IN ({listed}) THEN '{merged}' ELSE {column} END"


PAYMENT_FEATURES_SQL = f"""
WITH m AS ({PAYMENT_MART_SQL})
SELECT RBKPKEY, {_merge_sql("BUKRS", PAYMENT_RARE_COMPANIES, MERGED_COMPANY)} AS BUKRS, BUZEI, SHKZG, ZBD1T,
       invoicetime, coalesce(isearly, 0) AS isearly, numitems, dcountMATKL, dcountERNAM, sumNETPR,
       {" + ".join(SUM_CHANGE_COLUMNS)} AS sumchange, CAST(year(invoicetime) AS INTEGER) AS year,
       CAST(month(invoicetime) AS INTEGER) AS month, dayname(invoicetime) AS dayofweek
FROM m WHERE year(invoicetime) > {PAYMENT_YEAR_CUTOFF}"""
