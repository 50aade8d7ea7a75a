"""Reports that set purchasing, receipts, invoices and payments side by side.

Each side is reduced to one row per order item, invoice or vendor before it is
joined, so a framework item or a large vendor never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchaselens.constants import CASE_KEY, CHANGE_COLUMNS, ITEM_KEY, RECEIPT_LABEL
from purchaselens.functions.columns import elapsed_days, row_total
from purchaselens.functions.timeparse import duckdb_time_rule, parse_event_time
from purchaselens.plans.delivery import DELIVERY_MART_SQL
from purchaselens.plans.payment import INVOICE_LINE_DEDUP_SQL, PAYMENT_MART_SQL, PAYMENT_TIMELINESS_SQL

INVOICE_KEY = ["RSEG_GJAHR", "RSEG_BELNR"]


def _total(c: Column | str, digits: int) -> Column:
    """Rounded value, 0 where there is none."""
    return F.round(F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit(0.0)), digits) + F.lit(0.0)


def supplier_lead_time(mart: DataFrame, ekko: DataFrame) -> DataFrame:
    """Lead time, changes and receipts per vendor and purchasing organisation.

    Orders without a header row form the group with a null vendor.
    """
    headers = ekko.select("EBELN", "LIFNR", "EKORG").distinct()
    return mart.join(headers, "EBELN", "left").groupBy("LIFNR", "EKORG").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*ITEM_KEY)).alias("items"),
        F.avg("GDdays").alias("avg_gddays"), *[F.sum(c).alias(c) for c in CHANGE_COLUMNS],
        F.sum(row_total(CHANGE_COLUMNS)).alias("change"), F.sum("numdelivery").alias("deliveries"))


def supplier_early_payment_rate(timeliness: DataFrame) -> DataFrame:
    """Paid and early lines per vendor, with the mean days left on the term."""
    return timeliness.groupBy("LIFNR").agg(
        F.count(F.lit(1)).alias("lines"), F.count("paytime").alias("paid"),
        F.count_if(F.col("isearly") == 1).alias("early"), F.avg("isearly").alias("early_share"),
        F.avg("earlydays").alias("avg_earlydays"))


def _received(ekbe: DataFrame) -> DataFrame:
    """Goods receipts of the order history per order item."""
    return (ekbe.where("VGABE = '1'").groupBy(*ITEM_KEY)
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("MENGE").alias("received")))


def receipt_quantity_gap(ekpo: DataFrame, ekbe: DataFrame) -> DataFrame:
    """Ordered against received quantity per order item; a positive gap is still open."""
    items = ekpo.select(*ITEM_KEY, "LOEKZ", F.col("MENGE").alias("ordered")).distinct()
    gap = F.round(F.col("ordered") - F.col("received"), 3) + F.lit(0.0)
    status = F.when(F.col("gap") > 0, "open").when(F.col("gap") < 0, "over").when(F.col("gap") == 0, "complete")
    return (items.join(_received(ekbe), ITEM_KEY, "full")
            .select(*ITEM_KEY, "LOEKZ", "ordered", F.coalesce("receipts", F.lit(0)).alias("receipts"),
                    F.coalesce("received", F.lit(0.0)).alias("received"))
            .withColumn("gap", gap).withColumn("status", status))


def receipt_log_check(typed: DataFrame, ekbe: DataFrame) -> DataFrame:
    """Goods receipts of the event log against those of the order history, per order item."""
    log = typed.where(F.col("ACTIVITY_EN") == RECEIPT_LABEL).groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).alias("log_receipts"), F.min("time").alias("first_log"))
    history = ekbe.where("VGABE = '1'").groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).alias("history_receipts"), F.sum("MENGE").alias("received_quantity"),
        F.min(parse_event_time("BUDAT")).alias("first_history"))
    in_log = F.coalesce("log_receipts", F.lit(0))
    in_history = F.coalesce("history_receipts", F.lit(0))
    return log.join(history, ITEM_KEY, "full").select(
        *ITEM_KEY, in_log.alias("log_receipts"), in_history.alias("history_receipts"),
        (in_log - in_history).alias("missing_in_history"),
        F.coalesce("received_quantity", F.lit(0.0)).alias("received_quantity"), "first_log", "first_history")


def three_way_match(invoice_lines: DataFrame, ekpo: DataFrame, ekbe: DataFrame) -> DataFrame:
    """Invoiced against ordered and received, per invoiced order item.

    An item matches when no more was invoiced than received and than ordered,
    at no more than the ordered price.
    """
    invoiced = invoice_lines.groupBy(*ITEM_KEY).agg(F.sum("MENGE").alias("quantity"), F.sum("WRBTR").alias("amount"))
    items = ekpo.select(*ITEM_KEY, "MENGE", "NETPR").distinct()
    compared = invoiced.join(items, ITEM_KEY, "left").join(_received(ekbe), ITEM_KEY, "left").select(
        *ITEM_KEY, F.round("MENGE", 3).alias("ordered_quantity"), _total("received", 3).alias("received_quantity"),
        F.round("quantity", 3).alias("invoiced_quantity"),
        F.round(F.col("quantity") * F.col("NETPR"), 2).alias("expected_amount"),
        F.round("amount", 2).alias("invoiced_amount"))
    return compared.withColumns({
        "received_ok": F.col("invoiced_quantity") <= F.col("received_quantity"),
        "ordered_ok": F.col("invoiced_quantity") <= F.col("ordered_quantity"),
        "price_ok": F.col("invoiced_amount") <= F.col("expected_amount"),
    }).withColumn("matched", F.expr("received_ok and ordered_ok and price_ok"))


def invoice_amount_reconciliation(invoice_lines: DataFrame, timeliness: DataFrame, bkpf: DataFrame) -> DataFrame:
    """Invoiced against paid amount per invoice; debit lines count negative."""
    document = ["GJAHR", "BELNR", "BUKRS"]
    lines = timeliness.select(*document, "BUZEI", "SHKZG", "DMBTR", "paytime").distinct()
    headers = bkpf.select(*document, *INVOICE_KEY).dropna(subset=INVOICE_KEY).distinct()
    amount = F.when(F.col("SHKZG") == "S", -F.col("DMBTR")).otherwise(F.col("DMBTR"))
    payments = lines.join(headers, document).groupBy(*INVOICE_KEY).agg(
        F.count_distinct(*document).alias("documents"),
        F.sum(F.when(F.col("paytime").isNotNull(), amount)).alias("paid"),
        F.sum(F.when(F.col("paytime").isNull(), amount)).alias("unpaid"))
    invoices = invoice_lines.groupBy(*INVOICE_KEY).agg(F.sum("WRBTR").alias("invoiced"))
    difference = F.coalesce("invoiced", F.lit(0.0)) - F.coalesce("paid", F.lit(0.0))
    return invoices.join(payments, INVOICE_KEY, "full").select(
        *INVOICE_KEY, F.concat("RSEG_BELNR", "RSEG_GJAHR").alias("RBKPKEY"),
        F.coalesce("documents", F.lit(0)).alias("documents"), _total("invoiced", 2).alias("invoiced"),
        _total("paid", 2).alias("paid"), _total("unpaid", 2).alias("unpaid"), _total(difference, 2).alias("difference"))


def group_size_distribution(groups: DataFrame) -> DataFrame:
    """Number of reconciliation groups per size; the invoice that names a group stands for it."""
    return (groups.where("RBKPKEY = group_id")
            .groupBy(F.col("group_invoices").alias("invoices"), F.col("group_items").alias("items"))
            .agg(F.count(F.lit(1)).alias("groups")))


def purchase_to_pay_cycle(payment_mart: DataFrame) -> DataFrame:
    """Mean days of each stage from order to payment, per company."""
    def mean(start: str, end: str) -> Column:
        return F.avg(elapsed_days(start, end))
    return payment_mart.groupBy("BUKRS").agg(
        F.count(F.lit(1)).alias("lines"), F.count("paytime").alias("paid"),
        mean("mincreatetime", "minfirstreceivetime").alias("order_to_receipt"),
        mean("minfirstreceivetime", "invoicetime").alias("receipt_to_invoice"),
        mean("invoicetime", "paytime").alias("invoice_to_payment"),
        mean("mincreatetime", "paytime").alias("order_to_payment"))


def activity_transitions(typed: DataFrame) -> DataFrame:
    """Which activity directly follows which within an order item, how often and after how many days.

    Events are put in order within each day of an item, and days are then linked
    through their first and last events, so the events of a framework item are
    spread over many tasks. A null activity stands before an item's first event
    and after its last.
    """
    event = F.struct("time", "ACTIVITY_EN")
    events = (typed.where(F.col("time").isNotNull() & F.col("ACTIVITY_EN").isNotNull())
              .select(*CASE_KEY, F.date_trunc("day", "time").alias("day"), event.alias("event"))
              .repartition(*CASE_KEY, "day"))  # one shuffle of parsed events, which both uses below share
    in_day = Window.partitionBy(*CASE_KEY, "day").orderBy("event")
    within = events.select(*CASE_KEY, F.col("event").alias("from"), F.lead("event").over(in_day).alias("to")).where("to is not null")
    days = events.groupBy(*CASE_KEY, "day").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    by_day = Window.partitionBy(*CASE_KEY).orderBy("day")
    days = days.withColumns({"before": F.lag("last").over(by_day), "after": F.lead("first").over(by_day)})
    pairs = (within.unionByName(days.select(*CASE_KEY, F.col("before").alias("from"), F.col("first").alias("to")))
             .unionByName(days.where("after is null").select(*CASE_KEY, F.col("last").alias("from"), F.col("after").alias("to"))))
    per_case = pairs.groupBy(*CASE_KEY, F.col("from.ACTIVITY_EN").alias("from_activity"), F.col("to.ACTIVITY_EN").alias("to_activity")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(elapsed_days("from.time", "to.time")).alias("days"))
    return per_case.groupBy("from_activity", "to_activity").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("cases"), (F.sum("days") / F.sum("n")).alias("avg_days"))


# SQL statements of the reports over the extracts as tables (DuckDB dialect), to check the plans above.

SUPPLIER_LEAD_TIME_SQL = f"""
WITH m AS ({DELIVERY_MART_SQL}), v AS (SELECT DISTINCT EBELN, LIFNR, EKORG FROM ekko)
SELECT LIFNR, EKORG, count(*), count(DISTINCT (m.EBELN, EBELP)), avg(GDdays),
       {", ".join(f"sum({c})" for c in CHANGE_COLUMNS)}, sum({" + ".join(CHANGE_COLUMNS)}), sum(numdelivery)
FROM m LEFT JOIN v ON m.EBELN = v.EBELN GROUP BY LIFNR, EKORG"""

SUPPLIER_EARLY_PAYMENT_RATE_SQL = f"""
WITH t AS ({PAYMENT_TIMELINESS_SQL})
SELECT LIFNR, count(*), count(paytime), count(*) FILTER (WHERE isearly = 1), avg(isearly), avg(earlydays)
FROM t GROUP BY LIFNR"""

_RECEIVED_SQL = "SELECT EBELN, EBELP, count(*) AS receipts, sum(MENGE) AS received FROM ekbe WHERE VGABE = '1' GROUP BY ALL"

RECEIPT_QUANTITY_GAP_SQL = f"""
WITH o AS (SELECT DISTINCT EBELN, EBELP, LOEKZ, MENGE AS ordered FROM ekpo), r AS ({_RECEIVED_SQL}),
j AS (SELECT EBELN, EBELP, LOEKZ, ordered, coalesce(receipts, 0) AS receipts, coalesce(received, 0.0) AS received
      FROM o FULL JOIN r USING (EBELN, EBELP))
SELECT *, round(ordered - received, 3) AS gap,
       CASE sign(round(ordered - received, 3)) WHEN 1 THEN 'open' WHEN -1 THEN 'over' WHEN 0 THEN 'complete' END FROM j"""

RECEIPT_LOG_CHECK_SQL = f"""
WITH k AS (SELECT EBELN, EBELP, 1 AS log, 0 AS history, 0.0 AS quantity, {duckdb_time_rule('EVENTTIME')} AS a, NULL AS b
           FROM activity WHERE ACTIVITY_EN = '{RECEIPT_LABEL}'
           UNION ALL SELECT EBELN, EBELP, 0, 1, MENGE, NULL, {duckdb_time_rule('BUDAT')} FROM ekbe WHERE VGABE = '1')
SELECT EBELN, EBELP, sum(log), sum(history), sum(log) - sum(history), sum(quantity), min(a), min(b) FROM k GROUP BY EBELN, EBELP"""

THREE_WAY_MATCH_SQL = f"""
WITH i AS (SELECT EBELN, EBELP, sum(MENGE) AS q, sum(WRBTR) AS a FROM ({INVOICE_LINE_DEDUP_SQL}) GROUP BY ALL),
o AS (SELECT DISTINCT EBELN, EBELP, MENGE, NETPR FROM ekpo), r AS ({_RECEIVED_SQL}),
c AS (SELECT EBELN, EBELP, round(MENGE, 3) AS ordered, round(coalesce(received, 0), 3) AS received, round(q, 3) AS quantity,
             round(q * NETPR, 2) AS expected, round(a, 2) AS amount
      FROM i LEFT JOIN o USING (EBELN, EBELP) LEFT JOIN r USING (EBELN, EBELP))
SELECT *, quantity <= received, quantity <= ordered, amount <= expected,
       quantity <= received AND quantity <= ordered AND amount <= expected FROM c"""

INVOICE_AMOUNT_RECONCILIATION_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({PAYMENT_TIMELINESS_SQL})),
h AS (SELECT DISTINCT GJAHR, BELNR, BUKRS, RSEG_GJAHR, RSEG_BELNR FROM bkpf WHERE RSEG_GJAHR || RSEG_BELNR IS NOT NULL),
p AS (SELECT RSEG_GJAHR, RSEG_BELNR, (GJAHR, BELNR, BUKRS) AS document, 0.0 AS invoiced,
             CASE WHEN SHKZG = 'S' THEN -DMBTR ELSE DMBTR END AS amount, paytime IS NOT NULL AS settled
      FROM t JOIN h USING (GJAHR, BELNR, BUKRS)
      UNION ALL SELECT RSEG_GJAHR, RSEG_BELNR, NULL, WRBTR, 0, NULL FROM ({INVOICE_LINE_DEDUP_SQL})),
s AS (SELECT RSEG_GJAHR, RSEG_BELNR, count(DISTINCT document) AS documents, sum(invoiced) AS i,
             coalesce(sum(amount) FILTER (WHERE settled), 0) AS p, coalesce(sum(amount) FILTER (WHERE NOT settled), 0) AS u
      FROM p GROUP BY ALL)
SELECT RSEG_GJAHR, RSEG_BELNR, RSEG_BELNR || RSEG_GJAHR, documents, round(i, 2), round(p, 2), round(u, 2), round(i - p, 2) FROM s"""

PURCHASE_TO_PAY_CYCLE_SQL = f"""
WITH m AS ({PAYMENT_MART_SQL}),
e AS (SELECT BUKRS, paytime, epoch(mincreatetime) / 86400 AS o, epoch(minfirstreceivetime) / 86400 AS r,
             epoch(invoicetime) / 86400 AS i, epoch(paytime) / 86400 AS p FROM m)
SELECT BUKRS, count(*), count(paytime), avg(r - o), avg(i - r), avg(p - i), avg(p - o) FROM e GROUP BY BUKRS"""

ACTIVITY_TRANSITIONS_SQL = f"""
WITH t AS (SELECT _CASE_KEY AS k, EBELN, EBELP, ACTIVITY_EN AS a, {duckdb_time_rule('EVENTTIME')} AS time FROM activity),
s AS (SELECT *, lead(a) OVER w AS b, lead(time) OVER w AS later, lag(a) OVER w AS earlier FROM t
      WHERE time IS NOT NULL AND a IS NOT NULL WINDOW w AS (PARTITION BY k, EBELN, EBELP ORDER BY time, a)),
p AS (SELECT k, EBELN, EBELP, a, b, (epoch(later) - epoch(time)) / 86400 AS days FROM s
      UNION ALL SELECT k, EBELN, EBELP, NULL, a, NULL FROM s WHERE earlier IS NULL)
SELECT a, b, count(*), count(DISTINCT (k, EBELN, EBELP)), avg(days) FROM p GROUP BY a, b"""
