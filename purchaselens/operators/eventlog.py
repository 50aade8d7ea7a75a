"""Reductions of the activity event log to per-order-item milestones.

A case is one order item, keyed by (X_CASE_KEY, EBELN, EBELP). The lead-time
job needs, per case, the create events, the first goods receipt and counts
of receipts and of ten change types. All of that is one hash aggregation on
the case key (partial aggregation before the shuffle keeps a hot case, such
as a framework item with continuous receipts, to one row per map task)
joined to the create rows, which are few per case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchaselens.constants import (
    CASE_KEY, CHANGE_COLUMNS, CHANGE_LABELS, CREATE_LABEL, FLAG_LABELS, RECEIPT_LABEL,
)
from purchaselens.functions.columns import elapsed_days, flag_columns, round_hundredths
from purchaselens.functions.timeparse import parse_event_time
from purchaselens.operators.joins import drop_by_prefix

LABEL = "ACTIVITY_EN"


def activity_typed(activity: DataFrame) -> DataFrame:
    """The pruned, time-parsed event log every delivery job starts from.

    Drops MANDT and every CHANGED* column (any case), names the case id
    X_CASE_KEY (files may carry it as _CASE_KEY) and adds ``time`` under the
    time rule. Rows and their repeats are kept.
    """
    df = drop_by_prefix(activity.drop("MANDT"), "CHANGED")
    if "X_CASE_KEY" not in df.columns:
        df = df.withColumnRenamed("_CASE_KEY", "X_CASE_KEY")
    return df.withColumn("time", parse_event_time("EVENTTIME"))


def activity_flags(typed: DataFrame) -> DataFrame:
    """Twelve 0/1 flags per event: create, receive and the ten change types."""
    return typed.select(*CASE_KEY, "ACTIVITY_EN", "time", *flag_columns(F.col(LABEL)))


def _count_label(label: str):
    return F.count_if(F.col(LABEL) == F.lit(label))


def case_change_counts(typed: DataFrame) -> DataFrame:
    """Per case: how often each change type occurred and how many receipts were recorded."""
    return typed.groupBy(*CASE_KEY).agg(
        *[_count_label(lab).alias(name) for name, lab in zip(CHANGE_COLUMNS, CHANGE_LABELS)],
        _count_label(RECEIPT_LABEL).alias("numdelivery"))


def first_receipts(typed: DataFrame) -> DataFrame:
    """Earliest goods-receipt time of every case with a receipt (null if no receipt has a time)."""
    return (typed.where(F.col(LABEL) == F.lit(RECEIPT_LABEL))
            .groupBy(*CASE_KEY).agg(F.min("time").alias("firstreceivetime")))


def case_create_events(typed: DataFrame) -> DataFrame:
    """Every create event with its time; repeated creates stay separate rows."""
    return (typed.where(F.col(LABEL) == F.lit(CREATE_LABEL))
            .select(*CASE_KEY, F.col("time").alias("createtime")))


def case_summary(typed: DataFrame) -> DataFrame:
    """One row per case: change counts, receipt count and first receipt time, in one aggregation.

    When the event-time text is at hand, only receipt rows are parsed: most
    events are changes, whose times this summary never reads.
    """
    is_receipt = F.col(LABEL) == F.lit(RECEIPT_LABEL)
    time = parse_event_time("EVENTTIME") if "EVENTTIME" in typed.columns else F.col("time")
    return typed.groupBy(*CASE_KEY).agg(
        F.min(F.when(is_receipt, time)).alias("firstreceivetime"),
        *[_count_label(lab).alias(name) for name, lab in zip(CHANGE_COLUMNS, CHANGE_LABELS)],
        F.count_if(is_receipt).alias("numdelivery"))


LEAD_TIME_COLUMNS = [*CASE_KEY, "createtime", "firstreceivetime", *CHANGE_COLUMNS, "numdelivery", "GDdays"]


def case_lead_time(typed: DataFrame) -> DataFrame:
    """Days from each create event to its case's first goods receipt, with change and receipt counts.

    Cases without a create or without any receipt vanish; two creates give
    two rows. GDdays is rounded to hundredths, half to even, and may be
    negative when the receipt is recorded before the creation.
    """
    return join_milestones(case_create_events(typed), case_summary(typed))


def join_milestones(creates: DataFrame, summary: DataFrame) -> DataFrame:
    """Pair create events with the summary of their case, keeping cases with at least one receipt."""
    joined = creates.join(summary.where(F.col("numdelivery") > 0), on=CASE_KEY, how="inner")
    return joined.select(
        *CASE_KEY, "createtime", "firstreceivetime", *CHANGE_COLUMNS, "numdelivery",
        round_hundredths(elapsed_days("createtime", "firstreceivetime")).alias("GDdays"))


def case_states(typed: DataFrame, *keys: str) -> DataFrame:
    """One row per case (and further key) that holds all its milestones and can be merged with later ones.

    ``creates`` lists the times of the case's few create events, repeats and null
    times included; the other columns are those of :func:`case_summary`. Gathering
    a list sorts the rows it is given. Events are therefore first counted per case
    and create time, which needs no sort, and only these few rows are gathered.
    """
    is_create, is_receipt = F.col(LABEL) == F.lit(CREATE_LABEL), F.col(LABEL) == F.lit(RECEIPT_LABEL)
    if "EVENTTIME" in typed.columns:   # the times of changes are never read, so they need not be parsed
        typed = typed.withColumn("time", parse_event_time(F.when(is_create | is_receipt, F.col("EVENTTIME"))))
    create = F.when(is_create, F.struct(F.col("time").alias("createtime")))
    counted = typed.groupBy(*keys, *CASE_KEY, create.alias("create")).agg(
        F.count(F.lit(1)).cast("int").alias("events"), F.min(F.when(is_receipt, F.col("time"))).alias("firstreceivetime"),
        *[_count_label(lab).alias(name) for name, lab in zip(CHANGE_COLUMNS, CHANGE_LABELS)],
        F.count_if(is_receipt).alias("numdelivery"))
    creates = F.when(F.col("create").isNotNull(), F.array_repeat("create", F.col("events")))
    return counted.groupBy(*keys, *CASE_KEY).agg(
        F.flatten(F.collect_list(creates)).alias("creates"), F.min("firstreceivetime").alias("firstreceivetime"),
        *[F.sum(c).alias(c) for c in [*CHANGE_COLUMNS, "numdelivery"]])


def merge_states(states: DataFrame) -> DataFrame:
    """States of the same case put together, as if all their events had come at once."""
    return states.groupBy(*CASE_KEY).agg(
        F.flatten(F.collect_list("creates")).alias("creates"), F.min("firstreceivetime").alias("firstreceivetime"),
        *[F.sum(c).alias(c) for c in [*CHANGE_COLUMNS, "numdelivery"]])


def state_lead_times(states: DataFrame) -> DataFrame:
    """The rows of :func:`case_lead_time` from the states of the cases."""
    rows = states.where("numdelivery > 0").select(*CASE_KEY, F.inline("creates"), "firstreceivetime", *CHANGE_COLUMNS, "numdelivery")
    return rows.withColumn("GDdays", round_hundredths(elapsed_days("createtime", "firstreceivetime")))


def receipt_ordinals(typed: DataFrame) -> DataFrame:
    """Number each case's goods receipts 1, 2, 3 by time (null times last); other events get 0.

    A hot case would put all its receipts in one window partition, so the
    receipts are numbered in two levels: per (case, hour of time) bucket, a
    small per-case running count of bucket sizes gives each bucket's offset,
    and a row number inside the bucket adds the rest. Equal times get
    distinct consecutive numbers.
    """
    is_receipt = F.coalesce(F.col(LABEL) == F.lit(RECEIPT_LABEL), F.lit(False))
    cols = [*CASE_KEY, "ACTIVITY_EN", "time"]
    tiebreak = [c for c in typed.columns if c not in cols]
    receipts = typed.where(is_receipt).withColumn(
        "_bucket", F.coalesce(F.floor(F.unix_seconds("time") / 3600), F.lit(2 ** 62)))
    sizes = receipts.groupBy(*CASE_KEY, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*CASE_KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*CASE_KEY, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*CASE_KEY, "_bucket").orderBy(F.col("time").asc_nulls_last(), *tiebreak)
    numbered = (receipts.join(offsets, on=[*CASE_KEY, "_bucket"])
                .select(*cols, (F.col("_off") + F.row_number().over(inside)).alias("receive")))
    others = typed.where(~is_receipt).select(*cols, F.lit(0).cast("bigint").alias("receive"))
    return numbered.unionByName(others)


def cases_without_milestones(typed: DataFrame) -> DataFrame:
    """Cases the lead-time job drops: no create event, no goods receipt, or neither."""
    counts = typed.groupBy(*CASE_KEY).agg(_count_label(CREATE_LABEL).alias("creates"),
                                         _count_label(RECEIPT_LABEL).alias("receipts"))
    reason = (F.when((F.col("creates") == 0) & (F.col("receipts") == 0), F.lit("neither"))
              .when(F.col("creates") == 0, F.lit("no_create"))
              .when(F.col("receipts") == 0, F.lit("no_receipt")))
    return counts.withColumn("reason", reason).where(F.col("reason").isNotNull())


def label_frequency(activity: DataFrame) -> DataFrame:
    """Rows and cases per distinct activity label, and whether it is one of the twelve used labels."""
    case_col = "X_CASE_KEY" if "X_CASE_KEY" in activity.columns else "_CASE_KEY"
    return (activity.where(F.col(LABEL).isNotNull())
            .groupBy(F.col("ACTIVITY_EN").alias("label"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(case_col).alias("cases"))
            .withColumn("canonical", F.col("label").isin(list(FLAG_LABELS.values()))))


def event_time_parse_failures(activity: DataFrame) -> DataFrame:
    """Distinct non-blank event-time texts that the time rule cannot read, with their row counts."""
    text = F.col("EVENTTIME")
    bad = text.isNotNull() & (F.trim(text) != F.lit("")) & parse_event_time(text).isNull()
    return activity.where(bad).groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("rows"))


def heavy_hitter_cases(activity: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Cases holding at least ``min_share`` of all event rows, with exact counts and share.

    The per-case counts are one partially aggregated shuffle; the row total
    is a single number read from the file metadata.
    """
    case_col = "X_CASE_KEY" if "X_CASE_KEY" in activity.columns else "_CASE_KEY"
    total = activity.count()
    counts = activity.groupBy(F.col(case_col).alias("X_CASE_KEY")).agg(F.count(F.lit(1)).alias("events"))
    return (counts.where(F.col("events") >= F.lit(min_share * total))
            .select("X_CASE_KEY", "events", (F.col("events") / F.lit(float(max(total, 1)))).alias("share")))


def negative_lead_time_cases(lead_times: DataFrame) -> DataFrame:
    """Create events whose first receipt is recorded before the creation."""
    return (lead_times.where(F.col("GDdays") < 0)
            .select(*CASE_KEY, "createtime", "firstreceivetime", "GDdays").distinct())


# SQL statements of the same results, for checking them with DuckDB over the
# extracts registered as views under their names. They use the window form
# of receipt numbering, independent of the aggregation form above.

def _typed_sql() -> str:
    from purchaselens.functions.timeparse import duckdb_time_rule
    return (f"SELECT _CASE_KEY AS X_CASE_KEY, EBELN, EBELP, ACTIVITY_EN, EVENTTIME, "
            f"{duckdb_time_rule('EVENTTIME')} AS time FROM activity")


_R = RECEIPT_LABEL.replace("'", "''")
_C = CREATE_LABEL.replace("'", "''")
_CHANGE_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE ACTIVITY_EN = '{lab}') AS {name}" for name, lab in zip(CHANGE_COLUMNS, CHANGE_LABELS))
_CASE = "X_CASE_KEY, EBELN, EBELP"

ACTIVITY_FLAGS_SQL = (
    f"WITH typed AS ({_typed_sql()}) SELECT {_CASE}, ACTIVITY_EN, time, "
    + ", ".join(f"CAST(coalesce(ACTIVITY_EN = '{lab}', false) AS INT) AS {name}" for name, lab in FLAG_LABELS.items())
    + " FROM typed")

RECEIPT_ORDINALS_SQL = f"""
WITH typed AS ({_typed_sql()})
SELECT {_CASE}, ACTIVITY_EN, time,
       CAST(CASE WHEN ACTIVITY_EN = '{_R}' THEN row_number() OVER (
           PARTITION BY {_CASE}, coalesce(ACTIVITY_EN = '{_R}', false) ORDER BY time NULLS LAST) ELSE 0 END AS BIGINT)
       AS receive
FROM typed"""

FIRST_RECEIPTS_SQL = f"""
WITH typed AS ({_typed_sql()}),
ordinals AS (SELECT *, row_number() OVER (PARTITION BY {_CASE} ORDER BY time NULLS LAST) AS receive
             FROM typed WHERE ACTIVITY_EN = '{_R}')
SELECT {_CASE}, time AS firstreceivetime FROM ordinals WHERE receive = 1"""

CASE_CREATE_EVENTS_SQL = f"""
WITH typed AS ({_typed_sql()})
SELECT {_CASE}, time AS createtime FROM typed WHERE ACTIVITY_EN = '{_C}'"""

CASE_CHANGE_COUNTS_SQL = f"""
WITH typed AS ({_typed_sql()})
SELECT {_CASE}, {_CHANGE_COUNTS}, count(*) FILTER (WHERE ACTIVITY_EN = '{_R}') AS numdelivery
FROM typed GROUP BY {_CASE}"""

CASE_LEAD_TIME_SQL = f"""
WITH typed AS ({_typed_sql()}),
summary AS ({CASE_CHANGE_COUNTS_SQL.replace(f"WITH typed AS ({_typed_sql()})", "")}),
ordinals AS (SELECT *, row_number() OVER (PARTITION BY {_CASE} ORDER BY time NULLS LAST) AS receive
             FROM typed WHERE ACTIVITY_EN = '{_R}'),
firsts AS (SELECT {_CASE}, time AS firstreceivetime FROM ordinals WHERE receive = 1),
creates AS (SELECT {_CASE}, time AS createtime FROM typed WHERE ACTIVITY_EN = '{_C}')
SELECT c.X_CASE_KEY, c.EBELN, c.EBELP, c.createtime, f.firstreceivetime,
       {", ".join("s." + c for c in CHANGE_COLUMNS)}, s.numdelivery,
       round_even(date_diff('second', c.createtime, f.firstreceivetime) / 86400.0 * 100.0, 0) / 100.0 + 0.0
       AS GDdays
FROM creates c
JOIN firsts f ON c.X_CASE_KEY = f.X_CASE_KEY AND c.EBELN = f.EBELN AND c.EBELP = f.EBELP
JOIN summary s ON c.X_CASE_KEY = s.X_CASE_KEY AND c.EBELN = s.EBELN AND c.EBELP = s.EBELP"""

CASES_WITHOUT_MILESTONES_SQL = f"""
WITH counts AS (
  SELECT _CASE_KEY AS X_CASE_KEY, EBELN, EBELP,
         count(*) FILTER (WHERE ACTIVITY_EN = '{_C}') AS creates,
         count(*) FILTER (WHERE ACTIVITY_EN = '{_R}') AS receipts
  FROM activity GROUP BY ALL)
SELECT *, CASE WHEN creates = 0 AND receipts = 0 THEN 'neither' WHEN creates = 0 THEN 'no_create'
               ELSE 'no_receipt' END AS reason
FROM counts WHERE creates = 0 OR receipts = 0"""

LABEL_FREQUENCY_SQL = (
    "SELECT ACTIVITY_EN AS label, count(*) AS rows, count(DISTINCT _CASE_KEY) AS cases, "
    "ACTIVITY_EN IN (" + ", ".join("'" + lab.replace("'", "''") + "'" for lab in FLAG_LABELS.values())
    + ") AS canonical FROM activity WHERE ACTIVITY_EN IS NOT NULL GROUP BY ACTIVITY_EN")


def _failures_sql() -> str:
    from purchaselens.functions.timeparse import duckdb_time_rule
    return (f"SELECT EVENTTIME AS text, count(*) AS rows FROM activity WHERE EVENTTIME IS NOT NULL "
            f"AND trim(EVENTTIME) <> '' AND ({duckdb_time_rule('EVENTTIME')}) IS NULL GROUP BY EVENTTIME")


EVENT_TIME_PARSE_FAILURES_SQL = _failures_sql()

NEGATIVE_LEAD_TIME_CASES_SQL = f"""
WITH lt AS ({CASE_LEAD_TIME_SQL})
SELECT DISTINCT {_CASE}, createtime, firstreceivetime, GDdays FROM lt WHERE GDdays < 0"""
