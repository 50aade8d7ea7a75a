"""What later loads of the event log changed in figures that had been reported already."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchaselens.constants import CASE_KEY, CHANGE_COLUMNS
from purchaselens.functions.columns import elapsed_days, round_hundredths, row_total
from purchaselens.operators import eventlog as ev


def lead_time_restatements(typed: DataFrame, load: str) -> DataFrame:
    """One row per load and order item whose lead-time rows differ from those one load before.

    Events are first reduced to one state per order item and load. The states of an
    item are then added up over its loads, of which there are few, and each sum is
    compared with the one before.
    """
    upto = Window.partitionBy(*CASE_KEY).orderBy(load)
    sums = {c: F.sum(c).over(upto).alias(c) for c in [*CHANGE_COLUMNS, "numdelivery"]}
    states = ev.case_states(typed, load).select(
        load, *CASE_KEY, F.array_sort(F.flatten(F.collect_list("creates").over(upto))).alias("creates"),
        F.min("firstreceivetime").over(upto).alias("firstreceivetime"), *sums.values())
    days = F.filter(F.transform("creates", lambda c: round_hundredths(elapsed_days(c["createtime"], F.col("firstreceivetime")))), lambda d: d.isNotNull())
    figures = F.struct(F.col("firstreceivetime"), F.try_divide(F.aggregate(days, F.lit(0.0), lambda a, d: a + d), F.size(days)).alias("gddays"),
                       F.col("numdelivery").alias("deliveries"), row_total(CHANGE_COLUMNS).alias("changes"))
    reported = (F.size("creates") > 0) & (F.col("numdelivery") > 0)
    states = states.select(load, *CASE_KEY, F.when(reported, F.struct("creates", "firstreceivetime", *sums)).alias("rows"),
                           F.when(reported, figures).alias("new"))
    compared = states.withColumns({"rows_before": F.lag("rows").over(upto), "old": F.lag("new").over(upto)})
    # An item's first state is compared with nothing; if it came with the first load of all, nothing was restated.
    start = typed.agg(F.min(load)).first()[0]
    changed = compared.where((F.col(load) > F.lit(start)) & ~F.col("rows").eqNullSafe(F.col("rows_before")))
    names = ["firstreceivetime", "gddays", "deliveries", "changes"]
    return changed.select(
        F.col(load).alias("load"), *CASE_KEY, F.when(F.col("old").isNull(), "added").otherwise("changed").alias("status"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in names for side in ("old", "new")])
