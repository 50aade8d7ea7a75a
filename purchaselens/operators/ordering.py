"""Global positions and running totals without a single-partition window.

A window ordered over the whole table puts every row on one task. Here the
rows are range-partitioned on the sort keys, the partitions are frozen with a
reliable checkpoint, and each partition's count and totals (one small row per
partition, so a proven size bound) give the offsets that turn a
within-partition row number or running sum into a global one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchaselens.session import shared_dir


def with_global_order(df: DataFrame, order: Sequence[Column], position: str = "position",
                      running: Mapping[str, str] | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` by ``order`` and inclusive running sums.

    ``running`` maps an output name to the column whose running sum it holds.
    Rows that tie on every sort key get consecutive positions in any order.
    """
    running = dict(running or {})
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = (df.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = parted.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias("_t_" + name) for name, src in running.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum("_t_" + name).over(before), F.lit(0)).alias("_off_" + name) for name in running])
    local = Window.partitionBy("_part").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    out = parted.join(F.broadcast(offsets), "_part")
    out = out.withColumns({
        position: F.col("_off_n") + F.row_number().over(local),
        **{name: F.col("_off_" + name) + F.sum(src).over(upto) for name, src in running.items()},
    })
    return out.drop("_part", "_off_n", *["_off_" + name for name in running])
