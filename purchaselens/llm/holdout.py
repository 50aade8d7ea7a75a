"""Which documents a model may and does learn from, decided by their ids alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text falls in the fold that training leaves out (a null id does not)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_by_hash(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """At most so many rows, those with the smallest hashes of their ids.

    Of a large table only about twice as many rows as wanted are sorted at all.
    """
    order, total = F.xxhash64(id_column), rows.count()
    if total > 2 * most:
        rows = rows.where(order < F.lit(-(1 << 63) + (1 << 64) * 2 * most // total))
    return rows.orderBy(order, *[c for c in rows.columns if c != id_column]).limit(most)
