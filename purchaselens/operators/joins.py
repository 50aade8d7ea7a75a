"""Equi-joins that keep every match and resolve clashing column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_keep_all(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                  suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on equal key values, keeping every matching pair.

    Columns come in the left table's order, then the right table's non-key
    columns. Keys appear once, from the left side. Non-key columns present on both
    sides get the suffixes ``_x`` (left) and ``_y`` (right). Null keys match
    nothing, as in SQL.
    """
    clash = [c for c in left.columns if c in set(right.columns) and c not in keys]
    if clash:
        left = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
        right = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    order = [*left.columns, *[c for c in right.columns if c not in keys]]
    return left.join(right, on=list(keys), how=how).select(*order)


def drop_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with ``prefix``, ignoring case."""
    p = prefix.lower()
    return df.drop(*[c for c in df.columns if c.lower().startswith(p)])
