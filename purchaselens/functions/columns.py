"""Scalar column expressions used across the marts and model frames."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from purchaselens.constants import FLAG_LABELS

SECONDS_PER_DAY = 86400.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end``; null if either is null."""
    return (F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))) / F.lit(SECONDS_PER_DAY)


def round_hundredths(x: Column | str) -> Column:
    """Multiply by 100, round half to even, divide by 100 (2.125 gives 2.12).

    Adding 0.0 turns a negative zero into zero.
    """
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def flag_columns(label: Column | str, labels: Mapping[str, str] = FLAG_LABELS) -> list[Column]:
    """One int 0/1 flag per (name, label): 1 when the label matches exactly, 0 otherwise or when null."""
    lab = _col(label)
    return [F.coalesce((lab == F.lit(text)).cast("int"), F.lit(0)).alias(name)
            for name, text in labels.items()]


def recode_levels(c: Column | str, values: Iterable, merged) -> Column:
    """Replace the listed values by one merged value; other values and null stay."""
    col = _col(c)
    return F.when(col.isin(list(values)), F.lit(merged)).otherwise(col)


def row_total(cols: Iterable[Column | str]) -> Column:
    """Sum of several columns in one row; null if any is null."""
    return functools.reduce(operator.add, [_col(c) for c in cols])


def epoch_day(t: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar day."""
    return F.floor(F.unix_seconds(_col(t)) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(t: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(epoch_day(t))


def calendar_parts(t: Column | str) -> dict[str, Column]:
    """Year, month (1-12) and full English weekday name of a timestamp's UTC date."""
    d = utc_date(t)
    return {"year": F.year(d), "month": F.month(d), "dayofweek": F.date_format(d, "EEEE")}


def utc_text(t: Column | str) -> Column:
    """A timestamp written as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session time zone."""
    secs = F.unix_seconds(_col(t))
    of_day = F.pmod(secs, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(utc_date(t), "yyyy-MM-dd"), F.lit(" "),
                    two(F.floor(of_day / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)), F.lit(":"),
                    two(F.pmod(of_day, F.lit(60))))
