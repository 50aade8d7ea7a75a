"""The time rule for every date-time text of the extracts.

A text such as ``Jan 03 2022 09:00 AM`` is read as month, day, year,
hour:minute and AM/PM. After leading blanks the month is an English month
name or its first three letters (any case); the day has one or two digits,
the year four; the hour is 1 to 12 and the minute 0 to 59; blanks between
parts may be missing or repeated; AM/PM may be in any case, and anything
after it is ignored. The wall-clock time is read as UTC. Null, blank,
impossible dates and any other text give null.

The rule is one regular expression and ``try_make_timestamp``, both
evaluated in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names; each may also be written as its first three letters.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]

_MONTH = "|".join(f"{m[:3]}(?:{m[3:]})?" if m[3:] else m for m in MONTH_NAMES)
TIME_PATTERN = (r"(?is)^\s*(" + _MONTH + r")\s*(\d{1,2})\s*(\d{4})\s*(\d{1,2}):(\d{1,2})\s*([ap]m)")
# Matches every text: a readable one through the first branch, whose groups
# carry the parts; anything else through the second, leaving every group empty.
_NORMALISE = r"(?is)^(?:" + TIME_PATTERN[len("(?is)^"):] + r".*|.*)$"



def _month_number(abbreviation: Column) -> Column:
    """Month 1-12 of a three-letter lower-case abbreviation."""
    pairs = [x for i, m in enumerate(MONTH_NAMES, start=1) for x in (F.lit(m[:3]), F.lit(i))]
    return F.element_at(F.create_map(*pairs), abbreviation)


def parse_event_time(text: Column | str) -> Column:
    """Timestamp of a date-time text under the time rule, null when it cannot be read.

    One regular-expression pass turns the text into its six parts (all empty
    when the text does not match); ``try_make_timestamp`` rejects impossible
    dates and minutes. An hour outside 1..12 is pushed out of range rather
    than tested in a CASE branch: with no conditional branch, Spark computes
    the shared regular-expression pass once per row, not once per part.
    """
    s = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.regexp_replace(s, _NORMALISE, "$1 $2 $3 $4 $5 $6"), " ")
    month = _month_number(F.lower(F.substring(F.get(parts, 0), 1, 3)))
    day = F.get(parts, 1).try_cast("int")
    year = F.get(parts, 2).try_cast("int")
    hour12 = F.get(parts, 3).try_cast("int")
    minute = F.get(parts, 4).try_cast("int")
    pm = (F.lower(F.get(parts, 5)) == F.lit("pm")).cast("int")
    out_of_range = (~hour12.between(1, 12)).cast("int") * F.lit(100)
    hour = F.pmod(hour12, F.lit(12)) + pm * F.lit(12) + out_of_range
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))


def duckdb_time_rule(column: str) -> str:
    """The time rule as a DuckDB SQL expression over a text column, for checking results in SQL."""
    pattern = TIME_PATTERN.replace("'", "''")

    def group(i: int) -> str:
        return f"regexp_extract({column}, '{pattern}', {i})"

    abbreviations = ", ".join(f"'{m[:3]}'" for m in MONTH_NAMES)
    month = f"list_position([{abbreviations}], lower(left({group(1)}, 3)))"
    hour = f"TRY_CAST({group(4)} AS BIGINT)"
    minute = f"TRY_CAST({group(5)} AS BIGINT)"
    return (f"CASE WHEN regexp_matches({column}, '{pattern}') AND {hour} BETWEEN 1 AND 12 "
            f"AND {minute} BETWEEN 0 AND 59 THEN try(make_timestamp("
            f"CAST({group(3)} AS BIGINT), {month}, CAST({group(2)} AS BIGINT), "
            f"{hour} % 12 + CASE WHEN lower({group(6)}) = 'pm' THEN 12 ELSE 0 END, {minute}, 0)) END")
