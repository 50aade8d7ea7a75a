"""The nine purchase-to-pay extracts: reading, typing, checking and profiling.

Columns bind by name, never by position. Keys stay text so leading zeros
survive; the declared numeric columns are cast by name; unknown columns pass
through untouched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.constants import (
    DOUBLE_COLUMNS, EXTRACTS, INT_COLUMNS, REQUIRED_COLUMNS, TIME_TEXT_COLUMNS, TIMESTAMP_COLUMNS,
)
from purchaselens.functions.timeparse import parse_event_time
from purchaselens.session import new_run_dir


#: Stands for a quoted empty text while a file is read, since Spark reads an empty field as null.
_BLANK = "\ue000blank\ue000"


def read_extract(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One extract from ``source_dir``: ``<name>.parquet`` or, for ``fmt='csv'``, ``<name>.csv``.

    A CSV extract is a file, or a folder of part files with the same header. Its
    columns bind by the names in the header. Nothing between two commas is null, a
    pair of quotes an empty text, and NA a text like any other. Quoted texts may
    hold commas, doubled quotes and line breaks; a file with line breaks cannot be
    split, so a large extract should come in several files. Columns are then typed
    by name with :func:`apply_declared_types`.
    """
    base = source_dir.rstrip("/")
    if fmt == "parquet":
        return spark.read.parquet(f"{base}/{name}.parquet")
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
               .option("quote", '"').option("escape", '"').option("emptyValue", _BLANK).csv(f"{base}/{name}.csv"))
        return apply_declared_types(raw.select(*[
            F.when(F.col(f"`{c}`") == _BLANK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]))
    raise ValueError(f"unknown extract format {fmt!r}")


def apply_declared_types(df: DataFrame) -> DataFrame:
    """Cast the declared columns by name; text that is not a number or a UTC time becomes null."""
    casts: dict = {}
    for c, kind in df.dtypes:
        if c in DOUBLE_COLUMNS:
            casts[c] = F.col(c).try_cast("double")
        elif c in INT_COLUMNS:
            casts[c] = F.col(c).try_cast("int")
        elif c in TIMESTAMP_COLUMNS and kind == "string":
            casts[c] = F.concat(F.col(c), F.lit("Z")).try_cast("timestamp")
    if "X_CASE_KEY" in df.columns and "_CASE_KEY" not in df.columns:
        df = df.withColumnRenamed("X_CASE_KEY", "_CASE_KEY")
    return df.withColumns(casts) if casts else df


def check_required(name: str, df: DataFrame) -> None:
    """Fail when a column a downstream job uses is missing."""
    missing = [c for c in REQUIRED_COLUMNS.get(name, []) if c not in df.columns]
    if missing:
        raise ValueError(f"extract {name} lacks required columns {missing}")


def load_extracts(spark: SparkSession, source_dir: str, names=EXTRACTS, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All extracts by lower-case name, checked for their required columns.

    The columns of CSV files come in one order, whatever that of the files: the
    required ones as listed, then the others by name.
    """
    out = {}
    for name in names:
        df = apply_declared_types(read_extract(spark, source_dir, name, fmt))
        check_required(name, df)
        if fmt == "csv":
            needed = REQUIRED_COLUMNS.get(name, [])
            df = df.select(*needed, *sorted(c for c in df.columns if c not in needed))
        out[name] = df
    return out


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Add ``<column>_ts`` holding the parsed time of every date-time text column."""
    cols = [c for c in df.columns if c in TIME_TEXT_COLUMNS]
    return df.withColumns({c + "_ts": parse_event_time(c) for c in cols}) if cols else df


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == F.lit(""))


def extract_load(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 extracts: Mapping[str, DataFrame] | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Type, check and write every extract; report rows and time-parse failures per table.

    Returns the report and the folder of each written typed table. Nothing
    is dropped or deduplicated, so rows_written equals rows_read.
    """
    frames = dict(extracts) if extracts is not None else load_extracts(spark, source_dir, fmt=fmt)
    run = new_run_dir(spark, "extract_load")
    paths, reports = {}, []
    for name, df in frames.items():
        path = f"{run}/{name}"
        with_parsed_times(df).write.parquet(path)
        paths[name] = path
        written = spark.read.parquet(path)
        times = [c for c in df.columns if c in TIME_TEXT_COLUMNS]
        texts = [F.count_if(~_blank(c)) for c in times] or [F.lit(0)]
        fails = [F.count_if(~_blank(c) & F.col(c + "_ts").isNull()) for c in times] or [F.lit(0)]
        reports.append(written.agg(
            F.lit(name).alias("table"),
            F.count(F.lit(1)).alias("rows_written"),
            sum(texts[1:], texts[0]).cast("bigint").alias("time_texts"),
            sum(fails[1:], fails[0]).cast("bigint").alias("time_failures"),
        ).withColumns({"rows_read": F.lit(df.count()).cast("bigint"),
                       "columns_read": F.lit(len(df.columns))}))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report.select("table", "rows_read", "columns_read", "time_texts", "time_failures",
                         "rows_written"), paths


def table_profile(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): position, Spark SQL type, row count and null count; one scan per table."""
    parts = []
    for name, df in extracts.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        entries = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                            F.lit(t).alias("type"), F.col(f"_n{i}").alias("nulls"))
                   for i, (c, t) in enumerate(df.dtypes)]
        parts.append(agg.select(F.lit(name).alias("table"), F.col("_rows").alias("rows"),
                                F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "column", "position", "type", "rows", "nulls")


def duplicate_row_report(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal), repeats and the most copies of one row."""
    parts = []
    for name, df in extracts.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(copies.agg(
            F.lit(name).alias("table"), F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.max("_c"), F.lit(0)).cast("bigint").alias("max_copies")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "max_copies")


# SQL statement of the duplicate-row report over the extracts as tables (DuckDB dialect), used to
# check the DataFrame plan above.

def _duplicate_rows_sql(table: str) -> str:
    return (f"SELECT '{table}' AS \"table\", coalesce(sum(c), 0) AS rows, count(*) AS distinct_rows, "
            f"coalesce(sum(c), 0) - count(*) AS repeated, coalesce(max(c), 0) AS max_copies "
            f"FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL)")


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(_duplicate_rows_sql(t) for t in EXTRACTS)
