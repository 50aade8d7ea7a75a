"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 samples comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(scale: str = "sf0.001") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    work = tempfile.mkdtemp(prefix="purchaselens-tests-")
    session = (SparkSession.builder.master("local[4]").appName("purchaselens-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


def duckdb_rows(sql: str, source_dir: str, tables) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _plain(value):
    """A value comparable across engines: NaN as text, time-zone info dropped, decimals as floats."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return float(value)
    return value


def _order_key(row):
    return tuple((0, 0.0, "") if v is None else (1, float(v), "") if isinstance(v, (int, float))
                 else (2, 0.0, str(v)) for v in row)


def same_rows(got, want, tol: float = 1e-9) -> bool:
    """Equal as multisets of rows; floats may differ by summation order (relative or absolute 1e-9)."""
    a = sorted((tuple(_plain(v) for v in r) for r in got), key=_order_key)
    b = sorted((tuple(_plain(v) for v in r) for r in want), key=_order_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (int, float)) and not isinstance(v, bool):
                if not math.isclose(u, v, rel_tol=tol, abs_tol=tol):
                    return False
            elif u != v:
                return False
    return True
