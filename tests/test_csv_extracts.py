"""Comma-separated extracts: three kinds of nothing, columns bound by name, and marts equal to those from Parquet."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from purchaselens import jobs
from purchaselens.constants import EXTRACTS
from purchaselens.session import new_run_dir
from purchaselens.sources.extracts import read_extract

# Made-up file: awkward texts in quotes, nothing for null, and columns in an order of its own.
ACTIVITY_CSV = '''EBELP,"CHANGED_TO",X_CASE_KEY,_LOADED,EBELN
00010,"a, ""b""
c\r\nd",1000010,2022-01-03 09:00:01.5,0001
"","NA",,,NA
'''


def test_texts_and_names(spark, tmp_path):
    (tmp_path / "activity.csv").write_text(ACTIVITY_CSV, newline="")
    rows = [r.asDict() for r in read_extract(spark, str(tmp_path), "activity", "csv").collect()]
    assert rows == [
        {"EBELP": "00010", "CHANGED_TO": 'a, "b"\nc\r\nd', "_CASE_KEY": "1000010", "EBELN": "0001",
         "_LOADED": dt.datetime(2022, 1, 3, 9, 0, 1, 500000)},
        {"EBELP": "", "CHANGED_TO": "NA", "_CASE_KEY": None, "EBELN": "NA", "_LOADED": None}]


def test_readers_get_the_newest_mart(spark, small_dir):
    whole = jobs.payment_mart_build(spark, small_dir)
    assert jobs.current_payment_mart(spark).count() == whole.count()
    folder = new_run_dir(spark, "sample-empty")
    for name in EXTRACTS:
        read_extract(spark, small_dir, name).where("false").write.parquet(f"{folder}/{name}.parquet")
    jobs.payment_mart_build(spark, folder)
    assert jobs.current_payment_mart(spark).count() == 0 < whole.count()
