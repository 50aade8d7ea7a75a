"""Streaming jobs against their batch counterparts: after the whole table has streamed in, the rows must be equal."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from purchaselens import jobs
from purchaselens.constants import RECEIPT_LABEL
from purchaselens.session import new_run_dir
from tests.conftest import data_dir, same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_case_milestones_equals_batch_lead_times(spark, scale):
    folder = data_dir(scale)
    streamed = jobs.stream_case_milestones(spark, folder)
    batch = jobs.case_lead_time(spark, folder)
    assert streamed.columns == batch.columns
    assert same_rows(streamed.collect(), batch.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_payment_status_equals_batch_timeliness(spark, scale):
    folder = data_dir(scale)
    streamed = jobs.stream_payment_status(spark, folder)
    batch = jobs.payment_timeliness(spark, folder)
    assert streamed.columns == batch.columns
    assert same_rows(streamed.collect(), batch.collect())


@pytest.mark.parametrize("name", ["activity_stream_ingest", "stream_case_milestones", "stream_daily_receipts", "stream_payment_status",
                                  "late_arrival_report"])
def test_streams_go_on_from_their_state_folder(spark, small_dir, name):
    state = new_run_dir(spark, "state")
    first = getattr(jobs, name)(spark, small_dir, state).collect()
    assert first and same_rows(getattr(jobs, name)(spark, small_dir, state).collect(), first)


def test_stream_reports_equal_batch_counts(spark, small_dir):
    events = jobs.activity_typed(spark, small_dir)
    landed = jobs.activity_stream_ingest(spark, small_dir)
    assert same_rows(landed.select("X_CASE_KEY", "EVENTTIME", "time").collect(), events.select("X_CASE_KEY", "EVENTTIME", "time").collect())
    delay = (F.unix_seconds("_LOADED") - F.unix_seconds("time")) / 86400
    timed = events.withColumns({"late": F.coalesce((delay > 2).cast("int"), F.lit(0)), "delay": delay})
    receipts = timed.where((F.col("ACTIVITY_EN") == RECEIPT_LABEL) & F.col("time").isNotNull())
    want = receipts.groupBy(F.to_date("time")).agg(F.count("*"), F.count_distinct("X_CASE_KEY"), F.sum("late"))
    assert same_rows(jobs.stream_daily_receipts(spark, small_dir).select("day", "receipts", "cases", "late").collect(), want.collect())
    want = timed.groupBy(F.to_date("_LOADED")).agg(F.count("*"), F.count_if(F.col("time").isNull()), F.sum("late"), F.max("delay"))
    assert same_rows(jobs.late_arrival_report(spark, small_dir).collect(), want.collect())


@pytest.mark.parametrize("name, extract", [("activity_stream_ingest", "activity"), ("late_arrival_report", "activity"),
                                          ("stream_case_milestones", "activity"), ("stream_daily_receipts", "activity"),
                                          ("stream_payment_status", "bseg")])
def test_streams_read_an_extract_in_part_files(spark, small_dir, name, extract):
    parts = new_run_dir(spark, "part_files")
    spark.read.parquet(f"{small_dir}/{extract}.parquet").repartition(3).write.parquet(f"{parts}/{extract}.parquet")
    assert same_rows(getattr(jobs, name)(spark, parts).collect(), getattr(jobs, name)(spark, small_dir).collect())
