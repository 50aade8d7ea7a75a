"""Exported numbers, load-time markers, change fingerprints and required columns."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from purchaselens import jobs
from purchaselens.plans import payment
from purchaselens.session import new_run_dir
from purchaselens.sources.extracts import check_required
from purchaselens.streaming.incremental import IncrementalDeliveryMart, IncrementalPaymentMart, _fingerprint
from tests.conftest import same_rows


@pytest.mark.parametrize("second_zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_mart_resumes_in_another_time_zone(spark, small_dir, second_zone):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("activity", "ekpo", "eban")]
    middle = tables[0].agg(F.percentile_approx(F.unix_micros(F.col("_LOADED").cast("timestamp")), 0.5)).first()[0]
    early = tables[0].where(F.unix_micros(F.col("_LOADED").cast("timestamp")) <= middle)
    whole = IncrementalDeliveryMart(spark, new_run_dir(spark, "whole"))
    whole.run(*tables)
    mart = IncrementalDeliveryMart(spark, new_run_dir(spark, "resumed"))
    mart.run(early, *tables[1:])
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = second_zone
        time.tzset()
        mart.run(*tables)
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    got, want = mart.mart(), whole.mart()
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()


def test_value_that_changes_columns_changes_the_fingerprint(spark):
    frame = spark.createDataFrame([("k", "x", None)], "key string, a string, b string")
    moved = spark.createDataFrame([("k", None, "x")], "key string, a string, b string")
    assert _fingerprint(frame, "key").first()["_h"] != _fingerprint(moved, "key").first()["_h"]


@pytest.mark.parametrize(("table", "column"), [("bseg", "BUZEI"), ("bseg", "DMBTR"), ("activity", "_LOADED")])
def test_missing_column_fails_the_load(spark, small_dir, table, column):
    frame = spark.read.parquet(f"{small_dir}/{table}.parquet")
    check_required(table, frame)
    with pytest.raises(ValueError, match=column):
        check_required(table, frame.drop(column))


def test_payment_mart_follows_every_kind_of_change(spark, small_dir):
    bseg, bkpf, rseg = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("bseg", "bkpf", "rseg"))
    delivered = jobs.delivery_mart_build(spark, small_dir)
    some = F.pmod(F.hash("BELNR"), F.lit(5)) == 0
    repriced = delivered.withColumn("NETPR", F.when(F.pmod(F.hash("EBELN"), F.lit(7)) == 0, 1.0).otherwise(F.col("NETPR")))
    store = IncrementalPaymentMart(spark, new_run_dir(spark, "payments"))
    for lines, invoices, mart in [(bseg, rseg, delivered), (bseg.where(~some), rseg, delivered), (bseg, rseg.where(~some), delivered),
                                  (bseg, rseg, repriced), (bseg.unionByName(bseg.where(some)), rseg, delivered)]:
        store.run(lines, bkpf, invoices, mart)
        links = payment.payment_document_links(payment.payment_timeliness(lines), bkpf).where("RBKPKEY is not null")
        bridge = payment.invoice_item_bridge(links, payment.invoice_line_dedup(invoices))
        want = payment.payment_mart(links, payment.invoice_rollup(bridge, mart))
        assert not want.isEmpty() and same_rows(store.mart().select(want.columns).collect(), want.collect())


def test_payment_mart_reads_the_dates_of_payment_lines_once(spark, small_dir, monkeypatch):
    plans, bridge = [], payment.invoice_item_bridge

    def noted(links, lines):
        plans.append(links._jdf.queryExecution().optimizedPlan().toString())
        return bridge(links, lines)

    monkeypatch.setattr(payment, "invoice_item_bridge", noted)
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("bseg", "bkpf", "rseg")]
    IncrementalPaymentMart(spark, new_run_dir(spark, "payments")).run(*tables, jobs.delivery_mart_build(spark, small_dir))
    assert plans and not any("regexp_replace" in plan for plan in plans)
