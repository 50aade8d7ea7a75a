"""Incremental upkeep of the delivery and payment marts.

The delivery mart keeps a small state per order item, into which the events of
a new load are merged, so no earlier event is read again. States and mart rows
lie in buckets, and a run rewrites only the buckets it touches. The payment mart
recomputes the invoices that changed. Every run writes its outputs to new folders and then
publishes a commit record naming them; a run that stops before its commit
leaves the previous commit in force, so a rerun neither loses nor doubles
rows, and nothing is overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.operators import eventlog as ev
from purchaselens.plans import delivery as dl
from purchaselens.plans import payment as pm
from purchaselens.session import list_dirs, read_text, write_text


class CommitLog:
    """Numbered commit records below ``root/_commits``; the highest number is in force."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _names(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path)
                      if s.getPath().getName().isdigit())

    def last(self) -> dict | None:
        names = self._names()
        if not names:
            return None
        return json.loads(read_text(self.spark, f"{self.root}/_commits/{names[-1]}"))

    def commit(self, record: dict) -> dict:
        seq = record["seq"]
        write_text(self.spark, f"{self.root}/_commits/{seq:012d}", json.dumps(record))
        return record

    def new_folder(self, kind: str, seq: int) -> str:
        return f"{self.root}/{kind}/seq={seq:012d}-{uuid.uuid4().hex[:8]}"


def _marker(newest: Column, kind: str) -> Column:
    """A load time as text that means the same instant in every time zone: UTC microseconds, or plain wall-clock time."""
    return (F.unix_micros(newest) if kind == "timestamp" else newest).cast("string")


def _from_marker(text: str, kind: str) -> Column:
    return F.timestamp_micros(F.lit(int(text))) if kind == "timestamp" else F.lit(text).cast(kind)


class IncrementalDeliveryMart:
    """The delivery mart kept current as activity rows arrive in loads.

    A run merges the milestones of new events into the stored state of their
    order items, and rebuilds the mart rows of the buckets these lie in, with the
    current item and requisition extracts. Neighbouring order numbers share a
    bucket, since the events of one load mostly concern orders of about the same
    age. ``buckets`` is fixed when a store is begun; one task rewrites one bucket.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.log = CommitLog(spark, root)

    def _stored(self, kind: str, buckets: Sequence[str] | None = None) -> DataFrame | None:
        """What the last commit holds of one kind, in all buckets or the given ones."""
        last = self.log.last()
        paths = [path for bucket, path in sorted((last or {}).get(kind, {}).items()) if buckets is None or bucket in buckets]
        return self.spark.read.schema(last["schemas"][kind]).parquet(*paths) if paths else None

    def mart(self) -> DataFrame | None:
        return self._stored("mart")

    def states(self) -> DataFrame | None:
        """The milestones of every order item seen so far (see :func:`purchaselens.operators.eventlog.case_states`)."""
        return self._stored("state")

    def _write(self, df: DataFrame, kind: str, seq: int) -> tuple[dict[str, str], str]:
        """Write rows to their buckets in a new folder; return the folder of each bucket and the rows' schema."""
        path = self.log.new_folder(kind, seq)
        order = F.substring("EBELN", F.lit(1), F.greatest(F.length("EBELN") - 3, F.lit(0)))
        bucket = F.pmod(F.xxhash64(order), F.lit(self.log.last()["buckets"] if self.log.last() else self.buckets)).cast("int")
        df.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(path)
        found = [name for name in list_dirs(self.spark, path) if name.startswith("bucket=")]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        return {name.removeprefix("bucket="): f"{path}/{name}" for name in found}, schema

    def merge(self, events: DataFrame, ekpo: DataFrame, eban: DataFrame, **marks) -> dict:
        """Merge new events and commit, with ``marks`` that say how far the store has come."""
        last = self.log.last() or {"seq": 0, "buckets": self.buckets, "state": {}, "mart": {}}
        seq = last["seq"] + 1
        news, schema = self._write(ev.case_states(ev.activity_typed(events)), "news", seq)
        before = self._stored("state", set(news))
        states, state_schema = news, schema
        if before is not None:
            fresh = self.spark.read.schema(schema).parquet(*news.values())
            states, state_schema = self._write(ev.merge_states(fresh.unionByName(before)), "state", seq)
        merged = self.spark.read.schema(state_schema).parquet(*states.values()) if states else self.spark.createDataFrame([], state_schema)
        rows = dl.delivery_mart(ev.state_lead_times(merged), ekpo, dl.requisition_requesters(eban))
        mart, mart_schema = self._write(rows, "mart", seq)
        return self.log.commit({**last, **marks, "seq": seq, "state": last["state"] | states, "mart": last["mart"] | mart,
                                "schemas": {"state": state_schema, "mart": mart_schema}})

    def run(self, activity: DataFrame, ekpo: DataFrame, eban: DataFrame, upto: datetime | None = None) -> dict | None:
        """Merge the activity rows loaded after the last run (by ``_LOADED``), up to ``upto``."""
        last = self.log.last()
        new, kind = activity, dict(activity.dtypes)["_LOADED"]
        if last and last.get("loaded_upto"):
            new = new.where(F.col("_LOADED") > _from_marker(last["loaded_upto"], kind))
        if upto is not None:
            new = new.where(F.col("_LOADED") <= F.lit(upto))
        newest = new.agg(_marker(F.max("_LOADED"), kind)).first()[0]
        return last if newest is None else self.merge(new, ekpo, eban, loaded_upto=newest)

    def run_load(self, number: int, events: DataFrame, ekpo: DataFrame, eban: DataFrame) -> dict:
        """Merge the new events of a numbered load; a load that was committed before changes nothing."""
        last = self.log.last()
        return last if last and last.get("load", 0) >= number else self.merge(events, ekpo, eban, load=number)


def new_load_rows(reload: DataFrame, number: int) -> DataFrame:
    """The rows of a later load that no earlier load had delivered, in the columns of the event log."""
    return reload.where((F.col("_LOAD") == number) & (F.col("_FIRST_LOAD") == number)).drop("_LOAD", "_FIRST_LOAD")


def _row_hash(df: DataFrame) -> Column:
    # The hash skips nulls, so each column's null flag is hashed too: a value that changes columns must show.
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")


def _fingerprint(df: DataFrame, *keys: str) -> DataFrame:
    """Per key: row count and an order-independent sum of row hashes (a multiset fingerprint)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(_row_hash(df)).alias("_h"))


PRINTS = ["n1", "h1", "n2", "h2", "n3", "h3"]
DOCUMENT = ["RSEG_GJAHR", "RSEG_BELNR"]


def _invoice_prints(links: DataFrame, lines: DataFrame, delivery_mart: DataFrame) -> DataFrame:
    """Per invoice key, the fingerprints of its payment links, of its invoice lines and of their items' mart rows.

    Mart rows are reduced to one fingerprint per item, and lines to one per
    document, before they are joined, so only hashes travel.
    """
    items = _fingerprint(delivery_mart, "EBELN", "EBELP").withColumnsRenamed({"_n": "n3", "_h": "h3"})
    documents = lines.join(items, ["EBELN", "EBELP"], "left").groupBy(*DOCUMENT).agg(
        F.count(F.lit(1)).alias("n2"), F.sum("line_hash").alias("h2"), F.sum("n3").alias("n3"), F.sum("h3").alias("h3"))
    paid = _fingerprint(links, "RBKPKEY", *DOCUMENT).withColumnsRenamed({"_n": "n1", "_h": "h1"})
    return paid.join(documents, DOCUMENT, "left").groupBy("RBKPKEY").agg(*[F.sum(c).alias(c) for c in PRINTS])


class IncrementalPaymentMart:
    """The payment mart kept current as payment lines and invoice links are re-extracted.

    A run fingerprints, per invoice key, the payment links, the invoice lines
    and the delivery-mart rows of the invoice's items, compares them with the
    fingerprints of the last committed run, and rebuilds the mart rows of
    every invoice whose fingerprint changed, appeared or vanished.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def mart(self) -> DataFrame | None:
        last = self.log.last()
        return self.spark.read.parquet(last["mart"]) if last else None

    def _stage(self, df: DataFrame, kind: str, seq: int) -> tuple[DataFrame, str]:
        """Write rows that several steps read, so that they are computed once."""
        path = self.log.new_folder(kind, seq)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def run(self, bseg: DataFrame, bkpf: DataFrame, rseg: DataFrame, delivery_mart: DataFrame) -> dict:
        last = self.log.last()
        seq = (last["seq"] + 1) if last else 1
        links = pm.payment_document_links(pm.payment_timeliness(bseg), bkpf).where(F.col("RBKPKEY").isNotNull())
        links, _ = self._stage(links, "links", seq)
        lines = pm.invoice_line_dedup(rseg)
        lines, _ = self._stage(lines.select(*DOCUMENT, "EBELN", "EBELP", _row_hash(lines).alias("line_hash")), "lines", seq)
        prints, print_dir = self._stage(_invoice_prints(links, lines, delivery_mart), "fingerprints", seq)
        scoped_links = links
        if last:
            old = self.spark.read.parquet(last["fingerprints"])
            same = F.lit(True)
            for c in PRINTS:
                same = same & F.col("a." + c).eqNullSafe(F.col("b." + c))
            touched = (prints.alias("a").join(old.alias("b"), "RBKPKEY", "full")
                       .where(~same).select("RBKPKEY"))
            touched, _ = self._stage(touched, "touched", seq)
            scoped_links = links.join(touched, "RBKPKEY", "left_semi")
        bridge = pm.invoice_item_bridge(scoped_links, lines)
        mart = pm.payment_mart(scoped_links, pm.invoice_rollup(bridge, delivery_mart))
        if last:
            mart = self.spark.read.parquet(last["mart"]).join(touched, "RBKPKEY", "left_anti").unionByName(mart)
        _, out = self._stage(mart, "mart", seq)
        return self.log.commit({"seq": seq, "mart": out, "fingerprints": print_dir})
