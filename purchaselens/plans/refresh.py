"""The batch entry point: every job from the raw extracts to both fitted models.

Steps run in order on one input snapshot: the extracts are typed and written
first, and every later step reads those typed copies. All outputs of a
refresh go to one new run folder, and the refresh publishes a manifest only
after its last step succeeds, so a stopped refresh never leaves a partial
or mixed output in force; a rerun writes every output whole again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.constants import EXTRACTS
from purchaselens.operators import eventlog as ev
from purchaselens.plans import delivery as dl
from purchaselens.plans import early_payment as ep
from purchaselens.plans import lead_time as lt
from purchaselens.plans import payment as pm
from purchaselens.session import new_run_dir, write_text
from purchaselens.sources import extracts as ex

STEPS = ["extract_load", "delivery_mart_build", "payment_mart_build", "join_cardinality_audit",
         "early_payment_model_run", "lead_time_model_run"]


def full_refresh(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> tuple[DataFrame, str]:
    """Run all steps; return (step, rows) per step and the run folder holding every output."""
    run = new_run_dir(spark, "full_refresh")
    results: list[tuple[str, int]] = []
    outputs: dict[str, str] = {}

    report, typed_paths = ex.extract_load(spark, source_dir, fmt=fmt)
    report.write.parquet(f"{run}/extract_load")
    outputs["extract_load"] = f"{run}/extract_load"
    results.append(("extract_load", int(report.agg(F.sum("rows_written")).first()[0] or 0)))

    def typed(name: str) -> DataFrame:
        df = spark.read.parquet(typed_paths[name])
        return df.drop(*[c for c in df.columns if c.endswith("_ts")])

    mart = dl.delivery_mart(ev.case_lead_time(ev.activity_typed(typed("activity"))), typed("ekpo"),
                            dl.requisition_requesters(typed("eban")))
    mart.write.parquet(f"{run}/delivery_mart")
    outputs["delivery_mart_build"] = f"{run}/delivery_mart"
    mart = spark.read.parquet(f"{run}/delivery_mart")
    results.append(("delivery_mart_build", mart.count()))

    links = pm.payment_document_links(pm.payment_timeliness(typed("bseg")), typed("bkpf"))
    bridge = pm.invoice_item_bridge(links, pm.invoice_line_dedup(typed("rseg")))
    pmart = pm.payment_mart(links, pm.invoice_rollup(bridge, mart))
    pmart.write.parquet(f"{run}/payment_mart")
    outputs["payment_mart_build"] = f"{run}/payment_mart"
    pmart = spark.read.parquet(f"{run}/payment_mart")
    results.append(("payment_mart_build", pmart.count()))

    audit = pm.join_cardinality_audit(bridge)
    audit.write.parquet(f"{run}/join_cardinality_audit")
    outputs["join_cardinality_audit"] = f"{run}/join_cardinality_audit"
    results.append(("join_cardinality_audit", 2))

    ep_row, ep_paths = ep.model_run(pm.payment_features(pmart))
    ep_row.write.parquet(f"{run}/early_payment_model_run")
    outputs["early_payment_model_run"] = f"{run}/early_payment_model_run"
    outputs.update({f"early_payment_{k}": v for k, v in ep_paths.items()})
    results.append(("early_payment_model_run", int(ep_row.first()["rows_used"])))

    lt_row, lt_paths = lt.model_run(dl.delivery_features(mart))
    lt_row.write.parquet(f"{run}/lead_time_model_run")
    outputs["lead_time_model_run"] = f"{run}/lead_time_model_run"
    outputs.update({f"lead_time_{k}": v for k, v in lt_paths.items()})
    results.append(("lead_time_model_run", int(lt_row.first()["rows_used"])))

    write_text(spark, f"{run}/_MANIFEST.json", json.dumps({"source": source_dir, "outputs": outputs}))
    return spark.createDataFrame(results, "step string, rows bigint"), run


__all__ = ["STEPS", "full_refresh", "EXTRACTS"]
