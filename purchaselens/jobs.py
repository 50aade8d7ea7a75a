"""Runnable jobs: each reads the extracts from a folder and returns a DataFrame.

Every function here takes ``(spark, source_dir)``, where ``source_dir``
holds one ``<extract>.parquet`` per extract (activity, ekpo, eban, ekko,
ekbe, rseg, bkpf, bseg, rbkp). Jobs that publish an output write it to a new
run folder below ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purchaselens.constants import EXTRACTS
from purchaselens.operators import eventlog as ev
from purchaselens.operators import models as md
from purchaselens.plans import early_payment as ep
from purchaselens.plans import lead_time as lt
from purchaselens.plans import links as lk
from purchaselens.plans import refresh as rf
from purchaselens.plans import reports as rp
from purchaselens.plans import restatements as rs
from purchaselens.sources import csv_export as csv
from purchaselens.streaming import incremental as inc
from purchaselens.streaming import jobs as st
from purchaselens.plans import delivery as dl
from purchaselens.plans import payment as pm
from purchaselens.plans import purchasing as pu
from purchaselens.session import materialize, new_run_dir, read_published
from pyspark.sql import functions as F
from purchaselens.sources import extracts as ex


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return ex.read_extract(spark, source_dir, name)


def _typed(spark, source_dir):
    return ev.activity_typed(_read(spark, source_dir, "activity"))


def _lead_times(spark, source_dir):
    return ev.case_lead_time(_typed(spark, source_dir))


def _delivery_mart(spark, source_dir):
    return dl.delivery_mart(_lead_times(spark, source_dir), _read(spark, source_dir, "ekpo"),
                            dl.requisition_requesters(_read(spark, source_dir, "eban")))


def _timeliness(spark, source_dir):
    return pm.payment_timeliness(_read(spark, source_dir, "bseg"))


def _links(spark, source_dir):
    return pm.payment_document_links(_timeliness(spark, source_dir), _read(spark, source_dir, "bkpf"))


def _bridge(spark, source_dir):
    return pm.invoice_item_bridge(_links(spark, source_dir),
                                  pm.invoice_line_dedup(_read(spark, source_dir, "rseg")))


def _rollup(spark, source_dir, mart=None):
    return pm.invoice_rollup(_bridge(spark, source_dir),
                             mart if mart is not None else _delivery_mart(spark, source_dir))


def _payment_mart(spark, source_dir, mart=None):
    return pm.payment_mart(_links(spark, source_dir), _rollup(spark, source_dir, mart))


def _publish(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Event log -------------------------------------------------------------------

def activity_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pruned, time-parsed event log."""
    return _typed(spark, source_dir)


def event_time_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-time texts the time rule cannot read, with row counts."""
    return ev.event_time_parse_failures(_read(spark, source_dir, "activity"))


def activity_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve 0/1 activity flags per event."""
    return ev.activity_flags(_typed(spark, source_dir))


def receipt_ordinals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods receipts numbered 1, 2, 3 per order item in time order."""
    return ev.receipt_ordinals(_typed(spark, source_dir))


def first_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First goods-receipt time per order item."""
    return ev.first_receipts(_typed(spark, source_dir))


def case_create_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create events per order item, repeats kept."""
    return ev.case_create_events(_typed(spark, source_dir))


def case_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change counts and receipt count per order item."""
    return ev.case_change_counts(_typed(spark, source_dir))


def case_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from creation to first goods receipt per create event."""
    return _lead_times(spark, source_dir)


def cases_without_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items the lead-time job drops, with the reason."""
    return ev.cases_without_milestones(_typed(spark, source_dir))


def label_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and cases per activity label."""
    return ev.label_frequency(_read(spark, source_dir, "activity"))


def heavy_hitter_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items holding at least 1% of all events."""
    return ev.heavy_hitter_cases(_read(spark, source_dir, "activity"))


def negative_lead_time_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create events whose first receipt precedes them."""
    return ev.negative_lead_time_cases(_lead_times(spark, source_dir))


# Delivery mart -----------------------------------------------------------------

def requisition_requesters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct requesters per order item."""
    return dl.requisition_requesters(_read(spark, source_dir, "eban"))


def delivery_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, write and return the delivery mart."""
    return _publish(_delivery_mart(spark, source_dir), spark, "delivery_mart")


def delivery_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model frame of the lead-time regression."""
    return dl.delivery_features(_delivery_mart(spark, source_dir))


def item_category_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead time per stored item category."""
    return dl.item_category_lead_time(_delivery_mart(spark, source_dir))


def monthly_lead_time_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead time per month of creation."""
    return dl.monthly_lead_time_trend(_delivery_mart(spark, source_dir))


def plant_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead time per plant."""
    return dl.plant_lead_time(_delivery_mart(spark, source_dir))


def material_group_change_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes per material group."""
    return dl.material_group_change_intensity(_delivery_mart(spark, source_dir))


def requester_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead time per requester."""
    return dl.requester_lead_time(_delivery_mart(spark, source_dir))


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate lead-time percentiles per company."""
    return dl.approx_lead_time_quantiles(_delivery_mart(spark, source_dir))


def approx_distinct_requesters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct requesters per company and month."""
    return dl.approx_distinct_requesters(_delivery_mart(spark, source_dir))


# Payment mart ------------------------------------------------------------------

def payment_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lines labelled early or not."""
    return _timeliness(spark, source_dir)


def payment_document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lines with their invoice reference."""
    return _links(spark, source_dir)


def invoice_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines pruned and deduplicated."""
    return pm.invoice_line_dedup(_read(spark, source_dir, "rseg"))


def invoice_item_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice to order-item links."""
    return _bridge(spark, source_dir)


def invoice_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge rows per invoice, ranked."""
    return pm.invoice_fanout(_bridge(spark, source_dir))


def item_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge rows per order item, ranked."""
    return pm.item_fanout(_bridge(spark, source_dir))


def join_cardinality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multi-row shares of the bridge in both directions."""
    return pm.join_cardinality_audit(_bridge(spark, source_dir))


def invoice_item_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices grouped with every invoice they share an order item with, directly or by a chain."""
    return pm.invoice_item_groups(_bridge(spark, source_dir))


def invoice_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery aggregates per invoice and item company."""
    return _rollup(spark, source_dir)


def payment_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, write and return the payment mart."""
    return _publish(_payment_mart(spark, source_dir), spark, "payment_mart")


def current_delivery_mart(spark: SparkSession) -> DataFrame:
    """The delivery mart as last published, by whichever job."""
    return read_published(spark, "delivery_mart")


def current_payment_mart(spark: SparkSession) -> DataFrame:
    """The payment mart as last published, by whichever job."""
    return read_published(spark, "payment_mart")


def marts_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write both marts from comma-separated extracts; return the payment mart.

    ``source_dir`` holds ``<extract>.csv`` for each of the nine extracts, in the
    form that :func:`purchaselens.sources.extracts.read_extract` describes. A file
    that lacks a column which a job needs is refused before anything is written.
    """
    tables = ex.load_extracts(spark, source_dir, fmt="csv")
    mart = dl.delivery_mart(ev.case_lead_time(ev.activity_typed(tables["activity"])), tables["ekpo"],
                            dl.requisition_requesters(tables["eban"]))
    mart = _publish(mart, spark, "delivery_mart")
    links = pm.payment_document_links(pm.payment_timeliness(tables["bseg"]), tables["bkpf"])
    bridge = pm.invoice_item_bridge(links, pm.invoice_line_dedup(tables["rseg"]))
    return _publish(pm.payment_mart(links, pm.invoice_rollup(bridge, mart)), spark, "payment_mart")


def payments_without_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lines the payment mart drops, with the reason."""
    return pm.payments_without_delivery(_links(spark, source_dir), _bridge(spark, source_dir),
                                        _rollup(spark, source_dir))


def payment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model frame of the early-payment classifier."""
    return pm.payment_features(_payment_mart(spark, source_dir))


def company_early_payment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid and early lines per company."""
    return pm.company_early_payment_rate(_timeliness(spark, source_dir))


def unpaid_invoice_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open credit lines per company and invoice year."""
    return pm.unpaid_invoice_backlog(_timeliness(spark, source_dir))


# Purchasing reports -------------------------------------------------------------

def supplier_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead time and change counts per vendor and purchasing organisation."""
    return pu.supplier_lead_time(_delivery_mart(spark, source_dir), _read(spark, source_dir, "ekko"))


def supplier_early_payment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid and early lines per vendor."""
    return pu.supplier_early_payment_rate(_timeliness(spark, source_dir))


def receipt_quantity_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered against received quantity per order item."""
    return pu.receipt_quantity_gap(_read(spark, source_dir, "ekpo"), _read(spark, source_dir, "ekbe"))


def receipt_log_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods receipts of the event log against the order history."""
    return pu.receipt_log_check(_typed(spark, source_dir), _read(spark, source_dir, "ekbe"))


def three_way_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced against ordered and received, per order item."""
    return pu.three_way_match(invoice_line_dedup(spark, source_dir), _read(spark, source_dir, "ekpo"),
                              _read(spark, source_dir, "ekbe"))


def invoice_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced against paid amount per invoice."""
    return pu.invoice_amount_reconciliation(invoice_line_dedup(spark, source_dir), _timeliness(spark, source_dir),
                                            _read(spark, source_dir, "bkpf"))


def group_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation groups per number of invoices and order items."""
    return pu.group_size_distribution(invoice_item_groups(spark, source_dir))


def purchase_to_pay_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days of each stage from order to payment, per company."""
    return pu.purchase_to_pay_cycle(_payment_mart(spark, source_dir))


def activity_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which activity directly follows which, how often and after how many days."""
    return pu.activity_transitions(_typed(spark, source_dir))


# Extracts ----------------------------------------------------------------------

def extract_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, check and write all extracts; report per table."""
    report, _ = ex.extract_load(spark, source_dir)
    return report


def extract_link_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each extract that find no partner where the marts look for one; the rows are also written out."""
    tables = {n: _read(spark, source_dir, n) for n in EXTRACTS}
    return lk.check_links(tables, new_run_dir(spark, "extract_link_check"))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns, types, rows and nulls of every extract."""
    return ex.table_profile({n: _read(spark, source_dir, n) for n in EXTRACTS})


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per extract."""
    return ex.duplicate_row_report({n: _read(spark, source_dir, n) for n in EXTRACTS})


# Models ------------------------------------------------------------------------

def _payment_features(spark, source_dir):
    return pm.payment_features(_payment_mart(spark, source_dir))


def _delivery_features(spark, source_dir):
    return dl.delivery_features(_delivery_mart(spark, source_dir))


def fold_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validation fold of every payment feature row."""
    return ep.fold_assignment(_payment_features(spark, source_dir))


def majority_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of always predicting the commoner early-payment class."""
    return ep.majority_baseline(_payment_features(spark, source_dir))


def design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoded design of the early-payment classifier."""
    return ep.design_matrix(_payment_features(spark, source_dir))


def early_payment_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficient table of the early-payment logistic regression."""
    m = ep.EarlyPaymentModel(_payment_features(spark, source_dir))
    out = m.coefficients()
    m.release()
    return out


def early_payment_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted early-payment probability and prediction of every feature row."""
    m = ep.EarlyPaymentModel(_payment_features(spark, source_dir))
    m.release()
    return m.scores()


def early_payment_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training confusion matrix of the classifier."""
    return ep.confusion(early_payment_scores(spark, source_dir))


def early_payment_roc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training ROC curve of the classifier."""
    return ep.roc_curve(early_payment_scores(spark, source_dir))


def early_payment_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact training AUC of the classifier."""
    return ep.auc(early_payment_scores(spark, source_dir))


def approx_early_payment_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Binned approximate AUC of the classifier."""
    return ep.approx_auc(early_payment_scores(spark, source_dir))


def early_payment_cv_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the classifier."""
    m = ep.EarlyPaymentModel(_payment_features(spark, source_dir), folds=True)
    out = spark.createDataFrame(m.cv_accuracy().collect(), "folds int, rows bigint, cv_accuracy double")
    m.release()
    return out


def early_payment_model_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, assess and keep the early-payment classifier."""
    return ep.model_run(_payment_features(spark, source_dir))[0]


def early_payment_fit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deviances, degrees of freedom and AIC of the classifier."""
    m = ep.EarlyPaymentModel(_payment_features(spark, source_dir))
    out = m.fit_summary()
    m.release()
    return out


def early_payment_level_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category levels with only one outcome, which leave the classifier without a finite estimate."""
    return ep.level_check(_payment_features(spark, source_dir))


def open_invoice_payment_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which unpaid lines will be paid early, by a classifier that learned from settled lines only."""
    mart = materialize(_payment_mart(spark, source_dir))
    m = ep.EarlyPaymentModel(pm.payment_features(mart.where("isearly is not null")))
    m.release()
    path = new_run_dir(spark, "open_invoice_model") + "/model.json"
    m.model.save(spark, path)
    return ep.payment_forecast(pm.payment_features(mart.where("paytime is null")), md.Model.load(spark, path))


def term_roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC curve of the payment term as a score for early payment."""
    return ep.term_roc_curve(_timeliness(spark, source_dir))


def term_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact AUC of the payment term as a score for early payment."""
    return ep.term_auc(_timeliness(spark, source_dir))


def term_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts of the payment-term score at 0.5."""
    return ep.term_confusion(_timeliness(spark, source_dir))


def lead_time_ols_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficient table of the lead-time least-squares fit."""
    m = lt.LeadTimeModel(_delivery_features(spark, source_dir))
    out = m.coefficients()
    m.release()
    return out


def lead_time_fit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residual quartiles, adjusted R squared and F test of the lead-time regression."""
    m = lt.LeadTimeModel(_delivery_features(spark, source_dir))
    out = m.fit_summary()
    m.release()
    return out


def open_item_delivery_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """When order items without a goods receipt will arrive, by the stored lead-time model."""
    m = lt.LeadTimeModel(_delivery_features(spark, source_dir))
    m.release()
    path = new_run_dir(spark, "open_item_model") + "/model.json"
    m.model.save(spark, path)
    items = lt.open_items(_typed(spark, source_dir), _read(spark, source_dir, "ekpo"), dl.requisition_requesters(_read(spark, source_dir, "eban")))
    return lt.delivery_forecast(items, md.Model.load(spark, path))


def lead_time_glm_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deviance, dispersion and AIC of the lead-time model as a Gaussian GLM."""
    m = lt.LeadTimeModel(_delivery_features(spark, source_dir))
    out = m.glm_summary()
    m.release()
    return out


def lead_time_cv_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold cross-validated MSE, RMSE and MAE of the lead-time model."""
    m = lt.LeadTimeModel(_delivery_features(spark, source_dir))
    out = spark.createDataFrame(m.cv_errors().collect(),
                                "folds int, rows bigint, cv_mse double, cv_rmse double, cv_mae double")
    m.release()
    return out


def lead_time_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted log lead time and residual of every delivery feature row."""
    m = lt.LeadTimeModel(_delivery_features(spark, source_dir))
    m.release()
    return m.predictions()


def lead_time_model_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, assess and keep the lead-time regression."""
    return lt.model_run(_delivery_features(spark, source_dir))[0]


def cross_validated_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both models cross-validated with a supplied cost: accuracy for the classifier, MAE for lead time.

    One row per model and fold, and one row per model with fold null holding
    the fold-size-weighted mean.
    """
    parts = []
    for name, model, cost in (("early_payment", ep.EarlyPaymentModel(_payment_features(spark, source_dir), folds=True),
                               md.cost_accuracy),
                              ("lead_time", lt.LeadTimeModel(_delivery_features(spark, source_dir)), md.cost_mae)):
        per_fold = model.cross_validated_cost(cost).collect()
        model.release()
        rows = [(name, r["fold"], r["rows"], r["cost"]) for r in per_fold]
        total = sum(r[2] for r in rows)
        rows.append((name, None, total, sum(r[2] * r[3] for r in rows) / total if total else None))
        parts.extend(rows)
    return spark.createDataFrame(parts, "model string, fold int, rows bigint, cost double")


def mart_distribution_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency tables of the rollup and model-frame columns."""
    mart = _delivery_mart(spark, source_dir)
    pmart = _payment_mart(spark, source_dir, mart)
    return rp.mart_distribution_report(pm.invoice_rollup(_bridge(spark, source_dir), mart), pmart,
                                       pm.payment_features(pmart), dl.delivery_features(mart))


# Outputs, refresh and incremental upkeep -----------------------------------------

def mart_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both marts as CSV text into a new folder; report data lines and columns per mart."""
    run = new_run_dir(spark, "mart_csv_export")
    mart = _delivery_mart(spark, source_dir)
    rows = []
    for name, df in (("delivery", mart), ("payment", _payment_mart(spark, source_dir, mart))):
        lines = csv.write_csv(df, f"{run}/{name}")
        rows.append((name, lines, len(df.columns)))
    return spark.createDataFrame(rows, "mart string, rows bigint, columns int")


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every job from the raw extracts to both models, in order; rows written per step."""
    return rf.full_refresh(spark, source_dir)[0]


def delivery_mart_incremental(spark: SparkSession, source_dir: str, batches: int = 4, store_dir: str | None = None) -> DataFrame:
    """Keep the delivery mart current over load batches of the activity extract.

    The activity rows are taken in ``batches`` runs split by their load time
    (``_LOADED``) at equal steps between the first and the last load; the
    item and requisition extracts are read whole at each run. Returns the
    stored mart after the last run. A store named by ``store_dir`` is carried on
    from its last commit; without one the job begins anew.
    """
    activity = _read(spark, source_dir, "activity")
    lo, hi = activity.agg(F.min("_LOADED"), F.max("_LOADED")).first()
    store = inc.IncrementalDeliveryMart(spark, store_dir or new_run_dir(spark, "delivery_mart_incremental"))
    ekpo, eban = _read(spark, source_dir, "ekpo"), _read(spark, source_dir, "eban")
    if lo is not None:
        for i in range(1, batches + 1):
            upto = hi if i == batches else lo + (hi - lo) * i / batches
            store.run(activity, ekpo, eban, upto=upto)
    mart = store.mart()
    return mart if mart is not None else _delivery_mart(spark, source_dir).limit(0)


def delivery_mart_reload(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the delivery mart up to date with later loads of the event log that deliver old rows again.

    ``activity`` is load 1; ``activity_reload`` holds the later loads, one commit
    each. A store named by ``store_dir`` goes on with its first missing load.
    """
    reload = _read(spark, source_dir, "activity_reload")
    store = inc.IncrementalDeliveryMart(spark, store_dir or new_run_dir(spark, "delivery_mart_reload"))
    ekpo, eban = _read(spark, source_dir, "ekpo"), _read(spark, source_dir, "eban")
    store.run_load(1, _read(spark, source_dir, "activity"), ekpo, eban)
    for (number,) in reload.select("_LOAD").distinct().orderBy("_LOAD").collect():
        store.run_load(number, inc.new_load_rows(reload, number), ekpo, eban)
    mart = store.mart()
    return mart if mart is not None else _delivery_mart(spark, source_dir).limit(0)


def lead_time_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items whose reported figures were altered by later loads of the event log, with old and new figures."""
    reload = _read(spark, source_dir, "activity_reload").where("_FIRST_LOAD = _LOAD")
    loads = _read(spark, source_dir, "activity").withColumn("_LOAD", F.lit(1).cast("bigint")).unionByName(reload.drop("_FIRST_LOAD"))
    return rs.lead_time_restatements(ev.activity_typed(loads), "_LOAD")


# Streams: a call that names the state folder of an earlier one goes on where that stopped.

def activity_stream_ingest(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed activity rows landed from a stream, with unreadable times quarantined."""
    return st.activity_stream_ingest(spark, source_dir, state_dir)


def stream_case_milestones(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lead times maintained over the activity stream."""
    return st.stream_case_milestones(spark, source_dir, state_dir)


def stream_daily_receipts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Goods receipts per event day from the activity stream."""
    return st.stream_daily_receipts(spark, source_dir, state_dir)


def stream_payment_status(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Payment lines labelled as they stream in."""
    return st.stream_payment_status(spark, source_dir, state_dir)


def late_arrival_report(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Late and unreadable event rows per load day, from the activity stream."""
    return st.late_arrival_report(spark, source_dir, state_dir)
