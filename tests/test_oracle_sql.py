"""Each query against an independent SQL statement of its result, run in DuckDB."""

from __future__ import annotations

import pytest

from purchaselens import jobs
from purchaselens.constants import EXTRACTS
from purchaselens.operators import eventlog
from purchaselens.plans import delivery, links, payment, purchasing
from purchaselens.sources import extracts
from tests.conftest import data_dir, duckdb_rows, same_rows

CASES = {
    "activity_flags": (jobs.activity_flags, eventlog.ACTIVITY_FLAGS_SQL),
    "receipt_ordinals": (jobs.receipt_ordinals, eventlog.RECEIPT_ORDINALS_SQL),
    "first_receipts": (jobs.first_receipts, eventlog.FIRST_RECEIPTS_SQL),
    "case_create_events": (jobs.case_create_events, eventlog.CASE_CREATE_EVENTS_SQL),
    "case_change_counts": (jobs.case_change_counts, eventlog.CASE_CHANGE_COUNTS_SQL),
    "case_lead_time": (jobs.case_lead_time, eventlog.CASE_LEAD_TIME_SQL),
    "cases_without_milestones": (jobs.cases_without_milestones, eventlog.CASES_WITHOUT_MILESTONES_SQL),
    "label_frequency": (jobs.label_frequency, eventlog.LABEL_FREQUENCY_SQL),
    "event_time_parse_failures": (jobs.event_time_parse_failures, eventlog.EVENT_TIME_PARSE_FAILURES_SQL),
    "payment_timeliness": (jobs.payment_timeliness, payment.PAYMENT_TIMELINESS_SQL),
    "payment_document_links": (jobs.payment_document_links, payment.PAYMENT_DOCUMENT_LINKS_SQL),
    "invoice_line_dedup": (jobs.invoice_line_dedup, payment.INVOICE_LINE_DEDUP_SQL),
    "invoice_item_bridge": (jobs.invoice_item_bridge, payment.INVOICE_ITEM_BRIDGE_SQL),
    "invoice_fanout": (jobs.invoice_fanout, payment.INVOICE_FANOUT_SQL),
    "item_fanout": (jobs.item_fanout, payment.ITEM_FANOUT_SQL),
    "company_early_payment_rate": (jobs.company_early_payment_rate, payment.COMPANY_EARLY_PAYMENT_RATE_SQL),
    "negative_lead_time_cases": (jobs.negative_lead_time_cases, eventlog.NEGATIVE_LEAD_TIME_CASES_SQL),
    "requisition_requesters": (jobs.requisition_requesters, delivery.REQUISITION_REQUESTERS_SQL),
    "delivery_mart_build": (jobs.delivery_mart_build, delivery.DELIVERY_MART_SQL),
    "item_category_lead_time": (jobs.item_category_lead_time, delivery.ITEM_CATEGORY_LEAD_TIME_SQL),
    "plant_lead_time": (jobs.plant_lead_time, delivery.PLANT_LEAD_TIME_SQL),
    "join_cardinality_audit": (jobs.join_cardinality_audit, payment.JOIN_CARDINALITY_AUDIT_SQL),
    "invoice_rollup": (jobs.invoice_rollup, payment.INVOICE_ROLLUP_SQL),
    "payment_mart_build": (jobs.payment_mart_build, payment.PAYMENT_MART_SQL),
    "monthly_lead_time_trend": (jobs.monthly_lead_time_trend, delivery.MONTHLY_LEAD_TIME_TREND_SQL),
    "material_group_change_intensity": (jobs.material_group_change_intensity, delivery.MATERIAL_GROUP_CHANGE_INTENSITY_SQL),
    "requester_lead_time": (jobs.requester_lead_time, delivery.REQUESTER_LEAD_TIME_SQL),
    "unpaid_invoice_backlog": (jobs.unpaid_invoice_backlog, payment.UNPAID_INVOICE_BACKLOG_SQL),
    "payments_without_delivery": (jobs.payments_without_delivery, payment.PAYMENTS_WITHOUT_DELIVERY_SQL),
    "payment_features": (jobs.payment_features, payment.PAYMENT_FEATURES_SQL),
    "delivery_features": (jobs.delivery_features, delivery.DELIVERY_FEATURES_SQL),
    "extract_link_check": (jobs.extract_link_check, links.LINK_CHECK_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, extracts.DUPLICATE_ROW_REPORT_SQL),
    "supplier_lead_time": (jobs.supplier_lead_time, purchasing.SUPPLIER_LEAD_TIME_SQL),
    "supplier_early_payment_rate": (jobs.supplier_early_payment_rate, purchasing.SUPPLIER_EARLY_PAYMENT_RATE_SQL),
    "receipt_quantity_gap": (jobs.receipt_quantity_gap, purchasing.RECEIPT_QUANTITY_GAP_SQL),
    "receipt_log_check": (jobs.receipt_log_check, purchasing.RECEIPT_LOG_CHECK_SQL),
    "three_way_match": (jobs.three_way_match, purchasing.THREE_WAY_MATCH_SQL),
    "invoice_amount_reconciliation": (jobs.invoice_amount_reconciliation, purchasing.INVOICE_AMOUNT_RECONCILIATION_SQL),
    "purchase_to_pay_cycle": (jobs.purchase_to_pay_cycle, purchasing.PURCHASE_TO_PAY_CYCLE_SQL),
    "activity_transitions": (jobs.activity_transitions, purchasing.ACTIVITY_TRANSITIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    got = job(spark, folder).collect()
    want = duckdb_rows(sql, folder, EXTRACTS)
    assert same_rows(got, want)
