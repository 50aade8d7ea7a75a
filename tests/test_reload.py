"""Later loads of the event log merged into the stored mart, against the batch mart on all their rows."""

from __future__ import annotations

import pytest

from purchaselens import jobs
from purchaselens.constants import CREATE_LABEL, RECEIPT_LABEL
from purchaselens.operators import eventlog as ev
from purchaselens.plans import delivery as dl
from purchaselens.session import list_dirs, new_run_dir
from purchaselens.streaming.incremental import IncrementalDeliveryMart, new_load_rows
from tests.conftest import data_dir, same_rows


def tables(spark, folder):
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("activity", "activity_reload", "ekpo", "eban")]


def events_upto(activity, reload, load):
    return activity.unionByName(reload.where(f"_LOAD <= {load} and _FIRST_LOAD = _LOAD").drop("_LOAD", "_FIRST_LOAD"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reloaded_mart_equals_batch(spark, scale):
    folder = data_dir(scale)
    activity, reload, ekpo, eban = tables(spark, folder)
    whole = ev.activity_typed(events_upto(activity, reload, 99))
    want = dl.delivery_mart(ev.case_lead_time(whole), ekpo, dl.requisition_requesters(eban))
    store = new_run_dir(spark, "store")
    got = jobs.delivery_mart_reload(spark, folder, store)
    assert got.dtypes == want.dtypes and same_rows(got.collect(), want.collect())
    commits = len(list_dirs(spark, f"{store}/mart"))
    again = jobs.delivery_mart_reload(spark, folder, store)
    assert same_rows(again.collect(), want.collect()) and len(list_dirs(spark, f"{store}/mart")) == commits


def test_a_stopped_load_is_done_again_and_untouched_buckets_stay(spark, small_dir, monkeypatch):
    activity, reload, ekpo, eban = tables(spark, small_dir)
    store = IncrementalDeliveryMart(spark, new_run_dir(spark, "store"), buckets=16)
    before = store.run_load(1, activity, ekpo, eban)
    one = new_load_rows(reload, 2).limit(1)
    with monkeypatch.context() as stopped:
        stopped.setattr(store.log, "commit", lambda record: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.run_load(2, one, ekpo, eban)
    assert store.log.last() == before
    after = store.run_load(2, one, ekpo, eban)
    assert sum(after["state"][b] != path for b, path in before["state"].items()) <= 1 < len(before["state"])
    want = dl.delivery_mart(ev.case_lead_time(ev.activity_typed(activity.unionByName(one))), ekpo, dl.requisition_requesters(eban))
    assert same_rows(store.mart().collect(), want.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatements_are_the_differences_between_loads(spark, scale):
    folder = data_dir(scale)
    activity, reload, *_ = tables(spark, folder)
    got = {(r.load, r.X_CASE_KEY): r for r in jobs.lead_time_restatements(spark, folder).collect()}

    def reported(load):
        cases = {}
        for r in ev.case_lead_time(ev.activity_typed(events_upto(activity, reload, load))).collect():
            cases.setdefault(r.X_CASE_KEY, []).append(tuple(r))
        return {case: sorted(rows, key=str) for case, rows in cases.items()}

    def figures(rows):
        days = [r[-1] for r in rows if r[-1] is not None]
        return rows[0][4], round(sum(days) / len(days), 6) if days else None, rows[0][-2], sum(rows[0][5:15])

    expected, before = {}, reported(1)
    for load in (2, 3):
        now = reported(load)
        for case, rows in now.items():
            if rows != before.get(case):
                expected[load, case] = (figures(before[case]) if case in before else (None,) * 4, figures(rows))
        before = now
    assert set(got) == set(expected) and expected
    for key, (old, new) in expected.items():
        r = got[key]
        assert r.status == ("changed" if old[2] else "added")
        assert (r.old_firstreceivetime, r.old_gddays and round(r.old_gddays, 6), r.old_deliveries, r.old_changes) == old
        assert (r.new_firstreceivetime, r.new_gddays and round(r.new_gddays, 6), r.new_deliveries, r.new_changes) == new


def test_first_load_is_written_once(spark, small_dir):
    root = new_run_dir(spark, "first_load")
    activity, _, ekpo, eban = tables(spark, small_dir)
    store = IncrementalDeliveryMart(spark, root)
    store.run_load(1, activity, ekpo, eban)
    assert list_dirs(spark, root) == ["_commits", "mart", "news"]
    assert same_rows(store.mart().collect(), jobs.delivery_mart_build(spark, small_dir).collect())


def test_states_keep_every_create_and_gather_no_raw_events(spark):
    day = "Jan 0{} 2022 09:00 AM".format
    rows = [("c", CREATE_LABEL, day(1)), ("c", CREATE_LABEL, day(1)), ("c", CREATE_LABEL, day(2)), ("c", CREATE_LABEL, None),
            ("c", CREATE_LABEL, "no time"), ("c", RECEIPT_LABEL, day(5)), ("c", RECEIPT_LABEL, day(4)), ("c", None, day(3)),
            ("d", "Change Price", day(1)), (None, CREATE_LABEL, day(6)), (None, RECEIPT_LABEL, None)]
    events = spark.createDataFrame([(k, k, k, label, time) for k, label, time in rows],
                                   "_CASE_KEY string, EBELN string, EBELP string, ACTIVITY_EN string, EVENTTIME string")
    states = ev.case_states(ev.activity_typed(events))
    got = {r.X_CASE_KEY: (sorted(str(c.createtime and c.createtime.day) for c in r.creates),
                          r.firstreceivetime and r.firstreceivetime.day, r.numdelivery) for r in states.collect()}
    assert got == {"c": (["1", "1", "2", "None", "None"], 4, 2), "d": ([], None, 0), None: (["6"], None, 1)}
    # Gathering a list sorts its input once there are many cases, so the aggregation next to the events must gather none.
    steps = [line for line in states._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate(" in line]
    assert "collect_list" in steps[0] and "collect_list" not in steps[-1]
