"""Operators against brute-force versions, exact round trips and closed-form fits, on small built inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchaselens import jobs
from purchaselens.functions.timeparse import duckdb_time_rule, parse_event_time
from purchaselens.operators import models as md
from purchaselens.operators import roc
from purchaselens.operators.folds import fold_of
from purchaselens.operators.ordering import with_global_order


def scored_rows(n=400, seed=11):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        s = round(rng.random(), 1)            # few distinct scores: many ties
        y = 1 if rng.random() < 0.25 + 0.5 * s else 0
        rows.append((y, s))
    rows += [(1, None), (0, None), (1, 0.3), (1, 0.3), (0, 0.3)]   # null scores and repeated rows
    return rows


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1 and s is not None]
    neg = [s for y, s in rows if y == 0 and s is not None]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_all_pairs(spark):
    rows = scored_rows()
    df = spark.createDataFrame(rows, "label int, score double")
    got = roc.auc_exact(roc.score_counts(df, "label", "score")).first()
    assert got["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)
    assert got["positives"] == sum(1 for y, s in rows if y == 1 and s is not None)


def test_binned_auc_equals_exact_when_bins_separate_scores(spark):
    rows = scored_rows(seed=5)
    df = spark.createDataFrame(rows, "label int, score double")
    assert roc.auc_binned(df, "label", "score").first()["auc"] == pytest.approx(brute_auc(rows), abs=1e-9)
    coarse = roc.auc_binned(df, "label", "score", bins=2).first()["auc"]
    assert 0.0 <= coarse <= 1.0


def test_roc_curve_matches_thresholds(spark):
    rows = scored_rows(seed=3)
    df = spark.createDataFrame(rows, "label int, score double")
    curve = roc.roc_curve(roc.score_counts(df, "label", "score")).orderBy("position").collect()
    kept = [(y, s) for y, s in rows if s is not None]
    p = sum(y for y, _ in kept)
    n = len(kept) - p
    assert (curve[0]["fpr"], curve[0]["tpr"], curve[0]["threshold"]) == (0.0, 0.0, None)
    thresholds = sorted({s for _, s in kept}, reverse=True)
    assert [r["threshold"] for r in curve[1:]] == thresholds
    for r in curve[1:]:
        t = r["threshold"]
        assert r["tpr"] == pytest.approx(sum(1 for y, s in kept if y == 1 and s >= t) / p)
        assert r["fpr"] == pytest.approx(sum(1 for y, s in kept if y == 0 and s >= t) / n)


def test_confusion_counts_has_all_four_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "a int, p int")
    cells = {(r["actual"], r["predicted"]): r["count"] for r in roc.confusion_counts(df, "a", "p").collect()}
    assert cells == {(1, 1): 2, (0, 1): 1, (1, 0): 0, (0, 0): 0}


def test_global_order_and_running_sum(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(50), rng.randrange(1000), rng.randrange(10)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, tie int, v int")
    out = with_global_order(df, [F.col("k").desc(), F.col("tie").asc()], running={"cum": "v"}, partitions=7)
    got = sorted((r["position"], r["k"], r["tie"], r["v"], r["cum"]) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    keys = [(g[1], g[2]) for g in got]
    assert keys == sorted(keys, key=lambda x: (-x[0], x[1]))
    running = 0
    for _, _, _, v, cum in got:
        running += v
        assert cum == running
    assert running == sum(v for _, _, v in rows)


# Made-up event-time texts: well-formed, padded, full month names, trailing text, impossible dates and junk.
TIME_TEXTS = [
    "Jan 03 2022 09:00 AM", "Jan 3 2022 9:05 PM", "  february 28 2021 12:00 AM", "Dec 31 2021 12:59 pm and more",
    "Feb 30 2021 10:00 AM", "Mar 10 2021 13:00 PM", "Mar 10 2021 0:30 AM", "Apr 1 2021 10:60 AM",
    "Sept 4 2021 08:15 AM", "Jun04 2021 8:15AM", "", "   ", "not a time", None,
]


def test_time_rule_matches_sql_statement(spark):
    import duckdb

    df = spark.createDataFrame([(t,) for t in TIME_TEXTS], "s string")
    got = [r["t"] for r in df.select(parse_event_time("s").alias("t")).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE x (i INTEGER, s VARCHAR)")
    con.executemany("INSERT INTO x VALUES (?, ?)", list(enumerate(TIME_TEXTS)))
    want = [r[0] for r in con.sql(f"SELECT {duckdb_time_rule('s')} FROM x ORDER BY i").fetchall()]
    assert [g.replace(tzinfo=None) if g else None for g in got] == want
    assert want[0] == dt.datetime(2022, 1, 3, 9, 0)
    assert want[2] == dt.datetime(2021, 2, 28, 0, 0)
    assert want[3] == dt.datetime(2021, 12, 31, 12, 59)
    assert want[4] is None and want[5] is None and want[-1] is None


def test_folds_are_hashes_of_seed_and_key(spark):
    keys = [f"{i:010d}" for i in range(300)] + [None]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(5)
    got = {r["key"]: r["fold"] for r in df.select("key", fold_of("key", 5, 3).alias("fold")).collect()}
    for k in keys[:-1]:
        want = int(hashlib.md5(f"3|{k}".encode()).hexdigest()[:8], 16) % 5
        assert got[k] == want
    assert set(got.values()) == {0, 1, 2, 3, 4}
    again = {r["key"]: r["fold"] for r in df.repartition(3).select("key", fold_of("key", 5, 3).alias("fold")).collect()}
    assert again == got


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3))
    y = 1.0 + x @ np.array([0.5, -2.0, 0.0]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "x1 double, x2 double, x3 double, _label double")
    fit = md.fit_least_squares(df, ["x1", "x2", "x3"])
    design = np.column_stack([np.ones(200), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert fit.intercept == pytest.approx(beta[0], abs=1e-8)
    assert fit.coefficients == pytest.approx(list(beta[1:]), abs=1e-8)


def test_logistic_fit_matches_newton_iterations(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 2))
    p = 1 / (1 + np.exp(-(0.3 + x @ np.array([1.0, -0.7]))))
    y = (rng.random(300) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)],
                               "x1 double, x2 double, _label double")
    fit = md.fit_logistic(df, ["x1", "x2"])
    design = np.column_stack([np.ones(300), x])
    beta = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-design @ beta))
        w = mu * (1 - mu)
        beta = beta + np.linalg.solve(design.T @ (design * w[:, None]), design.T @ (y - mu))
    assert fit.intercept == pytest.approx(beta[0], abs=1e-5)
    assert fit.coefficients == pytest.approx(list(beta[1:]), abs=1e-5)
    assert not math.isnan(fit.summary["aic"])


def test_aliased_term_is_detected():
    gram_rows = np.array([[1.0, 2.0, 4.0], [1.0, 3.0, 6.0], [1.0, 5.0, 10.0], [1.0, 1.0, 2.0]])
    gram = gram_rows.T @ gram_rows
    assert md.estimable(gram) == [0, 1]


def test_month_that_repeats_the_year_gets_no_estimate():
    """Invoices of one December and the January after it: the month says no more than the year."""
    rng = np.random.default_rng(4)
    for _ in range(50):
        n = int(rng.integers(50, 5000))
        late = rng.random(n) < 0.5
        x = np.column_stack([np.ones(n), 2022 + late, np.where(late, 1, 12), rng.normal(5000, 900, n)]).astype(float)
        assert md.estimable(x.T @ x) == [0, 1, 3]


def test_activity_transitions_parse_and_shuffle_events_once(spark, small_dir):
    found = jobs.activity_transitions(spark, small_dir)
    found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
