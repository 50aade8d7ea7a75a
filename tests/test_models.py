"""Both models on the sample extracts against fits worked out with numpy, and stored models on rows they have not seen."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchaselens import jobs
from purchaselens.constants import DELIVERY_RARE_COMPANIES, MERGED_ITEM_CATEGORIES
from purchaselens.operators import models as md
from purchaselens.plans import early_payment as ep
from purchaselens.plans import lead_time as lt
from purchaselens.session import materialize, new_run_dir
from tests.conftest import data_dir


def encoded(rows, categorical, numeric, label):
    """(names, X, y) of the complete rows: dummies against the first level, in the order given."""
    rows = [r for r in rows if all(r[c] is not None for c in [*categorical, label]) and all(f(r) is not None for f in numeric.values())]
    names, columns = ["(Intercept)"], [np.ones(len(rows))]
    for c in categorical:
        for level in sorted({r[c] for r in rows})[1:]:
            names.append(f"{c}{level}")
            columns.append(np.array([float(r[c] == level) for r in rows]))
    for name, f in numeric.items():
        names.append(name)
        columns.append(np.array([float(f(r)) for r in rows]))
    return names, np.column_stack(columns), np.array([float(r[label]) for r in rows]), rows


@pytest.fixture(scope="module")
def lead_time(spark):
    features = materialize(jobs.delivery_features(spark, data_dir("sf0.01")))
    numeric = {"hasreq": lambda r: r["ERNAM"] is not None, "log1p_change": lambda r: math.log1p(r["change"]),
               "log1p_NETPR": lambda r: None if r["NETPR"] is None else math.log1p(r["NETPR"])}
    return lt.LeadTimeModel(features), encoded([r.asDict() for r in features.collect()], ["BUKRS", "month", "dayofweek", "PSTYP"], numeric, "logGDdays")


@pytest.fixture(scope="module")
def early_payment(spark):
    features = materialize(jobs.payment_features(spark, data_dir("sf0.01")))
    numeric = {"ZBD1T": lambda r: r["ZBD1T"], "year": lambda r: r["year"], "month": lambda r: r["month"], "month_sq": lambda r: r["month"] ** 2,
               "log_numitems": lambda r: math.log(r["numitems"]), "log1p_dcountMATKL": lambda r: math.log1p(r["dcountMATKL"]),
               "log1p_dcountERNAM": lambda r: math.log1p(r["dcountERNAM"]), "log1p_sumchange": lambda r: math.log1p(r["sumchange"]),
               "sumNETPR": lambda r: r["sumNETPR"]}
    return ep.EarlyPaymentModel(features, folds=True), encoded([r.asDict() for r in features.collect()], ["BUKRS", "SHKZG", "dayofweek"], numeric, "isearly")


def test_lead_time_table_and_summary(lead_time):
    model, (names, x, y, _) = lead_time
    assert np.linalg.matrix_rank(x / np.linalg.norm(x, axis=0)) == len(names)
    n, p = x.shape
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    residuals = np.sort(y - x @ beta)
    rss, tss = residuals @ residuals, ((y - y.mean()) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (n - p))
    table = {r.term: r for r in model.coefficients().collect()}
    assert set(table) == set(names)
    for name, b, e in zip(names, beta, errors):
        assert (table[name].estimate, table[name].std_error) == (pytest.approx(b, abs=1e-8), pytest.approx(e, rel=1e-7))
        assert 0 <= table[name].p_value <= 1 and (table[name].p_value < 0.05) == (abs(b / e) > 1.9613 if n > 1e4 else abs(b / e) > 1.9623)
    s = model.fit_summary().first()
    assert list(s[:5]) == pytest.approx(np.quantile(residuals, [0, .25, .5, .75, 1]).tolist(), abs=1e-8)
    r2 = 1 - rss / tss
    want = [math.sqrt(rss / (n - p)), r2, 1 - (1 - r2) * (n - 1) / (n - p), ((tss - rss) / (p - 1)) / (rss / (n - p)), p - 1, n - p]
    assert list(s[5:11]) == pytest.approx(want, rel=1e-8)
    assert s.p_value < 1e-12
    g = model.glm_summary().first()
    assert g.aic == pytest.approx(n * math.log(2 * math.pi * rss / n) + n + 2 * (p + 1)) and g.df_residual == n - p


def test_lead_time_folds_equal_refits(lead_time):
    model, (_, x, y, rows) = lead_time
    from hashlib import md5
    fold = np.array([int(md5(f"3|{r['X_CASE_KEY']}".encode()).hexdigest()[:8], 16) % 5 for r in rows])
    squares, absolutes, roots = [], [], []
    for k in range(5):
        away = y[fold == k] - x[fold == k] @ np.linalg.lstsq(x[fold != k], y[fold != k], rcond=None)[0]
        squares.append((away @ away, len(away)))
        absolutes.append(abs(away).sum())
        roots.append(math.sqrt(away @ away / len(away)) * len(away))
    got = model.cv_errors().first()
    assert (got.folds, got.rows) == (5, len(y))
    assert list(got[2:]) == pytest.approx([sum(s for s, _ in squares) / len(y), sum(roots) / len(y), sum(absolutes) / len(y)], rel=1e-7)


def test_upper_tail_of_the_f_test(spark):
    # With two numerator degrees of freedom the tail has a closed form.
    for f, free in ((0.5, 10), (3.0, 7), (12.0, 40)):
        assert md.upper_beta(spark, free / (free + 2 * f), free / 2, 1) == pytest.approx((1 + 2 * f / free) ** (-free / 2))


def newton(x, y, steps=25):
    spread = np.where(x.std(0) > 0, x.std(0), 1)
    z = (x - np.where(x.std(0) > 0, x.mean(0), 0)) / spread
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-z @ beta))
        beta += np.linalg.pinv(z.T @ (z * (p * (1 - p))[:, None])) @ (z.T @ (y - p))
    return 1 / (1 + np.exp(-z @ beta))


def test_early_payment_fit(early_payment):
    model, (names, x, y, rows) = early_payment
    p = newton(x, y)
    s = model.fit_summary().first()
    deviance = -2 * np.log(np.where(y == 1, p, 1 - p)).sum()
    share = y.mean()
    assert s.n == len(y) and s.deviance == pytest.approx(deviance, rel=1e-6) and s.deviance <= s.null_deviance
    assert s.null_deviance == pytest.approx(-2 * len(y) * (share * math.log(share) + (1 - share) * math.log(1 - share)))
    assert s.aic == pytest.approx(s.deviance + 2 * s.parameters) and model.fit.summary["converged"]
    scores = model.scores().where("prob is not null").collect()
    assert sorted(r.prob for r in scores) == pytest.approx(sorted(p), abs=1e-5)
    right = sum(abs(r.isearly - r.prob) < 0.5 for r in scores) / len(scores)
    assert abs(model.cv_accuracy().first().cv_accuracy - right) < 0.05


def test_levels_with_one_outcome_are_named(early_payment):
    model, (_, _, y, rows) = early_payment
    got = {(r.term, r.level): r for r in ep.level_check(model.features).collect()}
    for term in ("BUKRS", "SHKZG", "dayofweek"):
        levels = {r[term] for r in rows}
        assert levels == {level for t, level in got if t == term}
        assert [level for level in levels if got[term, level].baseline] == [min(levels)]
        for level in levels:
            outcomes = [v for r, v in zip(rows, y) if r[term] == level]
            r = got[term, level]
            assert (r.rows, r.early, r.one_outcome) == (len(outcomes), sum(outcomes), len(set(outcomes)) == 1)


def test_open_items_are_forecast_by_the_stored_model(spark, lead_time):
    folder = data_dir("sf0.01")
    got = jobs.open_item_delivery_forecast(spark, folder).collect()
    creates, received = jobs.case_create_events(spark, folder), jobs.first_receipts(spark, folder)
    waiting = creates.join(received, ["X_CASE_KEY", "EBELN", "EBELP"], "left_anti")
    assert {r.X_CASE_KEY for r in got} == {r.X_CASE_KEY for r in waiting.collect()} and len(got) >= waiting.count() > 0
    model, (names, *_) = lead_time
    b = dict(zip([md.INTERCEPT, *model.design.terms], model.fit.estimates))
    price = {(r.EBELN, r.EBELP): r.NETPR for r in spark.read.parquet(f"{folder}/ekpo.parquet").collect()}
    for r in got:
        company = "CompanyCode0" if r.BUKRS in DELIVERY_RARE_COMPANIES else r.BUKRS
        category = -1 if r.PSTYP in MERGED_ITEM_CATEGORIES else r.PSTYP
        net = price.get((r.EBELN, r.EBELP))
        if None in (company, category, net, r.createtime):
            assert r.predicted_log is None
            continue
        known = {f"BUKRS{company}", f"PSTYP{category}", f"month{r.createtime.month}", f"dayofweek{r.createtime:%A}"}
        want = b[md.INTERCEPT] + sum(b.get(t, 0) for t in known) + b["hasreq"] * (r.ERNAM is not None) \
            + b["log1p_change"] * math.log1p(r.change) + b["log1p_NETPR"] * math.log1p(net)
        if r.predicted_log is None:
            assert company not in model.design.levels["BUKRS"] or category not in model.design.levels["PSTYP"] or r.createtime.month not in model.design.levels["month"]
        else:
            assert r.predicted_log == pytest.approx(want, abs=1e-8) and r.predicted_days == pytest.approx(math.expm1(want))
            assert abs((r.expected_date - r.createtime.date()).days - r.predicted_days) <= 1


def test_open_lines_do_not_move_the_payment_forecast(spark, small_dir):
    got = jobs.open_invoice_payment_forecast(spark, small_dir)
    mart = jobs.payment_mart_build(spark, small_dir)
    assert got.count() == mart.where("paytime is null and year(invoicetime) > 2020").count() > 0
    assert got.where("prob <= 0 or prob >= 1").isEmpty()


def test_stored_model_and_unseen_rows(spark):
    spec = md.ModelSpec("y", [("c", False), ("m", True)], {"x": lambda: F.col("x")})
    model = md.Model({"c": ["a", "b"], "m": [2, 10]}, 1.0, {"cb": 2.0, "x": 0.5})
    path = new_run_dir(spark, "model") + "/model.json"
    model.save(spark, path)
    loaded = md.Model.load(spark, path)
    assert loaded == model and json.loads(spark.read.text(path).first()[0])["intercept"] == 1.0
    rows = [("a", 2, 1.0), ("b", 10, 2.0), ("z", 2, 1.0), ("a", 3, 1.0), (None, 2, 1.0), ("a", 2, None)]
    frame = spark.createDataFrame(rows, "c string, m int, x double")
    assert [r[0] for r in frame.select(loaded.linear_predictor(spec)).collect()] == [1.5, 4.0, None, None, None, None]
    with pytest.raises(FileNotFoundError):
        md.Model.load(spark, path + "-missing")
