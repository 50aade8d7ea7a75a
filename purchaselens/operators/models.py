"""Model frames, design matrices, least-squares and logistic fits, and cross-validation.

A model is described by a :class:`ModelSpec`: a label, categorical terms
(baseline-coded against their first level) and numeric terms given as column
expressions. The frame of a model stays narrow: one column per term, with a
level's number instead of its dummies. Tasks turn each Arrow batch of it into a
matrix and send back one set of sums, so nothing but p x p results reaches the
Spark driver, p being the number of coefficients.

Least squares needs one pass: the sums of all folds together give the fit, and
those without one fold give that fold's refit. The logistic model takes Newton
steps, and each pass over the frame serves the fit and all its refits at once.
Terms that are constant, or repeat earlier ones, get no estimate.

A fitted model is stored as JSON with its terms and levels (:class:`Model`) and
scores rows it has never seen with one column expression.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.session import read_text, write_text

INTERCEPT = "(Intercept)"
#: Number of the fit on all rows; that of a refit is the fold it leaves out.
WHOLE = -1


@dataclass
class ModelSpec:
    """Label, categorical terms and numeric terms of a model with intercept.

    ``categorical`` lists (column, numeric_order): levels sort as numbers
    when ``numeric_order`` is true, else as text; the first level is the
    baseline. ``numeric`` maps a term name to a function building its column.
    Terms are tested for aliasing in the order: categorical and numeric
    terms as listed in ``order`` (names of either kind), defaulting to
    categorical first.
    """

    label: str
    categorical: Sequence[tuple[str, bool]]
    numeric: Mapping[str, Callable[[], Column]]
    order: Sequence[str] = field(default_factory=list)

    def term_order(self) -> list[str]:
        names = list(self.order) or [c for c, _ in self.categorical] + list(self.numeric)
        return names

    def source_complete(self) -> Column:
        """True when the label and every term of the row are non-null."""
        cond = F.col(self.label).isNotNull()
        for c, _ in self.categorical:
            cond = cond & F.col(c).isNotNull()
        for build in self.numeric.values():
            cond = cond & build().isNotNull()
        return cond


@dataclass
class Design:
    """The terms of a model on a given set of rows, and how its matrix is laid out.

    ``columns`` pairs every column of the model frame with its number of dummies
    (0 for a numeric term). Numeric terms enter the matrix minus ``shift`` and
    divided by ``scale``, which keeps the sums exact for years and large amounts.
    """

    levels: dict[str, list]
    columns: list[tuple[str, int]]
    terms: list[str]
    shift: np.ndarray
    scale: np.ndarray

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """One row per row of the batch: 1, then every term."""
        x, at = np.zeros((batch.num_rows, len(self.terms) + 1)), 1
        x[:, 0] = 1
        for name, dummies in self.columns:
            values = batch.column(name).to_numpy(zero_copy_only=False)
            if dummies:
                rows = np.flatnonzero(values)
                x[rows, at + values[rows] - 1] = 1
            elif dummies == 0:
                x[:, at] = (values - self.shift[at]) / self.scale[at]
            at += max(dummies, 0) if dummies else 1
        return x

    def unscaled(self) -> np.ndarray:
        """The matrix that turns coefficients of scaled terms into those of the terms themselves."""
        back = np.diag(1 / self.scale)
        back[0] -= self.shift / self.scale
        back[0, 0] = 1
        return back


def numeric_design(frame: DataFrame, terms: Sequence[str]) -> Design:
    """The design of a frame whose terms are all numeric columns."""
    return _design({}, [(t, 0) for t in terms], list(terms), frame.agg(*_spread({t: F.col(t) for t in terms})).first())


def _spread(numeric: Mapping[str, Column]) -> list[Column]:
    return [x for i, c in enumerate(numeric.values())
            for x in (F.avg(c).alias(f"_mean{i}"), F.stddev_pop(c).alias(f"_spread{i}"))] or [F.lit(0)]


def _design(levels: dict[str, list], columns: list[tuple[str, int]], terms: list[str], spread) -> Design:
    shift, scale, at, number = np.zeros(len(terms) + 1), np.ones(len(terms) + 1), 1, 0
    for _, dummies in columns:
        if dummies == 0:
            shift[at], scale[at] = spread[f"_mean{number}"] or 0.0, spread[f"_spread{number}"] or 1.0
            number += 1
        at += max(dummies, 0) if dummies else 1
    return Design(levels, columns, terms, shift, scale)


def build_design(spec: ModelSpec, used: DataFrame) -> Design:
    """Collect the levels present in the used rows and the spread of the numeric terms, in one aggregation.

    The number of levels is bounded by the column's domain, not the rows.
    """
    order, categorical = spec.term_order(), dict(spec.categorical)
    row = used.agg(*[F.collect_set(c).alias(c) for c in categorical],
                   *_spread({t: spec.numeric[t]() for t in order if t not in categorical})).first()
    levels = {c: sorted(row[c], key=(float if by_number else str)) for c, by_number in spec.categorical}
    columns, terms = [], []
    for name in order:
        if name in categorical:
            # A term with one level has no dummies, and -1 says that it is not numeric.
            columns.append((name, len(levels[name]) - 1 or -1))
            terms += [f"{name}{level}" for level in levels[name][1:]]
        else:
            columns.append((name, 0))
            terms.append(name)
    return _design(levels, columns, terms, row)


def term_columns(spec: ModelSpec, design: Design) -> dict[str, Column]:
    """Every term as a column of its own, dummies included."""
    dummies = {f"{c}{level}": (F.col(c) == F.lit(level)).cast("double") for c, found in design.levels.items() for level in found[1:]}
    return {t: dummies[t] if t in dummies else spec.numeric[t]().cast("double") for t in design.terms}


def level_number(column: str, levels: Sequence) -> Column:
    """The place of a column's value among the levels, from 0; null for any other value."""
    return F.element_at(F.create_map(*[x for i, level in enumerate(levels) for x in (F.lit(level), F.lit(i))]), F.col(column))


def estimable(gram_x: np.ndarray, constant: float = 1e-12, tol: float = 1e-7) -> list[int]:
    """Indices of columns of X (intercept first) that are not constant or aliased with earlier ones.

    Columns are centred first: a year is nearly parallel to the intercept, which
    would hide that another column only repeats it. A column is constant when
    centring leaves no more than ``constant`` of its squared length, and aliased
    when the kept earlier columns explain all but ``tol`` of what is left.
    """
    rows = gram_x[0, 0]
    if rows <= 0:
        return []
    centred = gram_x - np.outer(gram_x[0], gram_x[0]) / rows
    keep: list[int] = []
    for j in range(1, len(gram_x)):
        if centred[j, j] <= constant * gram_x[j, j]:
            continue
        scale = np.sqrt(np.diag(centred)[[*keep, j]])
        related = centred[np.ix_([*keep, j], [*keep, j])] / np.outer(scale, scale)
        explained = related[-1, :-1] @ np.linalg.lstsq(related[:-1, :-1], related[:-1, -1], rcond=None)[0] if keep else 0.0
        if 1 - explained > tol:
            keep.append(j)
    return [0, *keep]


@dataclass
class Fit:
    """Coefficients of one fitted model, intercept first; terms without an estimate hold NaN."""

    estimates: np.ndarray
    std_errors: np.ndarray
    summary: dict

    @property
    def intercept(self) -> float:
        return float(self.estimates[0])

    @property
    def coefficients(self) -> list[float]:
        return self.estimates[1:].tolist()

    @property
    def parameters(self) -> int:
        """Estimated coefficients, intercept included."""
        return int((~np.isnan(self.estimates)).sum())


def _finish(design: Design, keep: list[int], beta: np.ndarray, covariance: np.ndarray, summary: dict) -> Fit:
    """The fit in terms of the unscaled columns, from the estimates of the kept scaled ones."""
    back = design.unscaled()[np.ix_(keep, keep)]
    estimates, errors = np.full((2, len(design.terms) + 1), np.nan)
    estimates[keep] = back @ beta
    errors[keep] = np.sqrt(np.maximum(np.diag(back @ covariance @ back.T), 0))
    return Fit(estimates, errors, summary)


def _inverse(h: np.ndarray) -> np.ndarray:
    """Inverse of a sum of squares, after scaling its columns to one length."""
    length = np.sqrt(np.where(np.diag(h) > 0, np.diag(h), 1))
    return np.linalg.pinv(h / np.outer(length, length), rcond=1e-13, hermitian=True) / np.outer(length, length)


def _summed(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Add up, over all tasks, the flat arrays that ``run`` makes of a task's batches, one for each number."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, values in run(batches).items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), number, np.int32)), pa.array(np.arange(len(values), dtype=np.int32)),
                                              pa.array(values, pa.float64())], ["number", "cell", "value"])

    found = frame.mapInArrow(cells, "number int, cell int, value double").groupBy("number", "cell").agg(F.sum("value").alias("value")).toArrow()
    number, cell, value = (found.column(c).to_numpy() for c in ("number", "cell", "value"))
    return {int(k): value[number == k][np.argsort(cell[number == k])] for k in np.unique(number)}


def fold_sums(frame: DataFrame, design: Design) -> dict[int, np.ndarray]:
    """Per fold, the matrix [1, X, y]'[1, X, y]."""
    size = len(design.terms) + 2

    def run(batches):
        held = {}
        for batch in batches:
            rows = np.column_stack([design.matrix(batch), batch.column("_label").to_numpy()])
            fold = batch.column("_fold").to_numpy()
            for k in np.unique(fold):
                held[k] = held.get(k, 0) + (rows[fold == k].T @ rows[fold == k]).ravel()
        return held

    return {k: v.reshape(size, size) for k, v in _summed(frame, run).items()}


def solve_least_squares(design: Design, sums: np.ndarray) -> Fit:
    """Ordinary least squares with intercept from the sums of its rows."""
    n, keep = sums[0, 0], estimable(sums[:-1, :-1])
    if not keep:
        return Fit(np.full(len(sums) - 1, np.nan), np.full(len(sums) - 1, np.nan), {"n": 0, "rss": 0.0, "tss": 0.0, "df_residual": 0})
    centred = sums - np.outer(sums[0], sums[0]) / n
    inner = keep[1:]
    slopes = _inverse(centred[np.ix_(inner, inner)]) @ centred[inner, -1]
    rss = max(0.0, centred[-1, -1] - slopes @ centred[inner, -1])
    beta = np.append((sums[0, -1] - sums[0, inner] @ slopes) / n, slopes)
    free = int(n) - len(keep)
    spread = _inverse(sums[np.ix_(keep, keep)]) * (rss / free if free > 0 else np.nan)
    return _finish(design, keep, beta, spread, {"n": int(n), "rss": float(rss), "tss": float(centred[-1, -1]), "df_residual": free})


def fit_logistic_models(frame: DataFrame, design: Design, sums: Mapping[int, np.ndarray], numbers: Sequence[int],
                        max_iter: int = 40, tol: float = 1e-9) -> dict[int, Fit]:
    """Unpenalised logistic fits by Newton steps: ``WHOLE`` on all rows, any other number without that fold.

    The fit on all rows comes first and is where the others start, as they end
    close to it. Every pass over the frame serves all fits that still move. A fit has
    converged when its deviance changes by less than ``tol`` of itself, also where
    a level with one outcome has no finite estimate; a step that raises the
    deviance is halved.
    """
    total, size = sum(sums.values()), len(design.terms) + 1
    keep = {k: estimable((total - sums[k] if k in sums else total)[:-1, :-1]) for k in numbers}
    beta = {k: np.zeros(size) for k in numbers}
    before, last, done = {k: np.zeros(size) for k in numbers}, {k: math.inf for k in numbers}, {}
    first, later = [k for k in numbers if k == WHOLE], [k for k in numbers if k != WHOLE]

    def passed(open_fits: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        def run(batches):
            held = {}
            for batch in batches:
                x, y, fold = design.matrix(batch), batch.column("_label").to_numpy(), batch.column("_fold").to_numpy()
                for k, b in open_fits.items():
                    at = fold != k
                    eta = x[at] @ b
                    p = 1 / (1 + np.exp(-np.clip(eta, -700, 700)))
                    deviance = 2 * np.sum(np.logaddexp(0, eta) - y[at] * eta)
                    held[k] = held.get(k, 0) + np.concatenate(
                        [(x[at].T @ (x[at] * (p * (1 - p))[:, None])).ravel(), x[at].T @ (y[at] - p), [deviance]])
            return held
        return _summed(frame, run)

    for group in filter(None, (first, later)):
        if group is later and first:
            beta |= {k: np.where(np.isin(np.arange(size), keep[k]), beta[WHOLE], 0) for k in later}
        for step in range(1, max_iter + 1):
            found = passed({k: beta[k] for k in group if k not in done})
            for k, values in found.items():
                inner, deviance = keep[k], values[-1]
                if deviance > last[k] * (1 + 1e-12) and step < max_iter:
                    beta[k] = (beta[k] + before[k]) / 2
                    continue
                inverse = _inverse(values[:size * size].reshape(size, size)[np.ix_(inner, inner)])
                settled = abs(last[k] - deviance) <= tol * (deviance + 0.1)
                if settled or step == max_iter:
                    n, ones = int(round((total - sums[k] if k in sums else total)[0, 0])), (total - sums[k] if k in sums else total)[0, -1]
                    shares = [c * math.log(c / n) for c in (ones, n - ones) if c > 0]
                    done[k] = _finish(design, inner, beta[k][inner], inverse, {
                        "n": n, "deviance": float(deviance), "null_deviance": float(-2 * sum(shares)), "aic": float(deviance) + 2 * len(inner),
                        "df_residual": n - len(inner), "iterations": step, "converged": bool(settled)})
                    continue
                before[k], last[k] = beta[k].copy(), deviance
                beta[k][inner] += inverse @ values[size * size:-1][inner]
            if not found or set(group) <= set(done):
                break
    for k in set(numbers) - set(done):
        done[k] = Fit(beta[k] if k in found else np.full(size, np.nan), np.full(size, np.nan),
                      {"n": 0, "deviance": 0.0, "null_deviance": 0.0, "aic": math.nan, "df_residual": 0, "iterations": max_iter, "converged": False})
    return done


def fit_least_squares(frame: DataFrame, terms: Sequence[str]) -> Fit:
    """Ordinary least squares of ``_label`` on numeric columns, with intercept."""
    design = numeric_design(frame, terms)
    return solve_least_squares(design, sum(fold_sums(frame.withColumn("_fold", F.lit(0)), design).values()))


def fit_logistic(frame: DataFrame, terms: Sequence[str], **settings) -> Fit:
    """Logistic regression of a 0/1 ``_label`` on numeric columns, with intercept."""
    frame, design = frame.withColumn("_fold", F.lit(0)), numeric_design(frame, terms)
    return fit_logistic_models(frame, design, fold_sums(frame, design), [WHOLE], **settings)[WHOLE]


@dataclass
class Prepared:
    """A model frame ready for fitting: used rows with term columns and folds, persisted, and their sums per fold."""

    design: Design
    frame: DataFrame
    sums: dict[int, np.ndarray]

    @property
    def rows_used(self) -> int:
        return int(round(sum(s[0, 0] for s in self.sums.values())))

    def total(self) -> np.ndarray:
        size = len(self.design.terms) + 2
        return sum(self.sums.values()) if self.sums else np.zeros((size, size))


def prepare(spec: ModelSpec, df: DataFrame, fold: Column | None = None) -> Prepared:
    """Select the used rows, encode them and add up their sums per fold in one pass."""
    used = df.where(spec.source_complete())
    design = build_design(spec, used)
    categorical = dict(spec.categorical)
    columns = [(level_number(c, design.levels[c]) if design.levels[c] else F.lit(0)).alias(c) if c in categorical
               else spec.numeric[c]().cast("double").alias(c) for c, _ in design.columns]
    frame = used.select((fold if fold is not None else F.lit(0)).cast("int").alias("_fold"),
                        F.col(spec.label).cast("double").alias("_label"), *columns).persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(design, frame, fold_sums(frame, design))


def cross_validate(prepared: Prepared, refits: Mapping[int, Fit], response: Callable[[Column], Column],
                   costs: Mapping[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """Score each fold with the refit that left it out, and reduce each fold with each cost.

    ``costs`` maps a name to a function of (actual, predicted) columns that
    returns an aggregate expression, so any cost runs inside Spark. Returns
    one row per fold: fold, rows and one column per cost. A term without an
    estimate in a refit adds nothing there.
    """
    if not prepared.sums:
        raise ValueError("no rows to cross-validate")
    design = prepared.design
    back = np.linalg.inv(design.unscaled())
    scaled = {k: back @ np.nan_to_num(refits[k].estimates) for k in prepared.sums}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold, x = batch.column("_fold").to_numpy(), design.matrix(batch)
            eta = np.zeros(len(fold))
            for k in np.unique(fold):
                eta[fold == k] = x[fold == k] @ scaled[k]
            yield pa.RecordBatch.from_arrays([batch.column("_fold"), batch.column("_label"), pa.array(eta)], ["fold", "_label", "_eta"])

    scored = prepared.frame.mapInArrow(run, "fold int, _label double, _eta double").withColumn("_pred", response(F.col("_eta")))
    return scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"), *[cost(F.col("_label"), F.col("_pred")).alias(name) for name, cost in costs.items()])


def weighted_by_rows(per_fold: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Fold-size-weighted mean of each per-fold metric, with the number of folds and rows."""
    return per_fold.agg(F.count(F.lit(1)).cast("int").alias("folds"), F.sum("rows").alias("rows"),
                        *[(F.sum(F.col(m) * F.col("rows")) / F.sum("rows")).alias(m) for m in metrics])


@dataclass
class Model:
    """What it takes to score new rows: levels of the categorical terms, and coefficients by term.

    A term that is left out of ``coefficients`` has no estimate and adds nothing.
    """

    levels: dict[str, list]
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def of(cls, design: Design, fit: Fit) -> Model:
        return cls(design.levels, fit.intercept, {t: b for t, b in zip(design.terms, fit.coefficients) if not math.isnan(b)})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file; an existing file is never replaced."""
        write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        text = read_text(spark, path)
        if text is None:
            raise FileNotFoundError(path)
        return cls(**json.loads(text))

    def linear_predictor(self, spec: ModelSpec) -> Column:
        """Intercept plus every term times its coefficient; null if a term is null or a level was not seen in the fit."""
        out = F.lit(self.intercept)
        for column, levels in self.levels.items():
            pairs = [x for i, level in enumerate(levels)
                     for x in (F.lit(level), F.lit(self.coefficients.get(f"{column}{level}", 0.0) if i else 0.0))]
            out = out + (F.element_at(F.create_map(*pairs), F.col(column)) if levels else F.lit(None).cast("double"))
        for name, build in spec.numeric.items():
            # A term without an estimate still makes the prediction null where it is null itself.
            out = out + build().cast("double") * F.lit(self.coefficients.get(name, 0.0))
        return out


def logistic(eta: Column) -> Column:
    """Inverse logit, kept just inside 0 and 1 where doubles would round to them."""
    share = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return F.when(eta.isNotNull(), F.least(F.greatest(share, F.lit(1e-300)), F.lit(1 - 2.0 ** -53)))


def identity(eta: Column) -> Column:
    return eta


def upper_beta(spark: SparkSession, x: float, a: float, b: float) -> float:
    """The regularised incomplete beta function, from the mathematics library that Spark ships."""
    return float(spark.sparkContext._jvm.org.apache.commons.math3.special.Beta.regularizedBeta(float(x), float(a), float(b)))


def coefficient_rows(spark: SparkSession, design: Design, fit: Fit, student: bool) -> list[tuple]:
    """(term, estimate, std_error, statistic, p_value) for the intercept and every term; terms without an estimate are null.

    The two-sided p value comes from Student's t with the residual degrees of
    freedom, or from the standard normal.
    """
    rows, free = [], fit.summary["df_residual"]
    for term, estimate, error in zip([INTERCEPT, *design.terms], fit.estimates.tolist(), fit.std_errors.tolist()):
        if math.isnan(estimate):
            rows.append((term, None, None, None, None))
        elif not error > 0:
            rows.append((term, estimate, None if math.isnan(error) else error, None, None))
        else:
            z = estimate / error
            p = upper_beta(spark, free / (free + z * z), free / 2, 0.5) if student else math.erfc(abs(z) / math.sqrt(2))
            rows.append((term, estimate, error, z, p))
    return rows


# Costs of the held-out predictions, each an aggregate expression.
def cost_accuracy(actual: Column, predicted: Column) -> Column:
    """Share of rows predicted within 0.5 of the label (a score of exactly 0.5 is wrong)."""
    return F.avg((F.abs(actual - predicted) < 0.5).cast("double"))


def cost_mse(actual: Column, predicted: Column) -> Column:
    return F.avg(F.pow(predicted - actual, 2))


def cost_rmse(actual: Column, predicted: Column) -> Column:
    return F.sqrt(F.avg(F.pow(predicted - actual, 2)))


def cost_mae(actual: Column, predicted: Column) -> Column:
    return F.avg(F.abs(predicted - actual))
