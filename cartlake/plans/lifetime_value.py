"""Each buyer's expected spend over the next year, from their order days.

Buyers order at rates of their own and may drop out after any repeat order day; rates
and drop-out chances vary between buyers (the beta-geometric / negative binomial
model of repeat buying).  Its four parameters are fitted by likelihood to what is
left of every buyer: repeat order days, weeks up to the last one and weeks up to
now.  Buyers with equal figures are one row, so the table to fit is bounded by the
calendar and not by the number of buyers.

A buyer's spend a day is drawn towards the mean of all, the more the fewer order
days they have.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.money import exact_sum
from cartlake.session import cut_lineage

YEAR_WEEKS = 365.25 / 7
PRIOR_DAYS = 3.0
"""Order days of mean spend that every buyer is taken to have besides their own."""


@dataclass
class BuyingModel:
    """Gamma-distributed order rates (``r``, ``alpha``) and beta-distributed drop-out chances (``a``, ``b``)."""

    r: float
    alpha: float
    a: float
    b: float

    def alive(self, repeats: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
        """The chance that a buyer hasn't dropped out."""
        odds = np.where(repeats > 0, self.a / (self.b + np.maximum(repeats, 1) - 1) * np.exp(
            (self.r + repeats) * np.log((self.alpha + age) / (self.alpha + last))), 0.0)
        return 1 / (1 + odds)

    def expected(self, repeats: np.ndarray, last: np.ndarray, age: np.ndarray, weeks: float) -> np.ndarray:
        """Order days to expect in the next ``weeks``."""
        z = weeks / (self.alpha + age + weeks)
        c = self.a + self.b + repeats - 1
        term, total = np.ones_like(z), np.ones_like(z)
        for n in range(1000):  # Gauss's series, in its form with small terms
            term = term * (self.a + self.b - 1 - self.r + n) * (self.a - 1 + n) / ((c + n) * (n + 1)) * z
            total = total + term
            if np.abs(term).max(initial=0) < 1e-12:
                break
        return np.maximum(0, c / (self.a - 1) * (1 - (1 - z) ** (self.a - 1) * total)) * self.alive(repeats, last, age)


def log_likelihood(model: BuyingModel, repeats: np.ndarray, last: np.ndarray, age: np.ndarray, buyers: np.ndarray) -> float:
    r, alpha, a, b = model.r, model.alpha, model.a, model.b
    counts, at = np.unique(repeats, return_inverse=True)
    orders = np.array([lgamma(r + x) - lgamma(r) + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
                       for x in counts])[at] + r * np.log(alpha)
    alive = -(r + repeats) * np.log(alpha + age)
    gone = np.log(a) - np.log(b + np.maximum(repeats, 1) - 1) - (r + repeats) * np.log(alpha + last)
    return float((buyers * (orders + np.where(repeats > 0, np.logaddexp(alive, gone), alive))).sum())


def fit_buying_model(repeats: np.ndarray, last: np.ndarray, age: np.ndarray, buyers: np.ndarray, steps: int = 400) -> BuyingModel:
    """The most likely model: a downhill simplex over the parameters' logarithms."""
    def cost(x: np.ndarray) -> float:
        if np.abs(x).max() > 12:
            return np.inf
        return -log_likelihood(BuyingModel(*np.exp(x)), repeats, last, age, buyers)

    start = np.log([0.8, 10.0, 0.6, 3.0])
    points = [start, *(start + step for step in np.eye(4))]
    costs = [cost(p) for p in points]
    for _ in range(steps):
        order = np.argsort(costs)
        points, costs = [points[i] for i in order], [costs[i] for i in order]
        if costs[-1] - costs[0] < 1e-7 * abs(costs[0]):
            break
        centre = np.mean(points[:-1], axis=0)
        tried = {k: centre + k * (points[-1] - centre) for k in (-1.0, -2.0, 0.5)}
        mirrored = cost(tried[-1.0])
        k = -2.0 if mirrored < costs[0] else -1.0 if mirrored < costs[-2] else 0.5
        new = mirrored if k == -1.0 else cost(tried[k])
        if k == -2.0 and new > mirrored:
            k, new = -1.0, mirrored
        if new < costs[-1]:
            points[-1], costs[-1] = tried[k], new
        else:
            points = [points[0], *((p + points[0]) / 2 for p in points[1:])]
            costs = [costs[0], *(cost(p) for p in points[1:])]
    return BuyingModel(*np.exp(points[int(np.argmin(costs))]))


def buyer_summaries(fct: DataFrame, until: dt.date) -> DataFrame:
    """Per buyer up to a date: order days, weeks to the last one and to the date, and net spend."""
    days = fct.where(F.col("order_date") <= F.lit(until)).groupBy("customer_id", "order_date").agg(
        exact_sum("net_order_total").alias("spend"))
    return days.groupBy("customer_id").agg(
        F.count("*").alias("order_days"), F.max("order_date").alias("last_order_date"),
        F.floor(F.datediff(F.max("order_date"), F.min("order_date")) / 7).cast("double").alias("last_week"),
        F.floor(F.datediff(F.lit(until), F.min("order_date")) / 7).cast("double").alias("age_weeks"),
        F.coalesce(exact_sum("spend"), F.lit(0.0)).alias("spend"))


def predict_spend(summaries: DataFrame, weeks: float) -> DataFrame:
    """``summaries`` with ``p_active``, ``expected_order_days`` and ``expected_spend`` over the next ``weeks``."""
    groups = summaries.groupBy((F.col("order_days") - 1).alias("repeats"), "last_week", "age_weeks").agg(F.count("*").alias("n")).toPandas()
    model = fit_buying_model(*(groups[c].to_numpy(float) for c in groups.columns))
    totals = summaries.agg(F.sum("spend").alias("spend"), F.sum("order_days").alias("days")).first()
    mean = (totals.spend or 0.0) / max(1, totals.days or 0)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            history = (b["order_days"].to_numpy(float) - 1, b["last_week"].to_numpy(), b["age_weeks"].to_numpy())
            b["p_active"] = model.alive(*history)
            b["expected_order_days"] = model.expected(*history, weeks)
            b["expected_spend"] = b["expected_order_days"] * (b["spend"] + PRIOR_DAYS * mean) / (b["order_days"] + PRIOR_DAYS)
            yield b

    names = ["p_active", "expected_order_days", "expected_spend"]
    return summaries.mapInPandas(predict, summaries.select("*", *[F.lit(0.0).alias(n) for n in names]).schema)


def backtest(fct: DataFrame, last: dt.date, days: int = 182) -> tuple[float | None, float | None]:
    """Mean absolute error of a buyer's predicted spend in the last ``days``, learned from before, and that
    of going on at the buyer's earlier rate."""
    cut = last - dt.timedelta(days=days)
    known = cut_lineage(buyer_summaries(fct, cut))
    if known.isEmpty():
        return None, None
    later = fct.where((F.col("order_date") > F.lit(cut)) & (F.col("order_date") <= F.lit(last))).groupBy("customer_id").agg(
        exact_sum("net_order_total").alias("actual"))
    weeks = days / 7
    as_before = F.col("spend") / F.greatest(F.col("age_weeks"), F.lit(1.0)) * weeks
    actual = F.coalesce("actual", F.lit(0.0))
    return tuple(predict_spend(known, weeks).join(later, "customer_id", "left").agg(
        F.avg(F.abs(F.col("expected_spend") - actual)), F.avg(F.abs(as_before - actual))).first())


def customer_lifetime_value(fct: DataFrame) -> DataFrame:
    """Every buyer's expected net spend in the 12 months after the last order day of all.

    ``backtest_error`` is the mean absolute error, in money a buyer, of the same
    prediction for the last half-year; ``as_before_error`` that of a buyer's
    earlier rate going on.  Buyers without a dated order have no row.
    """
    fct = cut_lineage(fct.where("order_date is not null").select("customer_id", "order_date", "net_order_total"))
    last = fct.agg(F.max("order_date")).first()[0]
    columns = ["customer_id", "order_days", "last_order_date", "p_active", "expected_order_days", "expected_spend"]
    if last is None:
        return fct.sparkSession.createDataFrame([], "customer_id long, order_days long, last_order_date date, p_active double, "
                                                    "expected_order_days double, expected_spend double, backtest_error double, "
                                                    "as_before_error double")
    error, as_before = backtest(fct, last)
    return predict_spend(cut_lineage(buyer_summaries(fct, last)), YEAR_WEEKS).select(
        *columns, F.lit(error).cast("double").alias("backtest_error"), F.lit(as_before).cast("double").alias("as_before_error"))
