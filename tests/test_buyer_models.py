"""Recommendations on buyers of two kinds, and lifetime value on simulated ones."""

import datetime as dt
import random

import numpy as np
import pytest

from cartlake.plans import lifetime_value, recommendations

DAY = dt.date(2026, 1, 1)


def test_buyers_get_new_products_of_their_kind(spark):
    # Made-up purchases: even buyers buy products 0 to 29, odd ones 100 to 129; all buy in random order.
    rng = random.Random(2)
    rows = [(b, p + 100 * (b % 2), rng.randint(1, 3), DAY + dt.timedelta(days=day))
            for b in range(120) for day, p in enumerate(rng.sample(range(30), 18))]
    bought = spark.createDataFrame(rows, "customer_id long, product_id long, orders long, first_date date")
    catalogue = spark.createDataFrame([(p,) for k in (0, 100) for p in range(k, k + 30)], "product_id long")
    buyers = spark.createDataFrame([(b,) for b in [*range(120), 120, 3]], "customer_id long")
    got = recommendations.recommend(bought, buyers, catalogue, 10).collect()
    held = {(r[0], r[1]) for r in rows}
    assert not held & {(r.customer_id, r.product_id) for r in got}
    own_kind = [r.product_id // 100 == r.customer_id % 2 for r in got if r.customer_id < 120]
    assert len(own_kind) == 1200 and np.mean(own_kind) > 0.95
    popular = sorted((r["rank"], r.product_id) for r in got if r.customer_id == 120)
    assert [rank for rank, _ in popular] == list(range(1, 11))
    hits, most_sold_hits = recommendations.hit_rates(bought, catalogue, 5)
    assert hits > most_sold_hits
    few = recommendations.recommend(bought, buyers, catalogue.where("product_id < 3"), 10)
    assert few.count() == few.select("customer_id", "product_id").distinct().count() <= 121 * 3
    assert recommendations.recommend(bought.limit(0), buyers.limit(0), catalogue).count() == 0


def simulated(model, buyers, weeks, rng):
    """Weeks of each buyer's order days after the first, until they drop out."""
    rates, leave = rng.gamma(model.r, 1 / model.alpha, buyers), rng.beta(model.a, model.b, buyers)
    for rate, chance in zip(rates, leave, strict=True):
        at, days = 0.0, []
        while (at := at + rng.exponential(1 / rate)) <= weeks:
            days.append(at)
            if rng.random() < chance:
                break
        yield days


def test_model_foretells_simulated_buyers():
    rng = np.random.default_rng(4)
    true = lifetime_value.BuyingModel(0.9, 6.0, 0.8, 3.5)
    days = list(simulated(true, 20_000, 130, rng))
    age = np.full(len(days), 78.0)
    before = [[d for d in x if d <= 78] for x in days]
    repeats, last = np.array([float(len(x)) for x in before]), np.array([x[-1] if x else 0.0 for x in before])
    model = lifetime_value.fit_buying_model(repeats, last, age, np.ones(len(days)))
    later = np.array([len(x) for x in days]) - repeats
    for some in (repeats >= 0, repeats == 0, repeats > 4, last > 70):
        assert model.expected(repeats, last, age, 52.0)[some].sum() == pytest.approx(later[some].sum(), rel=0.12)
    chances = model.alive(repeats, last, age)
    assert chances.min() >= 0 and chances.max() <= 1
    busy = np.array([[3000.0], [156.0], [156.0]])  # a buyer with thousands of orders, the last one just now
    assert model.alive(*busy)[0] > 0.99 and 800 < model.expected(*busy, 52.0)[0] < 1000


def test_value_of_few_buyers(spark):
    rows = [(1, DAY + dt.timedelta(days=20 * i), 50.0) for i in range(30)] + [(2, DAY, 10.0), (3, None, 5.0), (4, DAY, None)]
    fct = spark.createDataFrame(rows, "customer_id long, order_date date, net_order_total double")
    got = {r.customer_id: r for r in lifetime_value.customer_lifetime_value(fct).collect()}
    assert got.keys() == {1, 2, 4} and got[1].order_days == 30
    assert got[1].expected_spend > got[2].expected_spend >= 0 and np.isfinite(got[1].expected_spend)
    assert lifetime_value.customer_lifetime_value(fct.limit(0)).count() == 0
