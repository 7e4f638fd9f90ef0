"""Jobs without an SQL statement: checked against brute force, planted
structure, held-out accuracy or stated error bounds."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake import jobs
from cartlake.operators import graph
from cartlake.operators.relational import Sort, first_per_key


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    # A made-up graph: a long chain, a star, and random small pieces.
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, j) for j in range(501, 540)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src long, dst long").repartition(5)
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == union_find_components(edges)


def test_co_purchase_components_match_union_find(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    pairs = [(r.product_a, r.product_b) for r in jobs.product_co_purchase_pairs(spark, base).collect()]
    expected = union_find_components(pairs)
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.product_id: (r.component_id, r.component_size) for r in jobs.co_purchase_components(spark, base).collect()}
    assert got == {n: (c, sizes[c]) for n, c in expected.items()}


def test_first_per_key_matches_row_number(spark):
    rng = random.Random(5)
    rows = [(("hot" if rng.random() < 0.4 else f"k{rng.randrange(50)}"), rng.choice([None, rng.randrange(5)]),
             rng.choice([None, "a", "b", "c"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, d int, t string, i long").repartition(7)
    got = first_per_key(df, ["k"], [Sort("d", descending=True), Sort("t"), Sort("i")]).collect()
    expected = {}
    for k, d, t, i in rows:
        key = (d is None, -(d or 0), t is None, t or "", i)
        if k not in expected or key < expected[k][0]:
            expected[k] = (key, (k, d, t, i))
    assert sorted(tuple(r) for r in got) == sorted(v[1] for v in expected.values())


def _fct(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, order_id long, order_date date, net_order_total double")


def test_repeat_purchase_model_beats_chance_on_held_out_days(spark, data_root):
    out = jobs.repeat_purchase_model(spark, os.path.join(data_root, "sf0.01"))
    rows = out.collect()
    assert rows and rows[0].holdout_auc > 0.6
    assert all(0.0 <= r.p_repeat <= 1.0 for r in rows)
    assert len({r.customer_id for r in rows}) == len(rows)


def test_sample_is_reproducible_and_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    a = jobs.sample_orders_for_audit(spark, base, fraction=0.05, seed=4)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:  # however the files are split
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        b = jobs.sample_orders_for_audit(spark, base, fraction=0.05, seed=4)
        assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    fct = jobs.fct_orders(spark, base).select(*a.columns)
    n = fct.count()
    assert abs(len(rows_a) - 0.05 * n) <= 4 * math.sqrt(0.05 * n * 0.95) + 1
    assert a.exceptAll(fct).count() == 0


def test_approximate_distinct_and_quantiles_by_month(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = {r.month_start: r.active_customers for r in jobs.monthly_active_customers(spark, base).collect()}
    for r in jobs.approx_distinct_customers_by_month(spark, base).collect():
        assert abs(r.approx_customers - exact[r.month_start]) <= 0.05 * exact[r.month_start]
    fct = jobs.fct_orders(spark, base).where("order_date is not null and net_order_total is not null") \
        .withColumn("m", F.trunc("order_date", "month")).select("m", "net_order_total").collect()
    values = {}
    for r in fct:
        values.setdefault(r.m, []).append(r.net_order_total)
    for q in jobs.approx_order_value_quantiles(spark, base).collect():
        vals = values[q.month_start]
        n = len(vals)
        assert q.order_rows == n
        for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            below = sum(1 for x in vals if x < v)
            assert v in vals and abs(below - p * n) <= 0.01 * n + 1


def test_hot_key_join_equals_plain_join(spark):
    from cartlake.operators.skew import hot_keys, join_dimension
    rng = random.Random(2)
    # Made-up facts: key 1 holds about a third of the rows; some keys are NULL or unknown.
    facts = [(i, 1 if rng.random() < 0.33 else rng.choice([None, 2, 3, 4, 99])) for i in range(3000)]
    f = spark.createDataFrame(facts, "id long, k long").repartition(4)
    d = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k long, name string")
    hot = hot_keys(f.select("k"), share=0.25)
    assert [r.k for r in hot.collect()] == [1]
    for how in ("left", "inner"):
        got = join_dimension(f, d, ["k"], hot, how)
        plain = f.join(d, ["k"], how)
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_hot_key_of_identical_copies_is_spread(spark):
    from cartlake.operators.skew import hot_keys, join_dimension
    # Made-up facts: one row copied many times makes its key hot.
    facts = [(1, "same")] * 2000 + [(k, "other") for k in range(2, 200)]
    f = spark.createDataFrame(facts, "k long, v string").repartition(4)
    d = spark.createDataFrame([(k, f"n{k}") for k in range(1, 200)], "k long, name string")
    hot = hot_keys(f.select("k"), share=0.1)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = join_dimension(f, d, ["k"], hot, "left", buckets=8)
        assert joined.exceptAll(f.join(d, ["k"], "left")).count() == 0
        per_task = joined.where("k = 1").groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(per_task) > 1
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_big_baskets_pair_like_small_ones(spark):
    from cartlake.operators.baskets import basket_pairs
    # Made-up baskets: one with 60 members (big for this test), several small ones.
    members = [(1, p) for p in range(60)] + [(o, p) for o in range(2, 40) for p in range(o % 5 + 1)]
    df = spark.createDataFrame(members, "order_id long, product_id long")
    got = basket_pairs(df, big_basket=10, buckets=4)
    expected = [(o, a, b) for o, a in members for o2, b in members if o == o2 and a < b]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
