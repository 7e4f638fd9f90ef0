import random

import pytest

from cartlake.llm.components import connected_components


def least_reachable(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if None not in (a, b) and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


@pytest.fixture()
def fixed_partitions(spark):
    """Shuffles keep all their partitions, so that tasks can be counted."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(name, before)


def test_components_of_chains_stars_and_odd_edges(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    edges += [(n, n + 1) for n in range(1000, 1040)] + [(2000, n) for n in range(2001, 2060)]
    edges += [(7, 7), (5000, 5000), (None, 3), (4, None), *edges[:20], *((b, a) for a, b in edges[:20])]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == least_reachable(edges)
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_few_edges_take_few_tasks(spark, fixed_partitions):
    """Each task of a shuffle leaves files, which outweigh the edges of small components."""
    context = spark.sparkContext
    edges = spark.createDataFrame([(10 * n, 10 * n + k) for n in range(20) for k in range(1, 6)], "src long, dst long")
    context.setJobGroup("few-edges", "components of few edges")
    try:
        connected_components(edges)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few-edges") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(tracker.getStageInfo(s).numCompletedTasks for s in stages if tracker.getStageInfo(s))
    assert 0 < tasks <= 8 * fixed_partitions
