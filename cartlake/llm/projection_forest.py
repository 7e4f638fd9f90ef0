"""Approximate nearest neighbours with a forest of random-projection trees.

A tree splits vectors at the median of their projection on the difference of two
of them, again and again, until a leaf is small.  Trees are built from a bounded
sample; every vector is then sent to its leaf of each tree.

A query descends all trees through one priority queue: next comes the branch, of
any tree, whose splitting plane is nearest.  It stops when the leaves visited
hold enough vectors.  Queries meet the vectors of their leaves in tasks, one
group per leaf, where exact distances rank them, and the best of all leaves are
merged.  A leaf with very many vectors is spread over several groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.storage import corpus_table, store

TREES = 12
LEAF_VECTORS = 24
"""Sampled vectors at which a branch is a leaf."""

FIT_VECTORS = 20_000
"""Vectors that the trees are built from, at most."""

VISIT_VECTORS = 12_000
"""Sampled vectors, over all trees, that a query's leaves hold before its search stops."""

GROUP_ROWS = 1024
"""Vectors, and queries, of a leaf that one task row compares; a leaf with more has several rows."""

NEIGHBOURS = 10


@dataclass
class Tree:
    """Nodes in arrays; a child below 0 is the leaf with number ``~child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaf_sizes: np.ndarray


def build_tree(vectors: np.ndarray, rng: np.random.Generator) -> Tree:
    """A tree over ``vectors``; vectors that no plane separates stay in one leaf."""
    normals, offsets, children, sizes = [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) > LEAF_VECTORS:
            for _ in range(5):
                one, other = vectors[rng.choice(rows, 2, replace=False)]
                normal = one - other
                if not (length := np.linalg.norm(normal)):
                    continue
                sides = vectors[rows] @ (normal / length)
                offset = np.median(sides)
                right = sides > offset
                if 0 < right.sum() < len(rows):
                    node = len(normals)
                    normals.append(normal / length)
                    offsets.append(offset)
                    children.append([0, 0])
                    children[node] = [grow(rows[~right]), grow(rows[right])]
                    return node
        sizes.append(len(rows))
        return ~(len(sizes) - 1)

    root = grow(np.arange(len(vectors)))
    if root < 0:  # a single leaf hangs below a plane that everything lies on one side of
        normals, offsets, children = [np.zeros(vectors.shape[1])], [0.0], [[root, root]]
    return Tree(np.array(normals), np.array(offsets), np.array(children), np.array(sizes))


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    at = np.zeros(len(vectors), np.int64)
    while len(inner := np.flatnonzero(at >= 0)):
        nodes = at[inner]
        right = np.einsum("ij,ij->i", vectors[inner], tree.normals[nodes]) > tree.offsets[nodes]
        at[inner] = tree.children[nodes, right.astype(np.int64)]
    return ~at


def visited_leaves(trees: list[Tree], vector: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """(tree, leaf) in the order of one queue over all trees, until they hold ``enough`` sampled vectors."""
    sides = [tree.normals @ vector - tree.offsets for tree in trees]
    queue = [(0.0, number, 0) for number in range(len(trees))]
    found, held = [], 0
    while queue and held < enough:
        distance, number, node = heapq.heappop(queue)
        tree = trees[number]
        while node >= 0:
            side = sides[number][node]
            near = int(side > 0)
            heapq.heappush(queue, (max(distance, abs(side)), number, int(tree.children[node, 1 - near])))
            node = int(tree.children[node, near])
        found.append((number, ~node))
        held += int(tree.leaf_sizes[~node])
    return list(dict.fromkeys(found))


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that take part: finite, not zero, of one length."""
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(
            F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("vector", lambda x: x != 0))


def fit_forest(vectors: DataFrame, trees: int = TREES, seed: int = 7) -> list[Tree]:
    """Trees over at most ``FIT_VECTORS`` of ``vectors``, chosen by a hash of the id.

    Equal vectors count once, so that a leaf of copies doesn't use up a query's search.
    """
    sample = vectors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(FIT_VECTORS).toArrow().column("vector")
    if not len(sample):
        return []
    matrix, rng = as_matrix(sample.combine_chunks()), np.random.default_rng(seed)
    matrix = matrix[np.sort(np.unique(matrix, axis=0, return_index=True)[1])]
    return [build_tree(matrix, rng) for _ in range(trees)]


def in_groups(rows: DataFrame, name: str) -> DataFrame:
    """(``leaf``, ``name``): the rows of each leaf in lists of about ``GROUP_ROWS`` at most.

    The place of a row in the stored table decides on its list, so that equal rows are spread too.
    """
    sizes = rows.groupBy("leaf").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
    return (rows.withColumn("at", F.xxhash64(F.monotonically_increasing_id())).join(sizes, "leaf")
            .groupBy("leaf", F.pmod("at", "groups").alias("part")).agg(F.collect_list("row").alias(name))
            .drop("part"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, forest: list[Tree], k: int = NEIGHBOURS,
                       enough: int = VISIT_VECTORS) -> DataFrame:
    """(``query_id``, ``rank``, ``id``, ``distance``): the ``k`` nearest found of each query, itself excluded.

    ``vectors`` and ``queries`` have ``id`` and ``vector``, as ``usable`` gives.
    Distances are Euclidean, in double precision; ties go to the smaller id.  A
    row that repeats an id takes part once, with its nearest vector.
    """
    sent = vectors.sparkSession.sparkContext.broadcast([vars(tree) for tree in forest])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(**tree) for tree in sent.value]
        for batch in batches:
            matrix = as_matrix(batch.column("vector"))
            for number, tree in enumerate(trees if len(matrix) else []):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves_of(tree, matrix) * len(trees) + number), *batch.columns], ["leaf", "id", "vector"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(**tree) for tree in sent.value]
        for batch in batches:
            leaves = [[leaf * len(trees) + number for number, leaf in visited_leaves(trees, vector, enough)]
                      for vector in (as_matrix(batch.column("vector")) if batch.num_rows else [])]
            yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.list_(pa.int64())), *batch.columns],
                                             ["leaves", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                ids = np.array([row["id"] for row in group["rows"]])
                matrix = np.array([row["vector"] for row in group["rows"]], np.float64)
                best = {"query_id": [], "id": [], "distance": []}
                for query in group["queries"]:
                    apart = np.sqrt(((matrix - np.array(query["vector"], np.float64)) ** 2).sum(axis=1))
                    apart[ids == query["id"]] = np.inf
                    order = np.lexsort((ids, apart))
                    unique = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
                    unique = unique[np.isfinite(apart[unique])]
                    best["query_id"] += [query["id"]] * len(unique)
                    best["id"] += ids[unique].tolist()
                    best["distance"] += apart[unique].tolist()
                yield pa.RecordBatch.from_pydict(best, pa.schema(
                    [("query_id", pa.int64()), ("id", pa.int64()), ("distance", pa.float64())]))

    kind = vectors.schema["vector"].dataType.simpleString()
    indexed = store(vectors.mapInArrow(index, f"leaf long, id long, vector {kind}"), "forest-index")
    routed = queries.mapInArrow(route, f"leaves array<long>, id long, vector {kind}")
    asked = store(routed.select(F.explode("leaves").alias("leaf"), F.struct("id", "vector").alias("row")), "queries")
    rows = in_groups(indexed.select("leaf", F.struct("id", "vector").alias("row")), "rows")
    wanted = in_groups(asked, "queries")
    found = rows.join(wanted, "leaf").select("rows", "queries").mapInArrow(
        compare, "query_id long, id long, distance double")
    nearest = found.groupBy("query_id", "id").agg(F.min("distance").alias("distance"))
    ranked = nearest.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "id", "distance")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = usable(corpus_table(spark, folder, "embeddings"), "vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.where("id % 100 = 0"), fit_forest(vectors))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
