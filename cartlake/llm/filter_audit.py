"""How quality filters overlap, and what each removes in every order of applying them.

Documents are reduced to the set of filters that they fail.  For each such set
and each order, a document goes at the least position that one of its filters
has: a min-plus product of the sets (0 where a filter fails, infinite elsewhere)
and the orders' inverse permutations.  Only counts of the sets are combined, so
the work doesn't depend on the number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.storage import corpus_table, store

FILTERS = "ABCDE"
"""A: few words.  B: few distinct words.  C: many capitals.  D: odd characters.  E: a copy of another text."""

LEAST_WORDS = 200
CAPITALS = bytes(range(0x41, 0x5B))
ODD = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_filters(text: str) -> int:
    """The filters that a text fails by itself, as bits: 1 for A, 2 for B, 4 for C, 8 for D."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (len(words) < LEAST_WORDS, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text),
             len(data.translate(None, ODD)) < len(data))
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, part, text) to (id, part, digest of the text, failed filters)."""
    for batch in batches:
        texts = [text.as_py() or "" for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary()),
            pa.array(map(failed_filters, texts), pa.int32())], ["id", "part", "digest", "fails"])


def removal_steps(fails: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes each set of failed filters; ``len(FILTERS)`` if none does.

    Rows are the given sets, as bits; columns are the orders, sorted.
    """
    n = len(FILTERS)
    orders = np.array(list(permutations(range(n))))
    positions = np.argsort(orders, axis=1)
    costs = np.where(fails[:, None] >> np.arange(n) & 1, 0, n)
    return (costs[:, None, :] + positions[None, :, :]).min(axis=2).clip(max=n)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its numbers of documents by ``fails``, ``good`` and ``toxic``."""
    n, sets = len(FILTERS), counts["fails"].to_numpy()
    orders = np.array(list(permutations(range(n))))
    gone = removal_steps(sets)
    weights = {"removed": counts["n"].to_numpy()}
    weights["good_lost"] = weights["removed"] * counts["good"].to_numpy()
    weights["toxic_lost"] = weights["removed"] * counts["toxic"].to_numpy()
    lost = {name: np.zeros((len(orders), n + 1), np.int64) for name in weights}
    for name, weight in weights.items():
        np.add.at(lost[name], (np.arange(len(orders))[None, :], gone), weight[:, None])
    failing = np.array([weights["removed"][sets >> f & 1 == 1].sum() for f in range(n)])
    alone = np.array([weights["removed"][sets == 1 << f].sum() for f in range(n)])
    removed = lost["removed"][:, :n]
    of_filter = np.zeros(n, np.int64)
    np.add.at(of_filter, orders, removed)
    return pd.DataFrame({
        "part": counts["part"].iloc[0],
        "filter_order": np.repeat(["".join(FILTERS[f] for f in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1), len(orders)),
        "kept": (weights["removed"].sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": (failing[orders] - removed).ravel(),
        "unique_fails": alone[orders].ravel(),
        "good_lost": lost["good_lost"][:, :n].ravel(),
        "toxic_lost": lost["toxic_lost"][:, :n].ravel(),
        "shapley": of_filter[orders].ravel(),
    })


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """One row for each part of ``docs``, order of the filters and step.

    ``removed`` counts the documents that the step's filter removes;
    ``redundant`` those that fail it but have gone before, ``unique_fails`` those
    that fail no other.  ``shapley`` adds up what the filter removes over all
    orders.  ``labels`` tells good and toxic documents.

    NULL texts are empty, and NULL parts count with the empty one.  Of equal texts
    one row passes filter E: that with the smallest id, or any of those that
    repeat it; rows without an id come last.  Labels that repeat an id count
    once, if any of them says so.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.col(text_col).alias("text"))
    known = labels.where("quality = 1 or toxic = 1").groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    reduced = texts.mapInArrow(_reduced, texts.select("id", "part").schema.add("digest", "binary").add("fails", "integer"))
    rows = store(reduced.join(known, "id", "left").select(
        "id", "digest", "part", "fails", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]), "filter-audit")
    group = ["part", "fails", "good", "toxic"]
    # All rows count as copies, but for the first of each text.
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", *group)).alias("first"))
    firsts = first.select("first.*").select(*group).groupBy(*group).agg(F.count("*").alias("n"))
    everything = rows.groupBy(*group).agg(F.count("*").alias("n"))
    copies = everything.withColumn("fails", F.col("fails").bitwiseOR(COPY)).unionByName(
        firsts.withColumn("fails", F.col("fails").bitwiseOR(COPY)).withColumn("n", -F.col("n")))
    counts = copies.unionByName(firsts).groupBy(*group).agg(F.sum("n").alias("n"))
    return counts.groupBy("part").applyInPandas(audit_part, AUDIT)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' overlaps over all documents, for each source."""
    return audit_filters(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
