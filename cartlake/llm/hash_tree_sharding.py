"""Sharding by a weighted hash tree of regions, racks and shards.

Every shard makes a pseudo-random draw for a document: an exponential variable
of the hash of (document, shard), divided by the shard's weight.  A rack's draw
is the least of its shards' draws and a region's the least of its racks', which
makes each an exponential draw of the subtree's whole weight.  A document
descends to the region, then the rack, then the shard with the least draw.

Draws depend on nothing but the document and the shard.  Raising a weight or
adding a shard therefore moves documents only into the subtree that grew, and
lowering one moves documents only out of the subtree that shrank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.storage import corpus_table, store

Tree = Sequence[Sequence[Sequence[tuple[int, float]]]]
"""Regions of racks of (shard number, weight)."""

SHARDS = 40
ROW_BYTES = 16
"""Bytes that a stored document takes besides its text."""


def even_tree(shards: int, per_rack: int = 4, racks: int = 4) -> Tree:
    """``shards`` shards of weight 1, filling racks and regions in order."""
    numbered = [(s, 1.0) for s in range(shards)]
    filled = [numbered[i:i + per_rack] for i in range(0, shards, per_rack)]
    return [filled[i:i + racks] for i in range(0, len(filled), racks)]


def place(key: Column, tree: Tree) -> Column:
    """Struct (draw, shard, rack, region) of the shard that ``key`` descends to.

    A NULL key is placed like any other value.  Shards without a positive
    weight take nothing; a tree without any gives NULL.
    """
    regions = [[[F.struct(F.lit(s).alias("shard"), F.lit(float(w)).alias("weight"),
                          F.lit(k).alias("rack"), F.lit(r).alias("region")) for s, w in rack if w > 0]
                for k, rack in enumerate(region)] for r, region in enumerate(tree)]
    regions = [kept for region in regions if (kept := [rack for rack in region if rack])]
    if not regions:
        return F.lit(None).cast("struct<draw:double,shard:int,rack:int,region:int>")

    def draw(leaf: Column) -> Column:
        # The upper 52 bits of the hash, moved off zero, are uniform between 0 and 1.
        bits = F.shiftrightunsigned(F.xxhash64(F.coalesce(key.cast("string"), F.lit("")), leaf["shard"]), 12)
        uniform = (bits.cast("double") + 0.5) / F.lit(float(2 ** 52))
        return F.struct((-F.log(uniform) / leaf["weight"]).alias("draw"), leaf["shard"], leaf["rack"], leaf["region"])

    def least(children: Column, of) -> Column:
        return F.array_min(F.transform(children, of))

    nested = F.array(*[F.array(*[F.array(*rack) for rack in region]) for region in regions])
    return least(nested, lambda region: least(region, lambda rack: least(rack, draw)))


def number_in_shards(placed: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``shard``.

    ``placed`` must be stored rows with a column ``task`` that splits them into
    pieces of bounded size.  Rows are numbered within their piece, after the
    rows that the shard has in earlier pieces, so no task sees a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "task").count().select(
        "shard", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "task").orderBy(*order)
    return (placed.withColumn("nth", F.row_number().over(within))
            .join(starts, ["shard", "task"])
            .withColumn("slot", (F.col("start") + F.col("nth") - 1).cast("long"))
            .drop("start", "nth", "task"))


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard and slot of every row of ``docs``.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text and the row's own),
    ``text_crc32``, ``shard``, ``rack``, ``region``, ``slot`` and
    ``grown_shard``, the shard under the tree ``grown`` (NULL without one).
    A NULL text counts as empty.  Repeated rows share a shard and take a slot
    each.  Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    here, there = place(F.col(id_col), tree), place(F.col(id_col), grown or [])
    placed = docs.select(
        F.col(id_col), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), here.alias("at"),
        there["shard"].alias("grown_shard"), F.spark_partition_id().alias("task"),
    ).select("*", "at.shard", "at.rack", "at.region").drop("at")
    return number_in_shards(store(placed, "sharding"), [id_col, "text_crc32", "size"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 40, and among 41, decided by its id."""
    placed = shard_documents(corpus_table(spark, folder, "documents"), even_tree(SHARDS), even_tree(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard", "rack", "region")
