"""Products to recommend to each buyer, learned from what all buyers bought.

Alternating least squares factorises the buyer-product matrix of order counts.
A buyer is then compared with the whole catalogue, in blocks of products, and
keeps the best that they haven't bought.  Buyers without a catalogued purchase
get the products that most buyers have bought.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.session import cut_lineage

BLOCK_PRODUCTS = 100_000
"""Products whose factors are sent to tasks at once."""
SCORES_AT_ONCE = 2_000_000
"""Scores of buyers and products that a task holds at once."""
ALS_SETTINGS = dict(rank=4, maxIter=10, regParam=0.5, alpha=1.0, implicitPrefs=True, seed=11)


def purchases(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(customer_id, product_id, orders, first_date) for each catalogued product that a buyer bought."""
    known = catalogue.select("product_id")
    return items.join(known, "product_id", "left_semi").groupBy(F.col("user_id").alias("customer_id"), "product_id").agg(
        F.countDistinct("order_id").alias("orders"), F.min("order_date").alias("first_date"))


def _numbered(ids: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct ids with a gapless number from 0, as the factorisation takes only small integers."""
    row = F.monotonically_increasing_id()  # the partition's number, then the row's in 33 bits
    ids = cut_lineage(ids.select(column).distinct()).withColumn("_row", row).withColumn("_part", F.shiftright("_row", 33))
    # One row for each partition.
    sizes = ids.groupBy("_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    return ids.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part").select(
        column, (F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)).cast("int").alias(name))


def _best_of_block(numbers: np.ndarray, factors: np.ndarray, popularity: np.ndarray, top: int):
    """A function that gives each buyer the block's best products that they haven't bought."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keep, buyers = min(top, len(numbers)), max(1, SCORES_AT_ONCE // max(1, len(numbers)))
        for batch in (whole[at:at + buyers] for whole in batches for at in range(0, len(whole), buyers)):
            learned = batch["factors"].notna().to_numpy()
            scores = np.tile(popularity, (len(batch), 1))
            if learned.any():
                scores[learned] = np.stack(batch["factors"][learned].tolist()) @ factors.T
            for row, bought in enumerate(batch["bought"]):
                if bought is not None:
                    scores[row, np.isin(numbers, bought)] = -np.inf
            order = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
            found = pd.DataFrame({"customer_id": np.repeat(batch["customer_id"].to_numpy(), keep),
                                  "product": numbers[order].ravel(), "score": np.take_along_axis(scores, order, 1).ravel()})
            yield found[np.isfinite(found["score"])]
    return best


def recommend(bought: DataFrame, buyers: DataFrame, catalogue: DataFrame, top: int = 10, learned: bool = True) -> DataFrame:
    """(customer_id, rank, product_id, score): up to ``top`` new products for every row of ``buyers``.

    ``bought`` is as ``purchases`` gives it.  A buyer who has bought all but a few
    products gets those few.  Unless ``learned``, all buyers get the products
    that most have bought.
    """
    spark = bought.sparkSession
    products, people = _numbered(catalogue, "product_id", "product"), _numbered(buyers, "customer_id", "buyer")
    products, people = cut_lineage(products), cut_lineage(people)
    ratings = cut_lineage(bought.join(products, "product_id").join(people, "customer_id").select(
        "buyer", "product", F.log2(F.col("orders") + 1).alias("weight")))
    users = people.join(ratings.groupBy("buyer").agg(F.collect_list("product").alias("bought")), "buyer", "left")
    factors = None
    if learned and not ratings.isEmpty():
        model = ALS(userCol="buyer", itemCol="product", ratingCol="weight", **ALS_SETTINGS).fit(ratings)
        users = users.join(model.userFactors.select(F.col("id").alias("buyer"), F.col("features").alias("factors")), "buyer", "left")
        factors = model.itemFactors.select(F.col("id").alias("product"), "features")
    else:
        users = users.withColumn("factors", F.lit(None).cast("array<float>"))
    users = users.select("customer_id", F.col("factors").cast("array<float>").alias("factors"), "bought")
    popular = ratings.groupBy("product").agg(F.count("*").alias("buyers"))
    found = None
    for start in range(0, products.count(), BLOCK_PRODUCTS):
        block = products.where(F.col("product").between(start, start + BLOCK_PRODUCTS - 1)).join(popular, "product", "left")
        block = (block.join(factors, "product", "left") if factors is not None
                 else block.withColumn("features", F.lit(None).cast("array<float>"))).orderBy("product").collect()
        none = [0.0] * ALS_SETTINGS["rank"]
        best = _best_of_block(np.array([r["product"] for r in block]), np.array([r.features or none for r in block], np.float32),
                              np.array([float(r.buyers or 0) for r in block]), top)
        part = users.mapInPandas(best, "customer_id long, product int, score double")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "customer_id long, rank int, product_id long, score double")
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).join(products, "product").select(
        "customer_id", "rank", "product_id", "score")


def hit_rates(bought: DataFrame, catalogue: DataFrame, top: int = 10) -> tuple[float | None, float | None]:
    """The share of buyers who then bought a recommended product, and the same for a most-sold list.

    The model learns from products first bought before the last tenth of all
    days; buyers who bought something new afterwards are asked.
    """
    span = bought.agg(F.min("first_date").alias("a"), F.max("first_date").alias("b")).first()
    if span.a is None or span.a == span.b:
        return None, None
    cut = span.b - (span.b - span.a) / 10
    before = cut_lineage(bought.where(F.col("first_date") <= F.lit(cut)))
    later = cut_lineage(bought.where(F.col("first_date") > F.lit(cut)).join(before.select("customer_id").distinct(), "customer_id", "left_semi"))
    asked = later.select("customer_id").distinct().count()
    if not asked:
        return None, None

    def share(recommended: DataFrame) -> float:
        return later.join(recommended, ["customer_id", "product_id"], "left_semi").select("customer_id").distinct().count() / asked

    buyers = later.select("customer_id")
    return share(recommend(before, buyers, catalogue, top)), share(recommend(before, buyers, catalogue, top, learned=False))
