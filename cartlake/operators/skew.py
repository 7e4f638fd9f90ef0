"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a buyer with a
third of all orders would make one task do a third of the work.  Here a hot
key's fact rows get a salt in ``0 .. buckets - 1`` and its dimension row is
repeated once per salt; the join on (key, salt) spreads the key over
``buckets`` tasks.  Nothing runs while the plan is built.

* ``join_dimension`` repeats the hot keys' rows alone, for large dimensions.
  Hot keys come from exact counts of the key column, part of the same query,
  so both sides of the join always agree on them.
* ``join_small_dimension`` repeats every row, for small dimensions whose fact
  keys are costly to read twice.

Salts come from a row's position in the input, so even identical copies of
one row are spread.  The result is exactly the plain join whatever the salts
are; Spark treats the position as nondeterministic and re-runs the whole stage
if a shuffle output is lost, so a retry cannot mix two salt assignments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of rows that makes a key hot, and the number of tasks it is spread over.
HOT_KEY_SHARE = 0.01
HOT_KEY_BUCKETS = 32
SMALL_DIMENSION_BUCKETS = 16


def hot_keys(keys: DataFrame, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Non-NULL key values holding at least ``share`` of the non-NULL ``keys``.

    Lazy.  The counts add up to the total, so at most ``1 / share`` values
    qualify, whatever the data size.
    """
    present = keys.dropna()
    counts = present.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("_n"))
    total = present.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") >= F.lit(share) * total).select(*keys.columns)


def _position_salt(buckets: int) -> Column:
    return F.pmod(F.monotonically_increasing_id(), F.lit(buckets)).cast("int")


def _all_salts(buckets: int) -> Column:
    return F.sequence(F.lit(0), F.lit(buckets - 1))


def join_dimension(facts: DataFrame, dimension: DataFrame, keys: list[str], hot: DataFrame,
                   how: str = "left", buckets: int = HOT_KEY_BUCKETS) -> DataFrame:
    """``facts JOIN dimension USING (keys)`` (inner or left), hot keys salted.

    ``dimension`` must hold at most one row per key (a dimension table), so
    the repeated rows number at most ``hot keys x buckets``.
    """
    flags = F.broadcast(hot.select(*keys, F.lit(True).alias("_hot")))
    salted_facts = facts.join(flags, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot"), _position_salt(buckets)).otherwise(F.lit(0))).drop("_hot")
    salted_dimension = dimension.join(flags, keys, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), _all_salts(buckets)).otherwise(F.array(F.lit(0))))).drop("_hot")
    return salted_facts.join(salted_dimension, keys + ["_salt"], how).drop("_salt")


def join_small_dimension(facts: DataFrame, dimension: DataFrame, keys: list[str], how: str = "left",
                         buckets: int = SMALL_DIMENSION_BUCKETS) -> DataFrame:
    """``facts JOIN dimension USING (keys)`` (inner or left), every key salted."""
    salted_facts = facts.withColumn("_salt", _position_salt(buckets))
    salted_dimension = dimension.withColumn("_salt", F.explode(_all_salts(buckets)))
    return salted_facts.join(salted_dimension, keys + ["_salt"], how).drop("_salt")
