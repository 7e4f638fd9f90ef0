"""Keyed selection, ranking and partition shares as DataFrame plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.money import exact_sum


@dataclass(frozen=True)
class Sort:
    """One sort key: a column, its direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _orderable(df: DataFrame, s: Sort) -> list[Column]:
    c = F.col(s.column)
    flag = c.isNull() if s.nulls_last else c.isNotNull()
    if not s.descending:
        return [flag, c]
    kind = df.schema[s.column].dataType.typeName()
    if kind == "date":
        value = -F.unix_date(c)
    elif kind in ("timestamp", "timestamp_ntz"):
        value = -F.unix_micros(c.cast("timestamp"))
    else:
        value = -c
    return [flag, value]


def first_per_key(df: DataFrame, keys: list[str], order: list[Sort]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    Written as a grouped ``min`` over a struct of the sort keys followed by the
    row, so Spark reduces each key to one row inside every map task before the
    shuffle: a key that holds a large share of the rows costs one row per task,
    not one huge group.  Descending keys must be numeric, dates or timestamps.
    """
    payload = [c for c in df.columns if c not in keys]
    sort_fields = []
    for i, s in enumerate(order):
        for j, expr in enumerate(_orderable(df, s)):
            sort_fields.append(expr.alias(f"_s{i}_{j}"))
    packed = F.struct(*sort_fields, F.struct(*payload).alias("row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best.row")[c].alias(c) for c in payload]).select(*df.columns)


def rank_within(df: DataFrame, partition: list[str], value: str, limit: int) -> DataFrame:
    """Rows whose value ranks within the top ``limit`` of their partition.

    rank = 1 + rows of the partition with a strictly greater value, so ties
    share a rank and can give more than ``limit`` rows.  The filter on the
    rank lets Spark trim each partition to its top rows before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    ranked = df.withColumn("_rank", F.rank().over(w))
    return ranked.where(F.col("_rank") <= limit)


def share_of_partition(value: str, partition: list[str]) -> Column:
    """value * 100 / sum of value over its partition; NULL when that sum is 0."""
    total = exact_sum(value, over=Window.partitionBy(*partition))
    return F.try_divide(F.col(value) * 100, total)


def groups_having_more_than(df: DataFrame, keys: list[str], n: int = 1, count_name: str = "row_count") -> DataFrame:
    """Key values that occur in more than ``n`` rows, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > n)


def attach_rollup(entity: DataFrame, rollup: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a per-key aggregate to its entity rows."""
    return entity.join(rollup, on=keys, how="left")
