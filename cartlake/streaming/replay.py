"""Replays a stored message table through the order ingest in several runs.

The messages are put into an inbox folder part by part, as the bus would deliver
them.  After each part the ingest runs until it has caught up, and stops.  Every
run resumes from the checkpoint that the one before has left.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.session import cut_lineage
from cartlake.streaming import jobs


def halfway(messages: DataFrame) -> dt.datetime | None:
    """The UTC time midway between the first and the last publish time, to the microsecond below."""
    micros = messages.agg(F.min(F.unix_micros("publish_time")).alias("a"), F.max(F.unix_micros("publish_time")).alias("b")).first()
    if micros.a is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=(micros.a + micros.b) // 2)


def deliver(messages: DataFrame, inbox: str, rows_per_file: int = 0) -> None:
    """Add messages to the inbox folder, in files of at most ``rows_per_file`` rows unless that is 0."""
    messages.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(inbox)


def catch_up(spark: SparkSession, root: str, files_per_batch: int | None = 1000) -> DataFrame:
    """Run the ingest over what is new in the inbox under ``root``; returns the whole stream table."""
    table, dead, checkpoint = (os.path.join(root, name) for name in ("streaming_orders", "rejected_messages", "checkpoint"))
    stream = jobs.message_stream(spark, os.path.join(root, "inbox"), max_files_per_trigger=files_per_batch)
    jobs.start_order_ingest(stream, table, dead, checkpoint, keep_message=True).awaitTermination()
    return jobs.read_stream_table(spark, table, jobs.ORDERS_WITH_MESSAGE)


def ingest_in_two_runs(spark: SparkSession, messages: DataFrame, root: str, cut: dt.datetime | None = None) -> DataFrame:
    """Ingest the messages published before ``cut`` (default: halfway), stop, then resume with the others.

    Returns the stream table with ``run``, 1 or 2.  The cut changes nothing else,
    also where one side is empty.
    """
    cut = cut or halfway(messages)
    first = F.coalesce(F.col("publish_time") < F.lit(cut), F.lit(False))
    for part in (first, ~first):
        deliver(messages.where(part), os.path.join(root, "inbox"))
        stored = catch_up(spark, root)
    return stored.select(F.when(first, 1).otherwise(2).cast("bigint").alias("run"), *[
        c for c in stored.columns if c != "publish_time"])


def ingest_and_merge(spark: SparkSession, messages: DataFrame, root: str, rows_per_file: int = 100_000,
                     appends: int = 50) -> DataFrame:
    """Ingest messages in many small appends, merging the stored files midway and at the end.

    Returns the stream table with ``data_file``, the stored file of each row.
    """
    table = os.path.join(root, "streaming_orders")
    first = F.pmod(F.xxhash64("message_id", "publish_time"), F.lit(2)) == 0
    for half in (messages.where(first), messages.where(~first)):
        half = cut_lineage(half)
        # Each file is one append.
        deliver(half.coalesce(appends), os.path.join(root, "inbox"), max(1, half.count() // (appends - appends // 2)))
        catch_up(spark, root, files_per_batch=1)
        jobs.merge_batches(spark, table, jobs.ORDERS_WITH_MESSAGE, rows_per_file)
    return jobs.read_stream_table(spark, table, jobs.ORDERS_WITH_MESSAGE).drop("publish_time").withColumn(
        "data_file", F.input_file_name())
