"""Structured Streaming jobs over the order-event bus.

Sources: any streaming DataFrame with ``message_id``, ``publish_time`` and
``data``; ``message_stream`` reads Parquet message files from a folder (Kafka
gives the same columns after a rename of ``value``).

Sinks are exactly-once: each micro-batch is written by ``foreachBatch`` into
its own ``batch_id`` partition as a new committed version (see
``cartlake.sources.sinks``).  A batch replayed after a failure writes a newer
version of the same partition and readers take the newest, so a restart from
the checkpoint neither loses nor repeats rows.  Aggregates run in update mode:
each batch stores the groups it changed, and the current table is the latest
row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.money import exact_sum
from cartlake.operators.ranking import quantiles_from_histogram
from cartlake.schemas import ORDER_MESSAGES, STREAMING_ORDERS
from cartlake.session import configure
from cartlake.sources import sinks
from cartlake.streaming.messages import accepted_events, parse_order_messages, rejected_messages


REJECTED_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

ORDERS_WITH_MESSAGE = T.StructType(ORDER_MESSAGES.fields[:2] + STREAMING_ORDERS.fields)


def configure_streaming(spark: SparkSession) -> SparkSession:
    """UTC session; RocksDB state store for large keyed state when none is chosen."""
    configure(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark


def message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the Parquet message files of ``folder`` (optionally matching a glob).

    A backlog is read in micro-batches of at most ``max_files_per_trigger``
    files (also under an available-now trigger), so catching up after a pause
    never builds one unbounded batch.
    """
    configure_streaming(spark)
    reader = spark.readStream.schema(ORDER_MESSAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


MERGED = -1
"""The batch id under which merged batches are stored."""


def merge_batches(spark: SparkSession, table_dir: str, schema: T.StructType, rows_per_file: int = 100_000) -> int:
    """Merge the small files of a stopped stream's table; returns its rows.

    The stream can go on afterwards.  Old files stay readable until the merged
    ones are committed.
    """
    return sinks.merge_partitions(spark, table_dir, _with_batch(schema), "batch_id", MERGED, rows_per_file)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def _write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    sinks.write_version(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table_dir, ["batch_id"])


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All micro-batches of a stream table (newest version of each), with ``batch_id``."""
    return sinks.read_partitions(spark, table_dir, _with_batch(schema))


def start_order_ingest(messages: DataFrame, table_dir: str, dead_letter_dir: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str | None = None,
                       keep_message: bool = False) -> StreamingQuery:
    """Parse messages, append accepted rows to the stream table and refused
    ones to the dead-letter table, under one checkpoint.  ``keep_message`` also
    stores the message's id and publish time (``ORDERS_WITH_MESSAGE``)."""
    # A resumed stream may run its last batch again, although its rows have been merged meanwhile.
    merged = {d: sinks.emptied_partitions(messages.sparkSession, d) for d in (table_dir, dead_letter_dir)}

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_order_messages(batch).persist()
        try:
            for rows, folder in ((accepted_events(parsed, keep_message=keep_message), table_dir),
                                 (rejected_messages(parsed), dead_letter_dir)):
                if f"batch_id={batch_id}" not in merged[folder]:
                    _write_batch(rows, folder, batch_id)
        finally:
            parsed.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_stream_table(spark: SparkSession, table_dir: str, schema: T.StructType = STREAMING_ORDERS) -> DataFrame:
    """A stored stream table as a batch DataFrame (empty when nothing was written)."""
    return read_batches(spark, table_dir, schema).drop("batch_id")


# Running aggregates ----------------------------------------------------------------

def accepted_stream(messages: DataFrame, keep_message: bool = False) -> DataFrame:
    return accepted_events(parse_order_messages(messages), keep_message=keep_message)


def _with_first_flags(events: DataFrame, group: list[str], distinct: str) -> DataFrame:
    """Events plus one marker row per first sighting of (group, distinct).

    Streaming aggregation cannot count distinct values, so first sightings are
    found by a stateful de-duplication and counted alongside the events.
    """
    base = events.withColumn("_event", F.lit(1)).withColumn("_first", F.lit(0))
    firsts = (
        events.dropDuplicates(group + [distinct])
        .withColumn("_event", F.lit(0)).withColumn("_first", F.lit(1))
    )
    return base.unionByName(firsts)


def _events_only(c):
    return F.when(F.col("_event") == 1, c)


def hourly_amounts(accepted: DataFrame) -> DataFrame:
    """Events, distinct orders, amount and cancellations per UTC hour of event time."""
    timed = accepted.where(F.col("event_time").isNotNull()).select(
        F.window("event_time", "1 hour").alias("w"), "order_id", "amount", "status"
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "order_id", "amount", "status")
    flagged = _with_first_flags(timed, ["window_start", "window_end"], "order_id")
    return flagged.groupBy("window_start", "window_end").agg(
        F.sum("_event").cast("bigint").alias("events"),
        F.sum("_first").cast("bigint").alias("orders"),
        exact_sum(_events_only(F.col("amount"))).alias("total_amount"),
        F.count_if((F.col("_event") == 1) & (F.col("status") == "cancelled")).alias("cancelled"),
    )


def product_status_counts(accepted: DataFrame) -> DataFrame:
    """Running events, amount and extremes per product and status."""
    return accepted.groupBy("product_id", "status").agg(
        F.count(F.lit(1)).alias("events"),
        exact_sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def category_revenue(accepted: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Running events, distinct orders and amount per UTC event day and catalogue category.

    An event belongs to the product whose id, as decimal text, equals its own;
    without one, or without a category, it counts as ``unknown``.  Events
    without a time form one NULL day.  No watermark: late events count too.
    """
    products = catalogue.select(F.col("product_id").cast("string").alias("product_id"), "category")
    placed = accepted.join(products, "product_id", "left").select(
        F.to_date("event_time").alias("event_date"), F.coalesce("category", F.lit("unknown")).alias("category"),
        "order_id", "amount")
    return _with_first_flags(placed, ["event_date", "category"], "order_id").groupBy("event_date", "category").agg(
        F.sum("_event").cast("bigint").alias("events"),
        F.sum("_first").cast("bigint").alias("orders"),
        exact_sum(_events_only(F.col("amount"))).alias("total_amount"),
    )


def customer_totals(accepted: DataFrame) -> DataFrame:
    """Running events, distinct orders, amount and event-time range per customer."""
    flagged = _with_first_flags(accepted.select("customer_id", "order_id", "amount", "event_time"),
                                ["customer_id"], "order_id")
    return flagged.groupBy("customer_id").agg(
        F.sum("_event").cast("bigint").alias("events"),
        F.sum("_first").cast("bigint").alias("orders"),
        exact_sum(_events_only(F.col("amount"))).alias("total_amount"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def daily_status_mix(accepted: DataFrame) -> DataFrame:
    """Events per UTC event day by status, with the cancelled share."""
    s = F.col("status")
    known = s.isin("pending", "confirmed", "cancelled")
    counts = accepted.where(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(s == "pending").alias("pending"),
        F.count_if(s == "confirmed").alias("confirmed"),
        F.count_if(s == "cancelled").alias("cancelled"),
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other_status"),
    )
    return counts.withColumn("cancelled_share", F.col("cancelled") / F.col("events"))


def approx_daily_customers(accepted: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Events and a HyperLogLog++ estimate of distinct customers per event day."""
    return accepted.where(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("approx_customers"),
    )


QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def amount_histogram(accepted: DataFrame) -> DataFrame:
    """Running count of each (product, amount): the state behind the quantiles.

    Its size is bounded by the distinct amounts per product, not by events.
    """
    return accepted.where(F.col("amount").isNotNull()).groupBy("product_id", "amount").agg(
        F.count(F.lit(1)).alias("n")
    )


def amount_quantiles(histogram: DataFrame) -> DataFrame:
    """Events and the 50th, 90th and 99th percentile amount per product from
    the histogram: each is the product's amount whose count of strictly smaller
    amounts is closest to p * events."""
    q = quantiles_from_histogram(histogram, ["product_id"], "amount", QUANTILES)
    return q.select("product_id", F.col("rows").alias("events"), "p50", "p90", "p99")


def approx_amount_quantiles(accepted: DataFrame) -> DataFrame:
    """Batch form: quantiles of the accepted events' amounts per product."""
    return amount_quantiles(amount_histogram(accepted))


def late_events(accepted_with_message: DataFrame, hours: float = 1) -> DataFrame:
    """Accepted deliveries published more than ``hours`` after their event time."""
    delay_us = F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col("event_time"))
    return accepted_with_message.where(
        F.col("event_time").isNotNull() & (delay_us > F.lit(int(hours * 3600 * 1_000_000)))
    ).select(
        "message_id", "order_id", "event_time", "publish_time",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def dedup_messages(accepted_with_message: DataFrame) -> DataFrame:
    """Accepted events with bus redeliveries (same message id) removed."""
    return accepted_with_message.dropDuplicates(["message_id"]).select(
        "message_id", "publish_time", "order_id", "customer_id", "product_id", "amount", "status",
        "event_time", "ingested_at",
    )


def start_to_table(stream: DataFrame, table_dir: str, checkpoint_dir: str, output_mode: str = "update",
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming DataFrame into a table of micro-batch partitions."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_latest(spark: SparkSession, table_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current state of an update-mode table: each key's row from its latest batch."""
    changes = read_batches(spark, table_dir, schema)
    payload = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in payload])

