"""The order-event stream: parsing rules, exactly-once sink, running aggregates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartlake.schemas import ORDER_MESSAGES
from cartlake.streaming import jobs as sj
from cartlake.streaming.messages import parse_order_messages

T0 = dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)

# Messages made up for the test, one per outcome.
GOOD = b'{"order_id": "o1", "customer_id": "c1", "product_id": "7", "amount": 12.5, "status": "pending", "event_time": "2026-07-01T11:00:00.5"}'
CASES = [
    (GOOD, None),
    (b'\n{"order_id": "o2", "customer_id": "c1", "product_id": "7", "amount": -3, "status": null}\n', None),
    (b'{"order_id": "o3", "customer_id": "c1", "product_id": "7", "amount": 0, "ingested_at": "x"}', None),
    (b"\xff\xfe{}", "bad_utf8"),
    (b"", "bad_json"),
    (b'{"order_id": "o4", "customer_id": "c1"', "bad_json"),
    (b"{'order_id': 'o5'}", "bad_json"),
    (b'{"order_id": "o5"} trailing', "bad_json"),
    (b"[1]", "not_object"),
    (b"null", "not_object"),
    (b'{"order_id": "o6", "product_id": "7", "amount": 1}', "missing_field"),
    (b'{"order_id": "o7", "customer_id": "c1", "product_id": "7", "amount": null}', "missing_field"),
    (b'{"order_id": "o8", "customer_id": "c1", "product_id": 7, "amount": 1}', "bad_type"),
    (b'{"order_id": "o9", "customer_id": "c1", "product_id": "7", "amount": "1"}', "bad_type"),
    (b'{"order_id": "o10", "customer_id": "c1", "product_id": "7", "amount": 1, "status": 3}', "bad_type"),
    (b'{"order_id": "o11", "customer_id": "c1", "product_id": "7", "amount": 1, "event_time": "2026-07-01T11:00:00Z"}', "bad_type"),
    (b'{"order_id": "o12", "customer_id": "c1", "product_id": "7", "amount": 1, "event_time": "2026-07-01T11:00:00\\n"}', "bad_type"),
    (b'{"order_id": "o12", "customer_id": "c1", "product_id": "7", "amount": 1, "coupon": "X"}', "unknown_field"),
]


def messages(spark, cases, start_id=1):
    rows = [(start_id + i, T0 + dt.timedelta(minutes=i), data) for i, (data, _) in enumerate(cases)]
    return spark.createDataFrame(rows, ORDER_MESSAGES)


def test_reasons(spark):
    parsed = parse_order_messages(messages(spark, CASES)).orderBy("message_id").collect()
    assert [r.reason for r in parsed] == [reason for _, reason in CASES]
    good = parsed[0]
    assert (good.order_id, good.customer_id, good.product_id, good.amount, good.status) == ("o1", "c1", "7", 12.5, "pending")
    assert good.event_time == dt.datetime(2026, 7, 1, 11, 0, 0, 500000)
    assert parsed[1].amount == -3.0 and parsed[1].status is None and parsed[1].event_time is None


def _write_files(spark, folder, frames):
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _message_folder(spark, scratch, data_root, parts=3):
    src = spark.read.parquet(os.path.join(data_root, "odd", "order_messages.parquet"))
    folder = os.path.join(scratch, "bus")
    frames = [src.where(F.col("message_id") % parts == i) for i in range(parts)]
    return folder, frames, src


def test_restart_neither_loses_nor_repeats(spark, scratch, data_root):
    folder, frames, src = _message_folder(spark, scratch, data_root)
    table, dead, ck = (os.path.join(scratch, p) for p in ("table", "dead", "ck"))
    os.makedirs(folder)
    frames[0].coalesce(1).write.parquet(os.path.join(folder, "batch0"))
    sj.start_order_ingest(sj.message_stream(spark, folder + "/*"), table, dead, ck).awaitTermination()
    for i in (1, 2):
        frames[i].coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
    sj.start_order_ingest(sj.message_stream(spark, folder + "/*"), table, dead, ck).awaitTermination()
    # A third start with nothing new adds nothing.
    sj.start_order_ingest(sj.message_stream(spark, folder + "/*"), table, dead, ck).awaitTermination()

    stored = sj.read_stream_table(spark, table)
    rejected = sj.read_stream_table(spark, dead, sj.REJECTED_SCHEMA)
    assert stored.count() + rejected.count() == src.count()
    expected = parse_order_messages(src).where("reason is null").select(
        "order_id", "customer_id", "product_id", "amount", "status", "event_time")
    got = stored.drop("ingested_at")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_replayed_batch_is_written_once(spark, scratch):
    table = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sj._write_batch(df, table, 0)
    sj._write_batch(df, table, 0)  # the same micro-batch again after a failure
    sj._write_batch(df.limit(1), table, 1)
    assert sj.read_batches(spark, table, df.schema).count() == 3


@pytest.mark.parametrize("job, keys", [
    (sj.hourly_amounts, ["window_start"]),
    (sj.product_status_counts, ["product_id", "status"]),
    (sj.customer_totals, ["customer_id"]),
    (sj.daily_status_mix, ["event_date"]),
])
def test_running_aggregate_equals_batch(spark, scratch, data_root, job, keys):
    folder, frames, src = _message_folder(spark, scratch, data_root)
    _write_files(spark, folder, frames)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stream = sj.accepted_stream(sj.message_stream(spark, folder + "/*", max_files_per_trigger=1))
    running = job(stream)
    sj.start_to_table(running, out, ck).awaitTermination()
    got = sj.read_latest(spark, out, keys, running.schema)
    expected = job(sj.accepted_stream(src)).select(*got.columns)
    assert sj.read_batches(spark, out, running.schema).select("batch_id").distinct().count() >= 2
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_approximate_stream_aggregates(spark, data_root):
    src = spark.read.parquet(os.path.join(data_root, "sf0.01", "order_messages.parquet"))
    accepted = sj.accepted_stream(src)
    approx = {r.event_date: r for r in sj.approx_daily_customers(accepted).collect()}
    exact = accepted.where("event_time is not null").groupBy(F.to_date("event_time").alias("d")).agg(
        F.countDistinct("customer_id").alias("n")).collect()
    for r in exact:
        assert abs(approx[r.d].approx_customers - r.n) <= 0.05 * r.n
    quantiles = sj.approx_amount_quantiles(accepted).collect()
    amounts = {}
    for r in accepted.select("product_id", "amount").collect():
        amounts.setdefault(r.product_id, []).append(r.amount)
    for q in quantiles:
        values = amounts[q.product_id]
        n = len(values)
        assert q.events == n
        for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            tolerance = 0.01 * n + 1
            assert v in values and below - tolerance <= p * n <= at_or_below + tolerance
            # No other value of the product is strictly closer in strict rank.
            best = min(abs(sum(1 for x in values if x < c) - p * n) for c in set(values)
                       if sum(1 for x in values if x < c) <= p * n <= sum(1 for x in values if x <= c)) \
                if any(sum(1 for x in values if x < c) <= p * n <= sum(1 for x in values if x <= c) for c in set(values)) else None
            if best is not None:
                assert abs(below - p * n) <= best + 1e-9
