"""Landing saved replies, backfills and schema drift, against plain restatements."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartlake.plans.schema_drift import DECLARED, landed_schema_drift
from cartlake.sources import responses, sinks

KEYS = {"orders": "carts", "products": "products", "customers": "results"}
D1, D2, D3 = (dt.date(2026, 1, d) for d in (1, 2, 3))


def part(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def flat(p):
    paths = {"customer_id": ("login", "uuid"), "first_name": ("name", "first"), "last_name": ("name", "last"), "email": ("email",),
             "phone": ("phone",), "gender": ("gender",), "date_of_birth": ("dob", "date"), "city": ("location", "city"),
             "country": ("location", "country"), "registered_at": ("registered", "date")}
    return {name: part(p, *path) for name, path in paths.items()}


def plain_landing(replies):
    latest = {}
    for r in replies:
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        records = part(body, KEYS[r.entity])
        if r.status_code < 400 and isinstance(records, list):
            order = r.fetched_at, r.response_id
            if r.file_path not in latest or order > latest[r.file_path][0]:
                latest[r.file_path] = order, r, records
    return Counter((r.file_path, r.entity, r.run_date, json.dumps(flat(x) if r.entity == "customers" else x, sort_keys=True))
                   for _, r, records in latest.values() for x in records)


def landed(df):
    return Counter((r.file_path, r.entity, r.run_date, json.dumps(json.loads(r.record), sort_keys=True)) for r in df.collect())


def test_latest_good_reply_lands_in_any_order(spark, data_root, scratch):
    replies = spark.read.parquet(os.path.join(data_root, "odd", "source_responses.parquet"))
    expected = plain_landing(replies.collect())
    assert expected.total() > 1000
    late = F.col("response_id") % 2 == 0
    for some in (replies.where(late), replies.where(~late), replies.where(late)):
        got = responses.land_responses(spark, some, scratch)
    assert landed(got) == expected


def test_odd_replies(spark, scratch):
    # Replies made up for the test.
    t = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [
        (1, "o/1", "orders", D1, t, 200, '{"carts": [{"id": 1, "n": 2.0}, "text", null, 5, [1]]}'),
        (2, "o/1", "orders", D1, t + dt.timedelta(hours=1), 500, '{"carts": [{"id": 9}]}'),
        (3, "o/2", "orders", D1, t, 200, '{"carts": [{"id": 2}]}'),
        (4, "o/2", "orders", D1, t, 200, '{"carts": []}'),
        (5, "o/3", "orders", D1, t, 200, '{"products": [{"id": 3}]}'),
        (6, "o/4", "orders", D1, t, 200, '{"carts": [{"id": 4}]} and more'),
        (7, "c/1", "customers", D1, t, 200, '{"results": [{"location": null, "email": "A@b "}]}'),
        (8, "p/1", "products", D1, t, 404, None),
    ]
    replies = spark.createDataFrame(rows, "response_id long, file_path string, entity string, run_date date, fetched_at timestamp, "
                                          "status_code long, body string")
    got = responses.land_responses(spark, replies, scratch)
    assert landed(got) == plain_landing(replies.collect())
    texts = [r.record for r in got.where("file_path = 'o/1'").collect()]
    assert any("2.0" in x for x in texts) and sorted(texts)[-1].startswith("{") and '"text"' in texts and "null" in texts
    failed = sinks.read_current(spark, os.path.join(scratch, "failed_calls")).collect()
    assert sorted(r.response_id for r in failed) == [2, 5, 6, 8]
    # The newer empty reply has emptied its file.
    assert got.where("file_path = 'o/2'").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_schema_drift_counts_every_record(spark, data_root, folder):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    files = spark.read.parquet(os.path.join(data_root, folder, "landed_files.parquet"))
    records = defaultdict(list)
    for f in files.collect():
        try:
            body = json.loads(f.body)
        except ValueError:
            continue
        if isinstance(body, list):
            records[f.entity] += [(f.run_date, r) for r in body if isinstance(r, dict)]
    expected = defaultdict(list)
    for entity, rows in records.items():
        for field in {k for _, r in rows for k in r} | set(DECLARED[entity]):
            for day, r in rows:
                kind = names[type(r[field])] if field in r else "absent"
                expected[entity, field, kind, field in DECLARED[entity]].append(day)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in landed_schema_drift(files).collect()}
    assert got == {key: (len(days), min(days), max(days)) for key, days in expected.items()}
