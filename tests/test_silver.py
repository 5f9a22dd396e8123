import collections
import datetime as dt
import os

import pytest

import models
from rxflow.operators.events import DOMAINS
from rxflow.operators.silver import classify, quarantine_rows, silver_rows
from rxflow.sources.tables import read_bronze

BRONZE_DDL = (
    "kafka_key string, raw_event string, source_topic string, source_partition int, "
    "source_offset bigint, source_kafka_timestamp timestamp"
)


def _bronze_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("domain", ["inventory", "procurement", "sales"])
def test_silver_matches_sequential_model(spark, data_root, folder, domain):
    bronze = read_bronze(spark, os.path.join(data_root, folder))
    d = DOMAINS[domain]
    classified = classify(bronze, d)
    silver = [r["event_id"] for r in silver_rows(classified, d).collect()]
    quarantine = [(r["dedupe_key"], tuple(r["quarantine_reasons"])) for r in quarantine_rows(classified, d, with_key=True).collect()]
    want_silver, want_quarantine = models.silver_refresh(_bronze_dicts(bronze), domain)
    assert sorted(silver) == sorted(want_silver)
    assert collections.Counter(quarantine) == collections.Counter(want_quarantine)
    # Silver and quarantine partition the topic's rows; one Silver row per event id.
    topic_rows = bronze.filter(bronze.source_topic == d.topic).count()
    assert len(silver) + len(quarantine) == topic_rows
    assert len(set(silver)) == len(silver)


def _row(raw, offset, ts, topic="inventory_events", partition=0):
    return (None, raw, topic, partition, offset, ts)


def test_broken_json_gets_every_envelope_and_field_code(spark):
    # The truncated document is made up for the test.
    t = dt.datetime(2026, 1, 1, 12, 0)
    df = spark.createDataFrame([_row("{bad", 1, t)], BRONZE_DDL)
    q = quarantine_rows(classify(df, DOMAINS["inventory"]), DOMAINS["inventory"]).collect()
    assert q[0]["quarantine_reasons"] == [
        "missing_event_id", "missing_event_type", "invalid_event_time", "missing_producer",
        "missing_product_id", "missing_warehouse_id", "missing_batch_number", "missing_quantity_delta",
    ]


def test_invalid_latest_copy_removes_the_event_from_silver(spark):
    # Made-up events: a valid adjustment and a later, invalid redelivery of it.
    good = (
        '{"event_id": "e1", "event_type": "STOCK_ADJUSTED", "event_time": "2026-01-01T00:00:00Z", '
        '"producer": "p", "schema_version": 1, "payload": {"product_id": "P", "warehouse_id": "W", '
        '"batch_number": "B", "quantity_delta": 5, "reason": "COUNT"}}'
    )
    bad = good.replace('"quantity_delta": 5', '"quantity_delta": 0')
    t = dt.datetime(2026, 1, 1, 12, 0)
    df = spark.createDataFrame([_row(good, 1, t), _row(bad, 2, t + dt.timedelta(seconds=1))], BRONZE_DDL)
    d = DOMAINS["inventory"]
    classified = classify(df, d)
    assert silver_rows(classified, d).count() == 0
    reasons = sorted(tuple(r["quarantine_reasons"]) for r in quarantine_rows(classified, d).collect())
    assert reasons == [("adjustment_quantity_must_be_non_zero",), ("duplicate_event_id",)]


def test_exact_copies_take_consecutive_ranks(spark):
    raw = (
        '{"event_id": "e9", "event_type": "STOCK_RECEIVED", "event_time": "2026-01-01T00:00:00.5+05:30", '
        '"producer": "p", "schema_version": 1, "payload": {"product_id": "P", "warehouse_id": "W", '
        '"batch_number": "B", "expiry_date": "2027-01-01", "quantity_delta": 5}}'
    )
    t = dt.datetime(2026, 1, 1, 12, 0)
    df = spark.createDataFrame([_row(raw, 7, t)] * 4, BRONZE_DDL)
    d = DOMAINS["inventory"]
    classified = classify(df, d)
    assert sorted(r["dedupe_rank"] for r in classified.collect()) == [1, 2, 3, 4]
    silver = silver_rows(classified, d).collect()
    assert len(silver) == 1
    assert silver[0]["event_time"] == dt.datetime(2025, 12, 31, 18, 30, 0, 500000)


def test_unit_price_text_and_rounding(spark):
    base = (
        '{"event_id": "%s", "event_type": "SALE_CREATED", "event_time": "2026-01-01T00:00:00Z", "producer": "p", '
        '"schema_version": 1, "payload": {"sale_id": "s", "product_id": "P", "warehouse_id": "W", "quantity": 2, '
        '"unit_price": %s, "currency": "INR", "customer_type": "RETAIL"}}'
    )
    t = dt.datetime(2026, 1, 1)
    rows = [_row(base % ("a", '"95.84"'), 1, t, "sales_events"), _row(base % ("b", "217.225"), 2, t, "sales_events")]
    d = DOMAINS["sales"]
    silver = {r["event_id"]: r["unit_price"] for r in silver_rows(classify(spark.createDataFrame(rows, BRONZE_DDL), d), d).collect()}
    assert str(silver["a"]) == "95.84"
    assert str(silver["b"]) == "217.23"
