"""Hot keys: a delivery copied into a large share of rows, and one lot carrying most movements."""

import datetime as dt

from pyspark.sql import functions as F

from rxflow.operators import inventory as inv
from rxflow.operators.events import INVENTORY
from rxflow.operators.silver import classify, silver_rows

BRONZE_DDL = (
    "kafka_key string, raw_event string, source_topic string, source_partition int, "
    "source_offset bigint, source_kafka_timestamp timestamp"
)


def _event(i, product="HOT", qty=1):
    # Made-up stock receipts for the test.
    return (
        f'{{"event_id": "e{i}", "event_type": "STOCK_RECEIVED", "event_time": "2026-01-01T00:00:00Z", '
        f'"producer": "p", "schema_version": 1, "payload": {{"product_id": "{product}", "warehouse_id": "W", '
        f'"batch_number": "B", "expiry_date": "2027-01-01", "quantity_delta": {qty}}}}}'
    )


def test_copied_delivery_collapses_before_the_shuffle(spark):
    t = dt.datetime(2026, 1, 1)
    hot = [(None, _event(0), "inventory_events", 0, 0, t)] * 3000
    cold = [(None, _event(i, f"P{i % 7}"), "inventory_events", 0, i, t) for i in range(1, 500)]
    df = spark.createDataFrame(hot + cold, BRONZE_DDL).repartition(8)
    classified = classify(df, INVENTORY)
    ranks = classified.filter(F.col("event_id") == "e0").select("dedupe_rank").collect()
    assert sorted(r[0] for r in ranks) == list(range(1, 3001))
    silver = silver_rows(classified, INVENTORY)
    assert silver.count() == 500
    plan = classified._jdf.queryExecution().executedPlan().toString()
    # Copies are combined by a partial aggregate on the map side of the first exchange.
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(kafka_key")


def test_hot_lot_balance_is_a_partial_aggregate(spark):
    rows = [("HOT", "W", "B", 1, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i), f"e{i:05d}", None, None, 1, 1, None)
            for i in range(4000)]
    rows += [("P1", "W", "B", 5, dt.datetime(2026, 1, 2), "x1", "S1", dt.date(2027, 1, 1), 2, 1, None)]
    facts = spark.createDataFrame(
        rows,
        "product_id string, warehouse_id string, batch_number string, quantity_delta int, event_time timestamp, "
        "event_id string, supplier_id string, expiry_date date, product_key bigint, warehouse_key bigint, inserted_at timestamp",
    ).repartition(8)
    balances = {r["product_id"]: r for r in inv.lot_balances(facts).collect()}
    assert balances["HOT"]["current_quantity"] == 4000 and balances["P1"]["supplier_id"] == "S1"
    plan = inv.lot_balances(facts)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
