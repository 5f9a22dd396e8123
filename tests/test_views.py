"""Golden cases for the views, on small facts built by the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rxflow.operators import inventory as inv
from rxflow.operators import observability as obs

T0 = dt.datetime(2026, 1, 5, 9, 0)
PROC_DDL = (
    "event_id string, event_type string, event_time timestamp, po_id string, product_id string, supplier_id string, "
    "ordered_quantity int, trigger_reason string, approved_by string, received_quantity int, warehouse_id string, reason string"
)


def _names(spark):
    products = spark.createDataFrame(
        [("P1", "Brand", "Generic", "S1", "tablet", "3004")],
        "product_id string, brand_name string, generic_name string, supplier_id string, form_factor string, hsn_code string",
    )
    warehouses = spark.createDataFrame([("W1", "Main")], "warehouse_id string, name string")
    suppliers = spark.createDataFrame([("S1", "Supplier One")], "supplier_id string, name string")
    return products, warehouses, suppliers


SALES_DDL = (
    "event_id string, event_type string, event_date date, product_id string, warehouse_id string, quantity int, "
    "unit_price decimal(10,2), currency string, customer_type string, line_revenue decimal(12,2)"
)


def test_reorder_risk_thresholds(spark):
    qty = [0, 99, 100, 124, 125]
    balances = spark.createDataFrame([("P1", "W1", f"B{q}", q) for q in qty], "product_id string, warehouse_id string, batch_number string, current_quantity bigint")
    policies = spark.createDataFrame([("P1", "W1", 100, 10, None, True)], "product_id string, warehouse_id string, reorder_point int, reorder_quantity int, preferred_supplier_id string, active boolean")
    p, w, _ = _names(spark)
    got = {r["current_quantity"]: r["risk_status"] for r in inv.reorder_risk(balances, policies, p, w).collect()}
    assert [got[q] for q in qty] == ["OUT_OF_STOCK", "BELOW_THRESHOLD", "APPROACHING_THRESHOLD", "APPROACHING_THRESHOLD", "HEALTHY"]


def test_draft_reorders_skip_open_orders_and_rerun(spark):
    balances = spark.createDataFrame(
        [("P1", "W1", "B1", 5), ("P2", "W1", "B1", 5), ("P3", "W1", "B1", 500)],
        "product_id string, warehouse_id string, batch_number string, current_quantity bigint",
    )
    policies = spark.createDataFrame(
        [("P1", "W1", 10, 40, None, True), ("P2", "W1", 10, 40, "S9", True), ("P3", "W1", 10, 40, None, True)],
        "product_id string, warehouse_id string, reorder_point int, reorder_quantity int, preferred_supplier_id string, active boolean",
    )
    orders = spark.createDataFrame([("o1", "P2", "W1", "SENT")], "po_id string, product_id string, warehouse_id string, status string")
    p, _, _ = _names(spark)
    as_of = dt.datetime(2026, 7, 1)
    drafts = inv.draft_reorders(balances, policies, orders, p, as_of).collect()
    assert [(d["product_id"], d["supplier_id"], d["ordered_quantity"]) for d in drafts] == [("P1", "S1", 40)]
    import hashlib

    assert drafts[0]["po_id"] == hashlib.sha256(b"P1|W1|2026-07-01").hexdigest()
    orders2 = orders.unionByName(spark.createDataFrame([(drafts[0]["po_id"], "P1", "W1", "DRAFT")], orders.schema))
    assert inv.draft_reorders(balances, policies, orders2, p, as_of).count() == 0


def test_volume_and_alert_transitions(spark):
    series = {"a": [100, 100, 100, 51, 100], "b": [100, 100, 100, 50, 100], "c": [100, 100, 100, 20]}
    rows = [(d, dt.date(2026, 1, 1) + dt.timedelta(days=i), c) for d, counts in series.items() for i, c in enumerate(counts)]
    vol = obs.volume_anomalies(spark.createDataFrame(rows, "domain string, day date, row_count bigint"))
    sev = {(r["domain"], r["day"].day): r["severity"] for r in vol.collect()}
    assert [sev[(d, 4)] for d in "abc"] == ["OK", "WARNING", "CRITICAL"]
    assert all(sev[(d, i)] == "NONE" for d in "abc" for i in (1, 2, 3))
    transitions = obs.alert_transitions(obs.volume_alert_evaluations(vol)).collect()
    got = sorted((t["alert_id"], t["day"].day, t["transition"], t["severity"]) for t in transitions)
    # c has no sample on day 5, so its alert is absent there and resolves.
    assert got == [
        ("volume:b", 4, "ACTIVE", "WARNING"), ("volume:b", 5, "RESOLVED", "WARNING"),
        ("volume:c", 4, "ACTIVE", "CRITICAL"), ("volume:c", 5, "RESOLVED", "CRITICAL"),
    ]
    health = obs.health_summary(obs.alert_transitions(obs.volume_alert_evaluations(vol))).first()
    assert health["overall_status"] == "OK" and health["active_alerts"] == [] and health["last_transition_day"].day == 5


def test_reconciliation_gap_alert(spark):
    metrics = spark.createDataFrame(
        [("inventory", "bronze", 8), ("inventory", "silver", 0), ("inventory", "quarantine", 3),
         ("inventory", "staging", 0), ("inventory", "fact", 0), ("inventory", "snapshot", 0)],
        "domain string, stage string, row_count bigint",
    )
    r = obs.layer_reconciliation(metrics).first()
    assert r["unexplained_gap"] == 5 and r["severity"] == "CRITICAL"


def test_second_gold_build_adds_new_facts_to_balances_once(spark):
    from rxflow.operators.facts import inventory_facts

    as_of = dt.datetime(2026, 7, 1)
    schema = "event_id string, event_type string, event_time timestamp, product_id string, warehouse_id string, supplier_id string, batch_number string, expiry_date date, quantity_delta int, adjustment_reason string, sale_id string, producer string, schema_version int, event_date date"

    def event(event_id, month, units):
        time = dt.datetime(2026, month, 5)
        return (event_id, "STOCK_RECEIVED", time, "P1", "W1", None, "B1", None, units, None, None, "app", 1, time.date())

    current = {
        "product": spark.createDataFrame([("P1", 1)], "product_id string, product_key long"),
        "warehouse": spark.createDataFrame([("W1", 1)], "warehouse_id string, warehouse_key long"),
        "supplier": spark.createDataFrame([], "supplier_id string, supplier_key long"),
    }
    first = inventory_facts(spark.createDataFrame([event("e1", 1, 6)], schema), None, current, as_of)
    # The redelivery of e1 carries another month; e2 is new and has the same load time.
    staged = spark.createDataFrame([event("e1", 2, 6), event("e2", 1, 4)], schema)
    second = inventory_facts(staged, first, current, as_of)
    assert [r.event_id for r in second.collect()] == ["e2"]
    assert inv.lot_balances(first.unionByName(second)).first().current_quantity == 10


def test_list_positions_have_no_gaps(spark):
    from rxflow.functions.ranking import group_positions

    rows = spark.range(300_000).select((F.col("id") % 3).alias("list"), F.xxhash64("id").alias("name"), F.col("id").cast("string").alias("note"))
    got = group_positions(rows.repartition(7), "list", [F.col("name")]).groupBy("list").agg(
        F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.min("position").alias("lo"), F.max("position").alias("hi")
    )
    assert {tuple(r)[1:] for r in got.collect()} == {(100_000, 100_000, 1, 100_000)}


def test_expiring_stock_bands(spark):
    as_of = dt.datetime(2026, 7, 1)
    days = [-1, 0, 30, 31, 90, 91]
    rows = [("P1", "W1", f"B{d}", as_of.date() + dt.timedelta(days=d), 5) for d in days]
    rows += [("P1", "W1", "EMPTY", as_of.date(), 0), ("P1", "W1", "NODATE", None, 5)]
    balances = spark.createDataFrame(rows, "product_id string, warehouse_id string, batch_number string, expiry_date date, current_quantity bigint")
    p, w, _ = _names(spark)
    got = [(r["days_to_expiry"], r["expiry_band"]) for r in inv.expiring_stock(balances, p, w, as_of).collect()]
    assert got == [(-1, "EXPIRED"), (0, "EXPIRES_30D"), (30, "EXPIRES_30D"), (31, "EXPIRES_90D"), (90, "EXPIRES_90D")]


def test_monthly_stock_movements_sum_by_type(spark):
    rows = [
        (dt.date(2026, 1, 1), "W1", "STOCK_RECEIVED", 10), (dt.date(2026, 1, 1), "W1", "STOCK_SOLD", -4),
        (dt.date(2026, 1, 1), "W1", "STOCK_SOLD", -3), (dt.date(2026, 2, 1), "W1", "STOCK_ADJUSTED", -2),
    ]
    facts = spark.createDataFrame(rows, "event_month date, warehouse_id string, event_type string, quantity_delta int")
    _, w, _ = _names(spark)
    got = {(r["event_month"].month, r["event_type"]): (r["movements"], r["net_units"], r["gross_units"]) for r in inv.monthly_stock_movements(facts, w).collect()}
    assert got == {(1, "STOCK_RECEIVED"): (1, 10, 10), (1, "STOCK_SOLD"): (2, -7, 7), (2, "STOCK_ADJUSTED"): (1, -2, 2)}


def test_literal_variants(spark):
    from rxflow.operators import master

    # Payables: lines 100 and 50, payments 30 and 20 -> 100 outstanding; literally (multiplied) 300 - 100 = 200.
    pos = spark.createDataFrame(
        [("po1", "S1", "PO-1", dt.date(2026, 6, 1), "approved", [("i1", "P1", 1, Decimal("100.00"), Decimal("100.00")), ("i2", "P1", 1, Decimal("50.00"), Decimal("50.00"))])],
        "po_id string, supplier_id string, po_number string, order_date date, status string, "
        "lines array<struct<po_item_id:string, product_id:string, quantity_ordered:int, unit_price:decimal(10,2), line_total:decimal(12,2)>>",
    )
    pays = spark.createDataFrame(
        [("pay1", "po1", Decimal("30.00"), "completed"), ("pay2", "po1", Decimal("20.00"), "completed")],
        "payment_id string, related_po_id string, amount decimal(12,2), status string",
    )
    sups = spark.createDataFrame([("S1", "Supplier")], "supplier_id string, name string")
    as_of = dt.datetime(2026, 7, 1)
    assert master.accounts_payable(pos, pays, sups, as_of).first()["outstanding_amount"] == Decimal("100.00")
    assert master.accounts_payable(pos, pays, sups, as_of, literal=True).first()["outstanding_amount"] == Decimal("200.00")
    # Balance of one lot: +200 -10 -24 +120 -5, supplier on receipts only -> 281; literally 320 and -39.
    moves = [(200, "S1"), (-10, None), (-24, None), (120, "S1"), (-5, None)]
    facts = spark.createDataFrame(
        [(1, 1, None, "P1", "W1", sup, "B1", dt.date(2027, 1, 1), q, dt.datetime(2026, 1, 1, i), f"e{i}", None)
         for i, (q, sup) in enumerate(moves)],
        "product_key bigint, warehouse_key bigint, supplier_key bigint, product_id string, warehouse_id string, "
        "supplier_id string, batch_number string, expiry_date date, quantity_delta int, event_time timestamp, "
        "event_id string, inserted_at timestamp",
    )
    assert [r["current_quantity"] for r in inv.lot_balances(facts).collect()] == [281]
    assert sorted(r["current_quantity"] for r in inv.lot_balances(facts, literal=True).collect()) == [-39, 320]
