"""Hand-worked cases of the jobs that put records side by side, on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rxflow.operators import commands as cmd
from rxflow.operators import integrity
from rxflow.operators import inventory as inv
from rxflow.operators import reconciliation as rec
from rxflow.sources.schemas import DECLARED, SchemaMismatch, check_columns

DAY = dt.date(2026, 3, 10)
T0 = dt.datetime(2026, 3, 10, 9, 0)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def table(spark, name, records):
    """Declared rows; columns that a record leaves out are null."""
    empty = spark.createDataFrame([], DECLARED[name])
    return spark.createDataFrame([tuple(r.get(c) for c in empty.columns) for r in records], empty.schema)


def test_payments_meet_their_sales(spark):
    invoices = table(spark, "invoices", [
        {"sale_id": "a", "status": "completed", "total_amount_payable": D("100.00")},
        {"sale_id": "b", "status": "returned", "total_amount_payable": D("100.00")},
        {"sale_id": "c", "status": "completed", "total_amount_payable": D("5.00")},
        {"sale_id": "d", "status": "completed"},
    ])
    payments = table(spark, "payments", [
        {"related_sale_id": "a", "amount": D("60.00"), "status": "completed"},
        {"related_sale_id": "a", "amount": D("40.00"), "status": "pending"},
        {"related_sale_id": "b", "amount": D("60.00"), "status": "completed"},
        {"related_sale_id": "c", "amount": D("2.00"), "status": "completed"},
        {"related_sale_id": "c", "amount": D("3.00"), "status": "completed"},
        {"related_sale_id": "lost", "amount": D("7.00"), "status": "completed"},
        {"related_sale_id": "lost", "amount": None, "status": "completed"},
        {"related_po_id": "p", "amount": D("9.00"), "status": "completed"},
    ])
    got = rows(rec.sale_payment_reconciliation(invoices, payments), "sale_id", "sale_status", "amount_due", "amount_paid", "balance")
    assert got == [
        ("a", "completed", D("100.00"), D("60.00"), D("40.00")),
        ("b", "returned", D("0.00"), D("60.00"), D("-60.00")),
        ("lost", None, D("0.00"), D("7.00"), D("-7.00")),
    ]


def test_licence_is_judged_by_what_was_known_at_the_order(spark):
    def supplier(night, expiry, name="S"):
        return {"supplier_id": "s", "name": name, "extract_date": night, "license_expiry_date": expiry}

    suppliers = table(spark, "suppliers", [
        supplier(dt.date(2026, 4, 1), dt.date(2027, 1, 1), "renewed"), supplier(dt.date(2026, 2, 1), dt.date(2026, 3, 1), "first"),
        {"supplier_id": "null", "extract_date": dt.date(2026, 2, 1)},
    ])
    line = [("i", "p", 1, D("2.00"), D("2.50")), ("j", "p", 1, D("2.00"), None), ("k", "p", 1, D("2.00"), D("4.00"))]
    orders = table(spark, "purchase_orders", [
        {"po_id": "late", "supplier_id": "s", "order_date": DAY, "status": "received", "lines": line},
        {"po_id": "before any extract", "supplier_id": "s", "order_date": dt.date(2026, 1, 5), "lines": []},
        {"po_id": "last valid day", "supplier_id": "s", "order_date": dt.date(2026, 3, 1), "lines": []},
        {"po_id": "empty", "supplier_id": "s", "order_date": dt.date(2026, 3, 2), "lines": []},
        {"po_id": "after renewal", "supplier_id": "s", "order_date": dt.date(2026, 4, 1), "lines": []},
        {"po_id": "cancelled", "supplier_id": "s", "order_date": DAY, "status": "cancelled", "lines": line},
        {"po_id": "no expiry", "supplier_id": "null", "order_date": DAY, "lines": line},
        {"po_id": "unknown", "supplier_id": "x", "order_date": DAY, "lines": line},
        {"po_id": "no date", "supplier_id": "s", "lines": line},
    ])
    got = rows(rec.unlicensed_purchases(orders, suppliers), "po_id", "po_status", "supplier_name", "days_expired", "po_total_amount")
    assert got == [("empty", None, "first", 1, D("0.00")), ("late", "received", "first", 9, D("6.50"))]


COMMAND_DDL = (
    "command_id bigint, command_time timestamp, action string, idempotency_key string, operator string, product_id string, "
    "warehouse_id string, batch_number string, quantity int, expiry_date date, cost_price_per_unit decimal(10,2), "
    "sale_price_per_unit decimal(10,2), supplier_id string, sale_id string, reason string, po_id string"
)


def test_ledger_and_events_drift_apart_where_stock_was_short(spark):
    def stock(n, action, batch, quantity, reason=None):
        return (n, T0 + dt.timedelta(minutes=n), action, None, "u", "p", "w", batch, quantity, DAY, D("1.00"), D("2.00"), "s", None, reason, None)

    commands = spark.createDataFrame([
        stock(1, "stock_receive", "b1", 10), stock(2, "stock_adjust", "b1", -25, "lost"), stock(3, "stock_receive", "b2", 4),
    ], COMMAND_DDL)
    events = cmd.stock_command_events(commands)
    got = rows(rec.ledger_event_reconciliation(events, cmd.lot_ledger(events), cmd.order_replay(commands)))
    assert got == [("p", "w", "b1", 0, -15, -15), ("p", "w", "b2", 4, 4, 0)]


def test_of_equal_event_ids_the_latest_command_counts(spark):
    events = spark.createDataFrame(
        [("e", 1, "p", "w", "b1", 5), ("e", 2, "p", "w", "b2", 7)],
        "event_id string, command_id bigint, product_id string, warehouse_id string, batch_number string, quantity_delta int",
    )
    ledger = spark.createDataFrame([], cmd.LEDGER_SCHEMA).unionByName(
        events.select("command_id", F.lit("applied").alias("outcome")), allowMissingColumns=True
    )
    no_orders = cmd.order_replay(spark.createDataFrame([], COMMAND_DDL))
    assert rows(rec.ledger_event_reconciliation(events, ledger, no_orders)) == [("p", "w", "b1", 0, 0, 0), ("p", "w", "b2", 0, 7, 7)]


def test_reorder_points_against_sales_in_the_lead_time(spark):
    policies = spark.createDataFrame(
        [(1, "p", "w", 10, 7, True), (2, "p", "v", 10, 7, True), (3, "p", "w", 10, 7, False)],
        "policy_id bigint, product_id string, warehouse_id string, reorder_point int, lead_time_days int, active boolean",
    )
    velocity = spark.createDataFrame(
        [("p", "w", dt.date(2026, 3, 1), D("9.00")), ("p", "w", DAY, D("2.35"))],
        "product_id string, warehouse_id string, event_date date, rolling_30d_avg decimal(20,2)",
    )
    got = rows(inv.reorder_point_review(policies, velocity), "policy_id", "daily_demand", "lead_time_demand", "shortfall")
    assert got == [(1, D("2.35"), 17, 7), (2, None, None, None)]


def test_integrity_lists_every_check(spark):
    tables = {name: table(spark, name, []) for name in DECLARED}
    empty = integrity.integrity_checks(tables).collect()
    assert len(empty) == 24 and all(r["checked"] == r["violations"] == 0 for r in empty)
    tables["users"] = table(spark, "users", [{"user_id": "u"}])
    tables["invoices"] = table(spark, "invoices", [
        {"sale_id": "1", "user_id": "u", "status": "completed", "invoice_number": "n", "lines": [("i", "p", 0, None, None, None), None]},
        {"sale_id": "2", "user_id": "U", "status": "Completed", "invoice_number": "n", "lines": None},
        {"sale_id": "3", "user_id": "U", "status": None, "invoice_number": "n", "lines": []},
    ])
    found = {r["column_name"]: (r["checked"], r["violations"]) for r in integrity.integrity_checks(tables).collect()}
    assert {c: found[c] for c in found if found[c] != (0, 0)} == {
        "invoices.user_id": (3, 2), "invoices.status": (2, 1), "invoices.invoice_number": (3, 2),
        "invoices.lines.product_id": (1, 1), "invoices.lines.quantity_sold": (1, 1),
    }


def test_a_table_of_other_types_is_refused(spark):
    users = table(spark, "users", [])
    assert check_columns(users.withColumn("more", F.lit(1)), "users").columns == users.columns
    with pytest.raises(SchemaMismatch, match="role: missing"):
        check_columns(users.drop("role"), "users")
    with pytest.raises(SchemaMismatch, match="last_login: date"):
        check_columns(users.withColumn("last_login", F.to_date("last_login")), "users")
