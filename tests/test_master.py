"""Hand-worked cases of the reports over the operational tables, on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

from rxflow.operators import master
from rxflow.sources.schemas import DECLARED

DAY = dt.date(2026, 3, 10)
T0 = dt.datetime(2026, 3, 10, 9, 0)
HOUR = dt.timedelta(hours=1)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def table(spark, name, records):
    """Declared rows; columns that a record leaves out are null."""
    empty = spark.createDataFrame([], DECLARED[name])
    return spark.createDataFrame([tuple(r.get(c) for c in empty.columns) for r in records], empty.schema)


def sale(sale_id, hours, status, products, **more):
    lines = [(f"{sale_id}{i}", p, 1, D("3.00"), D("2.00"), D("2.00")) for i, p in enumerate(products)]
    return {"sale_id": sale_id, "sale_timestamp": T0 + hours * HOUR, "status": status, "lines": lines, **more}


def test_prescriptions_count_completed_sales_only(spark):
    prescriptions = table(spark, "prescriptions", [
        {"prescription_id": "r1", "customer_id": "c", "items": [("i", "p", None), ("j", "q", None)]},
        {"prescription_id": "r2", "customer_id": "unknown", "items": None},
    ])
    invoices = table(spark, "invoices", [
        sale("a", 0, "completed", ["p"], prescription_id="r1"), sale("b", 1, "completed", [], prescription_id="r1"),
        sale("c", 2, "returned", ["p"], prescription_id="r2"), sale("d", 3, "completed", ["p"]),
    ])
    customers = table(spark, "customers", [{"customer_id": "c", "full_name": "C"}])
    report = master.prescription_fill_rate(prescriptions, invoices, customers)
    columns = ("prescription_id", "customer_name", "prescribed_products", "linked_sales", "fulfilled")
    assert sorted(rows(report, *columns)) == [("r1", "C", 2, 2, True), ("r2", None, 0, 0, False)]


def test_controlled_sales_and_those_without_prescription(spark):
    products = table(spark, "products", [
        {"product_id": "x", "drug_schedule": "Schedule X"}, {"product_id": "n", "drug_schedule": "NDPS"},
        {"product_id": "h", "drug_schedule": "Schedule H"}, {"product_id": "none"},
    ])
    invoices = table(spark, "invoices", [
        sale("a", 0, "completed", ["x", "h", "n", "none"], prescription_id="r", user_id="u"),
        sale("b", 1, "completed", ["x"]), sale("c", 2, "cancelled", ["x"]),
    ])
    others = [table(spark, name, []) for name in ("customers", "prescriptions")]
    users = table(spark, "users", [{"user_id": "u", "username": "U"}])
    register = master.controlled_substance_register(invoices, products, *others, users)
    columns = ("sale_item_id", "product_id", "missing_prescription", "dispensed_by")
    assert rows(register, *columns) == [("b0", "x", True, None), ("a0", "x", False, "U"), ("a2", "n", False, "U")]
    assert rows(master.prescription_violations(register), "sale_item_id") == [("b0",)]


def test_doctors_by_distinct_prescriptions(spark):
    prescriptions = table(spark, "prescriptions", [
        {"prescription_id": "1", "doctor_name": "B", "prescription_date": DAY, "items": [("i", "p", None), ("j", "p", None)]},
        {"prescription_id": "2", "doctor_name": "B", "prescription_date": dt.date(2026, 1, 1), "items": [("k", "p", None)]},
        {"prescription_id": "3", "doctor_name": "A", "prescription_date": None, "items": [("l", "p", None), ("m", "unknown", None)]},
    ])
    products = table(spark, "products", [{"product_id": "p"}])
    report = master.doctor_prescribing_patterns(prescriptions, products)
    assert rows(report, "doctor_name", "product_id", "total_prescriptions", "last_prescription_date") == [("B", "p", 2, DAY), ("A", "p", 1, None)]


def test_suppliers_with_contacts_addresses_and_licences(spark):
    def supplier(name, days, contacts=None, addresses=None, status="active"):
        expiry = None if days is None else DAY + dt.timedelta(days=days)
        return {"supplier_id": name, "name": name, "license_expiry_date": expiry, "status": status, "contacts": contacts, "addresses": addresses}

    first, second, other = (("P", None, "1", None, True), ("Q", None, "2", None, True), ("R", None, "3", None, False))
    suppliers = table(spark, "suppliers", [
        supplier("a", -1, [first, second, other], [("shipping", "x", "X", None, None), ("billing", "y", "Y", None, None)]),
        supplier("b", 30, [other]), supplier("c", 31), supplier("d", 90), supplier("e", 91), supplier("f", None), supplier("g", -1, status="inactive"),
    ])
    licences = rows(master.supplier_license_expiry(suppliers, T0), "supplier_id", "days_until_expiry", "license_status", "contact_name")
    assert sorted(licences, key=repr) == [
        ("a", -1, "EXPIRED", "P"), ("a", -1, "EXPIRED", "Q"), ("b", 30, "CRITICAL", None), ("c", 31, "WARNING", None),
        ("d", 90, "WARNING", None), ("e", 91, "VALID", None), ("f", None, "VALID", None),
    ]
    directory = rows(master.supplier_directory(suppliers), "supplier_id", "contact_name", "city")
    assert sorted(directory, key=repr) == [("a", "P", "X"), ("a", "Q", "X"), *[(s, None, None) for s in "bcdef"]]


def test_payments_by_month_and_day(spark):
    def payment(day, amount, method="cash", payer="customer", status="completed"):
        return {"payment_date": dt.datetime(2026, *day), "amount": D(amount), "payment_method": method, "payer_type": payer, "status": status}

    payments = table(spark, "payments", [
        payment((3, 1, 0, 0), "1.50"), payment((3, 1, 23, 59), "2.00"), payment((3, 2, 0, 0), "4.00"), payment((2, 28, 23, 59), "8.00", "card"),
        payment((3, 1, 5, 0), "16.00", status="failed"), payment((3, 1, 5, 0), "32.00", payer="supplier"),
    ])
    assert rows(master.daily_collections(payments)) == [
        (dt.date(2026, 3, 2), "cash", 1, D("4.00")), (dt.date(2026, 3, 1), "cash", 2, D("3.50")), (dt.date(2026, 2, 28), "card", 1, D("8.00")),
    ]
    march, february = dt.date(2026, 3, 1), dt.date(2026, 2, 1)
    assert rows(master.payment_method_breakdown(payments)) == [
        (march, "supplier", "cash", "completed", 1, D("32.00")), (march, "customer", "cash", "failed", 1, D("16.00")),
        (march, "customer", "cash", "completed", 3, D("7.50")), (february, "customer", "card", "completed", 1, D("8.00")),
    ]


def test_customers_with_and_without_purchases(spark):
    customers = table(spark, "customers", [
        {"customer_id": "a", "date_of_birth": dt.date(2000, 3, 11), "government_id": "g"}, {"customer_id": "b", "date_of_birth": dt.date(2000, 3, 10)},
    ])
    invoices = table(spark, "invoices", [
        sale("1", 0, "completed", [], customer_id="a", total_amount_payable=D("5.00")),
        sale("2", 5, "returned", [], customer_id="a", total_amount_payable=D("7.00")),
    ])
    prescriptions = table(spark, "prescriptions", [{"prescription_id": "r", "customer_id": "a"}, {"prescription_id": "s", "customer_id": "a"}])
    columns = (
        "customer_id", "age_years", "id_verified", "total_purchases", "lifetime_value", "first_purchase_date", "last_purchase_date", "total_prescriptions",
    )
    assert sorted(rows(master.customer_summary(customers, invoices, prescriptions, T0), *columns)) == [
        ("a", 25, True, 2, D("5.00"), T0, T0 + 5 * HOUR, 2), ("b", 26, False, 0, None, None, None, 0),
    ]


def test_audit_rows_newest_first_without_credentials(spark):
    logs = table(spark, "audit_logs", [{"log_id": 1, "timestamp": T0, "user_id": "u"}, {"log_id": 2, "timestamp": T0}, {"log_id": 3, "timestamp": T0 + HOUR}])
    users = table(spark, "users", [{"user_id": "u", "username": "U", "role": "admin", "password_hash": "made up"}])
    report = master.audit_activity(logs, users)
    assert rows(report, "log_id", "username", "user_role") == [(3, None, None), (2, None, None), (1, "U", "admin")]
    assert "password_hash" not in report.columns


def test_recalled_products_count_in_any_sale(spark):
    products = table(spark, "products", [{"product_id": "r", "status": "recalled"}, {"product_id": "b", "status": "banned"}, {"product_id": "ok", "status": "active"}])
    invoices = table(spark, "invoices", [sale("1", 0, "returned", ["r", "ok"]), sale("2", 1, None, ["b"])])
    report = master.recalled_product_sales(invoices, products, table(spark, "customers", []), table(spark, "users", []))
    assert rows(report, "sale_item_id", "product_status") == [("20", "banned"), ("10", "recalled")]


def test_staff_work_and_idle_accounts(spark):
    def user(name, days, status="active"):
        return {"user_id": name, "status": status, "last_login": None if days is None else T0 - dt.timedelta(days=days)}

    users = table(spark, "users", [user("a", 1), user("b", 90), user("c", 91), user("d", None), user("e", 200, "inactive")])
    invoices = table(spark, "invoices", [
        sale("1", 0, "completed", [], user_id="a", total_amount_payable=D("5.00")), sale("2", 0, "returned", [], user_id="a", total_amount_payable=D("9.00")),
    ])
    commands = spark.createDataFrame([("stock_adjust", "a"), ("stock_adjust", "a"), ("stock_sell", "a"), ("stock_adjust", None)], "action string, operator string")
    orders = table(spark, "purchase_orders", [{"po_id": "p", "receipts": [("g", "a", T0, None), ("g", "a", T0, None), ("h", "b", T0, None)]}])
    columns = ("user_id", "completed_sales", "returns_processed", "total_revenue", "stock_adjustments_made", "grns_received")
    assert sorted(rows(master.staff_performance(users, invoices, commands, orders), *columns)) == [
        ("a", 1, 1, D("5.00"), 2, 1), ("b", 0, 0, None, 0, 1), ("c", 0, 0, None, 0, 0), ("d", 0, 0, None, 0, 0),
    ]
    assert rows(master.inactive_user_accounts(users, T0), "user_id", "days_since_login") == [("d", None), ("c", 91)]
