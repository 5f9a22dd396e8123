"""Integrity of the operational tables: references, allowed values, unique numbers, positive amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

C = F.col

# Column -> the table whose ids it refers to.
REFERENCES = {
    "products.supplier_id": "suppliers",
    "purchase_orders.supplier_id": "suppliers",
    "prescriptions.items.product_id": "products",
    "invoices.lines.product_id": "products",
    "purchase_orders.lines.product_id": "products",
    "invoices.user_id": "users",
    "purchase_orders.created_by": "users",
    "purchase_orders.receipts.received_by": "users",
    "audit_logs.user_id": "users",
    "prescriptions.customer_id": "customers",
    "invoices.customer_id": "customers",
    "invoices.prescription_id": "prescriptions",
    "payments.related_sale_id": "invoices",
    "payments.related_po_id": "purchase_orders",
}
ALLOWED = {
    "products.status": ("active", "discontinued", "banned", "recalled"),
    "invoices.status": ("completed", "returned", "cancelled"),
    "purchase_orders.status": ("pending", "approved", "received", "cancelled"),
    "payments.payer_type": ("customer", "supplier"),
    "payments.status": ("completed", "pending", "failed", "reversed"),
}
UNIQUE = ("invoices.invoice_number", "purchase_orders.po_number")
POSITIVE = ("payments.amount", "invoices.lines.quantity_sold", "purchase_orders.lines.quantity_ordered")

# The id column that references name, by table.
ID_COLUMNS = {
    "suppliers": "supplier_id", "products": "product_id", "users": "user_id", "customers": "customer_id",
    "prescriptions": "prescription_id", "invoices": "sale_id", "purchase_orders": "po_id",
}


def _rules() -> dict[str, str]:
    kinds = (("reference", REFERENCES), ("allowed", ALLOWED), ("unique", UNIQUE), ("positive", POSITIVE))
    return {column: rule for rule, columns in kinds for column in columns}


def _observed(column: str, rule: str) -> Column:
    """The column's values in one row, as (column_name, target, value, bad) entries.

    Values that need other rows (references, repeats) carry their text; the
    others are judged here and carry none, so they combine to one row a task.
    """
    path = column.split(".")[1:]

    def entry(value: Column) -> Column:
        text, bad = F.lit(None).cast("string"), F.lit(False)
        if rule in ("reference", "unique"):
            text = value
        elif rule == "allowed":
            bad = ~value.isin(*ALLOWED[column])
        else:
            bad = value <= 0
        entry = F.struct(
            F.lit(column).alias("column_name"), F.lit(REFERENCES.get(column)).cast("string").alias("target"),
            text.alias("value"), bad.alias("bad"),
        )
        return F.when(value.isNotNull(), entry)

    if len(path) == 1:
        return F.array(entry(C(path[0])))
    return F.coalesce(F.transform(C(path[0]), lambda item: entry(item[path[1]])), F.array())


def integrity_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """(column_name, rule, checked, violations), one row per check, also where there is nothing to check.

    Every table is scanned once for all of its columns.  Equal values are
    counted before they meet the ids, so a value in a third of all rows
    is one row by then.
    """
    rules, observed = _rules(), None
    for name, table in tables.items():
        columns = [_observed(c, r) for c, r in rules.items() if c.split(".")[0] == name]
        if columns:
            entries = table.select(F.explode(F.array_compact(F.concat(*columns))).alias("e")).select("e.*")
            observed = entries if observed is None else observed.unionByName(entries)
    counted = observed.groupBy("column_name", "target", "value").agg(F.count("*").alias("n"), F.count_if("bad").alias("bad"))
    ids = None
    for name, column in ID_COLUMNS.items():
        found = tables[name].select(F.lit(name).alias("target"), C(column).alias("value")).distinct()
        ids = found if ids is None else ids.unionByName(found)
    judged = counted.join(ids.withColumn("known", F.lit(True)), ["target", "value"], "left")
    broken = (
        F.when(C("target").isNotNull(), F.when(C("known"), F.lit(0)).otherwise(C("n")))
        .when(C("value").isNotNull(), C("n") - 1)
        .otherwise(C("bad"))
    )
    sums = judged.groupBy("column_name").agg(F.sum("n").alias("checked"), F.sum(broken).alias("violations"))
    listed = observed.sparkSession.createDataFrame(list(rules.items()), "column_name string, rule string")
    zero = F.lit(0).cast("bigint")
    return listed.join(sums, "column_name", "left").select(
        "column_name", "rule", F.coalesce("checked", zero).alias("checked"), F.coalesce("violations", zero).alias("violations")
    )
