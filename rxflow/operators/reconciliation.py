"""Records that should agree, side by side: payments and invoices, ledger and events, orders and licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.operators.commands import applied_events, final_lots, order_receipt_events

C = F.col
LOT = ("product_id", "warehouse_id", "batch_number")


def sale_payment_reconciliation(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Sales whose completed payments differ from the amount due, and payments without an invoice.

    Only a completed sale is due.  A positive balance is owed by the
    customer, a negative one is owed back.
    """
    none = F.lit(0)
    paid = payments.filter(C("related_sale_id").isNotNull()).groupBy(C("related_sale_id").alias("__paid_sale")).agg(
        F.sum(F.when(C("status") == "completed", C("amount"))).alias("__paid")
    )
    due = F.coalesce(F.when(C("status") == "completed", C("total_amount_payable")), none).cast("decimal(12,2)")
    both = invoices.join(paid, C("sale_id") == C("__paid_sale"), "full_outer").select(
        F.coalesce("sale_id", "__paid_sale").alias("sale_id"), "invoice_number", "customer_id", C("status").alias("sale_status"),
        "sale_timestamp", due.alias("amount_due"), F.coalesce("__paid", none).cast("decimal(22,2)").alias("amount_paid"),
    )
    return both.withColumn("balance", (C("amount_due") - C("amount_paid")).cast("decimal(23,2)")).filter(C("balance") != 0)


def _known_at(extracts: Column, day: Column) -> Column:
    """Of a supplier's dated rows the latest up to ``day``, else the earliest."""
    by_then = F.filter(extracts, lambda e: e["extract_date"] <= day)
    return F.coalesce(F.try_element_at(by_then, F.lit(-1)), F.try_element_at(extracts, F.lit(1)))


def unlicensed_purchases(purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Orders, cancelled ones aside, placed after the supplier's licence as known on that day had expired.

    Suppliers are folded to one row each, with an entry per extract, so an
    order meets one row however many nights have landed.
    """
    row = F.struct("extract_date", "name", "drug_license_no", "license_expiry_date")
    known = suppliers.groupBy(C("supplier_id").alias("__sid")).agg(F.array_sort(F.collect_list(row)).alias("__extracts"))
    orders = purchase_orders.filter(C("order_date").isNotNull() & ~C("status").eqNullSafe("cancelled"))
    met = orders.join(known, C("supplier_id") == C("__sid")).withColumn("s", _known_at(C("__extracts"), C("order_date")))
    total = F.aggregate(
        F.coalesce("lines", F.array()),
        F.lit(0).cast("decimal(22,2)"),
        lambda total, line: (total + F.coalesce(line["line_total"], F.lit(0))).cast("decimal(22,2)"),
    )
    return met.filter(C("order_date") > C("s.license_expiry_date")).select(
        "po_id", "po_number", "order_date", C("status").alias("po_status"), "supplier_id", C("s.name").alias("supplier_name"),
        "s.drug_license_no", "s.license_expiry_date",
        F.datediff("order_date", "s.license_expiry_date").alias("days_expired"), total.alias("po_total_amount"),
    )


def ledger_event_reconciliation(events: DataFrame, ledger: DataFrame, order_replay: DataFrame) -> DataFrame:
    """Per lot, the ledger's stock on hand beside the sum of the events published for it.

    Published are the events of applied stock commands and the valid
    receipts of purchase orders.  The warehouse keeps one event per id, so of
    equal ids only that of the latest command counts; the others' lots stay
    in the result.
    """
    columns = ["event_id", "command_id", *LOT, "quantity_delta"]
    receipts = order_receipt_events(order_replay).filter("valid").select(*columns)
    published = applied_events(events, ledger).select(*columns).unionByName(receipts)
    latest = F.row_number().over(Window.partitionBy("event_id").orderBy(C("command_id").desc())) == 1
    zero = F.lit(0).cast("bigint")
    counted = published.withColumn("latest", latest).select(
        *LOT, zero.alias("ledger"), F.when(C("latest"), C("quantity_delta").cast("bigint")).otherwise(zero).alias("event")
    )
    held = final_lots(ledger).select(*LOT, C("quantity_on_hand").alias("ledger"), zero.alias("event"))
    lots = held.unionByName(counted).groupBy(*LOT).agg(
        F.coalesce(F.sum("ledger"), zero).alias("ledger_quantity"), F.coalesce(F.sum("event"), zero).alias("event_quantity")
    )
    return lots.withColumn("difference", C("event_quantity") - C("ledger_quantity"))
