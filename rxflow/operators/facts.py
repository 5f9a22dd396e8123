"""Fact loads: staged events joined to current dimension versions.

Loads are idempotent by ``event_id``: staged ids already in the fact table
are removed with a left anti join that reads only the id column of the
facts, so a rerun appends nothing.  Dimension lookups are plain equi-joins;
adaptive execution broadcasts a dimension when its measured size is small
and otherwise sort-merge joins, splitting a hot product's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions.times import month_start

C = F.col

INVENTORY_FACT_COLUMNS = [
    "event_id", "event_type", "event_time", "event_date", "event_month", "product_key", "warehouse_key",
    "supplier_key", "product_id", "warehouse_id", "supplier_id", "batch_number", "expiry_date", "quantity_delta",
    "adjustment_reason", "sale_id", "producer", "schema_version", "inserted_at",
]
PROCUREMENT_FACT_COLUMNS = [
    "event_id", "event_type", "event_time", "event_date", "event_month", "po_id", "product_key", "warehouse_key",
    "supplier_key", "product_id", "warehouse_id", "supplier_id", "ordered_quantity", "trigger_reason",
    "approved_by", "received_quantity", "reason", "inserted_at",
]
SALES_FACT_COLUMNS = [
    "event_id", "event_type", "event_time", "event_date", "event_month", "sale_id", "product_key", "warehouse_key",
    "product_id", "warehouse_id", "quantity", "unit_price", "currency", "customer_type", "original_event_id",
    "line_revenue", "inserted_at",
]


def _unloaded(staged: DataFrame, facts: DataFrame | None) -> DataFrame:
    """Staged events whose id no stored fact has.

    A redelivery may carry a corrected event time, so its id can be stored
    under any month; only the id column of the facts is read.
    """
    return staged if facts is None else staged.join(facts.select("event_id"), "event_id", "left_anti")


def _lookup(df: DataFrame, current: DataFrame, id_col: str, dim_id: str, key: str, how: str) -> DataFrame:
    dim = current.select(C(dim_id).alias(f"__{key}_id"), C(key))
    return df.join(dim, df[id_col] == dim[f"__{key}_id"], how).drop(f"__{key}_id")


def _stamp(df: DataFrame, as_of) -> DataFrame:
    return df.withColumn("event_month", month_start(C("event_time"))).withColumn(
        "inserted_at", F.lit(as_of).cast("timestamp")
    )


def inventory_facts(staged: DataFrame, facts: DataFrame | None, dims: dict[str, DataFrame], as_of) -> DataFrame:
    """New inventory facts: events whose product and warehouse have current versions.

    Events with unknown product or warehouse ids are not loaded and wait for
    a later run; the supplier key is optional.
    """
    new = _unloaded(staged, facts)
    new = _lookup(new, dims["product"], "product_id", "product_id", "product_key", "inner")
    new = _lookup(new, dims["warehouse"], "warehouse_id", "warehouse_id", "warehouse_key", "inner")
    new = _lookup(new, dims["supplier"], "supplier_id", "supplier_id", "supplier_key", "left")
    return _stamp(new, as_of).select(*INVENTORY_FACT_COLUMNS)


def procurement_facts(staged: DataFrame, facts: DataFrame | None, dims: dict[str, DataFrame], as_of) -> DataFrame:
    """New procurement facts; every staged event loads, dimension keys may be null."""
    new = _unloaded(staged, facts)
    new = _lookup(new, dims["product"], "product_id", "product_id", "product_key", "left")
    new = _lookup(new, dims["warehouse"], "warehouse_id", "warehouse_id", "warehouse_key", "left")
    new = _lookup(new, dims["supplier"], "supplier_id", "supplier_id", "supplier_key", "left")
    return _stamp(new, as_of).select(*PROCUREMENT_FACT_COLUMNS)


def sales_facts(
    staged: DataFrame, facts: DataFrame | None, dims: dict[str, DataFrame], as_of, literal: bool = False
) -> DataFrame:
    """New sales facts with signed revenue.

    A cancellation without price, currency or customer type takes each from
    the SALE_CREATED event (staged or already loaded) it names in
    ``original_event_id``; revenue is quantity x price, negated for a
    cancellation, decimal(12,2), null without a price.  ``literal=True``
    leaves cancellations unfilled, as the original load did, so their
    revenue is null and net revenue equals gross.
    """
    new = _unloaded(staged, facts)
    if literal:
        return _revenue(new, dims, as_of)
    created_cols = ["event_id", "unit_price", "currency", "customer_type"]
    originals = staged.filter(C("event_type") == "SALE_CREATED").select(*created_cols)
    if facts is not None:
        originals = originals.unionByName(facts.filter(C("event_type") == "SALE_CREATED").select(*created_cols))
    originals = originals.groupBy("event_id").agg(
        F.first("unit_price", ignorenulls=True).alias("__o_price"),
        F.first("currency", ignorenulls=True).alias("__o_currency"),
        F.first("customer_type", ignorenulls=True).alias("__o_ctype"),
    )
    cancels = new.filter(C("event_type") == "SALE_CANCELLED")
    others = new.filter(~(C("event_type") == "SALE_CANCELLED") | C("event_type").isNull())
    filled = (
        cancels.join(originals.withColumnRenamed("event_id", "__o_id"), C("original_event_id") == C("__o_id"), "left")
        .withColumn("unit_price", F.coalesce("unit_price", "__o_price"))
        .withColumn("currency", F.coalesce("currency", "__o_currency"))
        .withColumn("customer_type", F.coalesce("customer_type", "__o_ctype"))
        .drop("__o_id", "__o_price", "__o_currency", "__o_ctype")
    )
    return _revenue(others.unionByName(filled), dims, as_of)


def _revenue(new: DataFrame, dims: dict[str, DataFrame], as_of) -> DataFrame:
    # try_cast: a dirty quantity whose revenue does not fit decimal(12,2) yields null, not a failed job.
    revenue = (C("quantity") * C("unit_price")).try_cast("decimal(12,2)")
    new = new.withColumn(
        "line_revenue",
        F.when(C("event_type") == "SALE_CANCELLED", -revenue).otherwise(revenue).try_cast("decimal(12,2)"),
    )
    new = _lookup(new, dims["product"], "product_id", "product_id", "product_key", "left")
    new = _lookup(new, dims["warehouse"], "warehouse_id", "warehouse_id", "warehouse_key", "left")
    return _stamp(new, as_of).select(*SALES_FACT_COLUMNS)
