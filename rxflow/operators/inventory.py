"""Stock views over inventory facts: balances, snapshot, risk and reorders.

All per-lot work is a hash aggregate with map-side partial aggregation, so
a product that appears in a large share of events is combined on the map
side before the shuffle.  Dimension attributes are joined after aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.functions.ids import sha256_hex

C = F.col

LOT = ["product_id", "warehouse_id", "batch_number"]
OPEN_ORDER_EXCLUDED = ("CANCELLED", "RECEIVED")


def lot_state(facts: DataFrame) -> DataFrame:
    """Per lot the summed quantity and the latest attributes, each led by its (event_time, event_id)."""
    latest = F.struct("event_time", "event_id")
    return facts.groupBy(*LOT).agg(
        F.sum(C("quantity_delta").cast("bigint")).alias("current_quantity"),
        F.max(latest).alias("latest"),
        F.max_by(F.struct("product_key", "warehouse_key"), latest).alias("keys"),
        F.max(F.when(C("supplier_id").isNotNull(), F.struct("event_time", "event_id", "supplier_id"))).alias("supplier_at"),
        F.max(F.when(C("expiry_date").isNotNull(), F.struct("event_time", "event_id", "expiry_date"))).alias("expiry_at"),
        F.max("inserted_at").alias("inserted_at"),
    )


def balances_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        *LOT,
        C("keys.product_key").alias("product_key"),
        C("keys.warehouse_key").alias("warehouse_key"),
        C("supplier_at.supplier_id").alias("supplier_id"),
        C("expiry_at.expiry_date").alias("expiry_date"),
        "current_quantity",
        C("latest.event_time").alias("last_event_time"),
    )


def lot_balances(facts: DataFrame, literal: bool = False) -> DataFrame:
    """One row per lot (exact text): summed signed deltas, latest time, and the
    latest keys, supplier and expiry (by event time, then larger event id;
    supplier and expiry from the latest event that has one).

    ``literal=True`` groups as the original balance view did: by the three
    surrogate keys, the three ids, batch and expiry, so a lot whose receipts
    carry a supplier and whose sales do not splits into several rows.
    """
    if literal:
        keys = ["product_key", "warehouse_key", "supplier_key", "product_id", "warehouse_id", "supplier_id", "batch_number", "expiry_date"]
        return facts.groupBy(*keys).agg(
            F.sum(C("quantity_delta").cast("bigint")).alias("current_quantity"), F.max("event_time").alias("last_event_time")
        )
    return balances_from_state(lot_state(facts))


def stock_snapshot(balances: DataFrame, products: DataFrame, warehouses: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Non-empty lots (negatives stay) with current product, warehouse and supplier attributes.

    Product and warehouse must have a current version; the supplier is the
    lot's own, else the product's, and is optional.
    """
    p = products.select(
        C("product_id").alias("__pid"), "brand_name", "generic_name", "form_factor", "hsn_code",
        C("supplier_id").alias("__p_supplier"),
    )
    w = warehouses.select(C("warehouse_id").alias("__wid"), C("name").alias("warehouse_name"), "temperature_range")
    s = suppliers.select(C("supplier_id").alias("__sid"), C("name").alias("supplier_name"), "gstin")
    lots = balances.filter(C("current_quantity") != 0)
    out = (
        lots.join(p, C("product_id") == C("__pid"), "inner")
        .join(w, C("warehouse_id") == C("__wid"), "inner")
        .withColumn("supplier_id", F.coalesce(C("supplier_id"), C("__p_supplier")))
    )
    out = out.join(s, C("supplier_id") == C("__sid"), "left")
    return out.select(
        "product_id", "brand_name", "generic_name", "form_factor", "hsn_code", "supplier_id", "supplier_name",
        "gstin", "warehouse_id", "warehouse_name", "temperature_range", "batch_number", "expiry_date",
        "current_quantity", "last_event_time",
    )


SNAPSHOT_COLUMNS = [*LOT, "supplier_id", "expiry_date", "current_quantity", "last_event_time"]


def snapshot_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh balances into a stored snapshot: one row per lot in either.

    'upserted' rows carry the fresh values (zero lots stay); 'deleted' rows
    are lots only in the stored snapshot, with their stored values.  The next
    stored snapshot is the 'upserted' rows.
    """
    upserted = fresh.select(*SNAPSHOT_COLUMNS).withColumn("action", F.lit("upserted"))
    deleted = stored.select(*SNAPSHOT_COLUMNS).join(fresh.select(*LOT), LOT, "left_anti").withColumn(
        "action", F.lit("deleted")
    )
    return upserted.unionByName(deleted)


def risk_status(quantity: F.Column, point: F.Column) -> F.Column:
    """OUT_OF_STOCK (<= 0), BELOW_THRESHOLD (< point), APPROACHING_THRESHOLD (< 1.25 x point), HEALTHY.

    1.25 x point is compared exactly as 4 x quantity < 5 x point.
    """
    return (
        F.when(quantity <= 0, F.lit("OUT_OF_STOCK"))
        .when(quantity < point, F.lit("BELOW_THRESHOLD"))
        .when(quantity * 4 < point.cast("bigint") * 5, F.lit("APPROACHING_THRESHOLD"))
        .otherwise(F.lit("HEALTHY"))
    )


def _active_policy_columns(policies: DataFrame) -> DataFrame:
    return policies.filter(C("active")).select(
        C("product_id").alias("__pp"), C("warehouse_id").alias("__pw"), "reorder_point", "reorder_quantity",
        "preferred_supplier_id",
    )


def reorder_risk(balances: DataFrame, policies: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Lots with an active policy for their (product, warehouse), classified by risk."""
    pol = _active_policy_columns(policies)
    lots = balances.join(pol, (C("product_id") == C("__pp")) & (C("warehouse_id") == C("__pw")), "inner")
    lots = lots.join(
        products.select(C("product_id").alias("__pid"), "brand_name"), C("product_id") == C("__pid"), "left"
    ).join(
        warehouses.select(C("warehouse_id").alias("__wid"), C("name").alias("warehouse_name")),
        C("warehouse_id") == C("__wid"),
        "left",
    )
    return lots.select(
        *LOT, "brand_name", "warehouse_name", "current_quantity", "reorder_point", "reorder_quantity",
        (C("reorder_point").cast("bigint") - C("current_quantity")).alias("quantity_gap"),
        risk_status(C("current_quantity"), C("reorder_point")).alias("risk_status"),
    )


def draft_reorders(
    balances: DataFrame, policies: DataFrame, orders: DataFrame, products: DataFrame, as_of
) -> DataFrame:
    """One DRAFT order per (product, warehouse) with a lot below its active point and no open order.

    The id is the SHA-256 hex of product, warehouse and the as_of UTC date
    joined by '|', so a second run on the same day drafts nothing new.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    pol = _active_policy_columns(policies)
    low = (
        balances.join(pol, (C("product_id") == C("__pp")) & (C("warehouse_id") == C("__pw")), "inner")
        .filter(C("current_quantity") < C("reorder_point"))
        .select("product_id", "warehouse_id", "reorder_quantity", "preferred_supplier_id")
        .dropDuplicates(["product_id", "warehouse_id"])
    )
    open_orders = orders.filter(~C("status").isin(*OPEN_ORDER_EXCLUDED) | C("status").isNull()).select(
        "product_id", "warehouse_id"
    )
    pairs = low.join(open_orders, ["product_id", "warehouse_id"], "left_anti")
    pairs = pairs.join(
        products.select(C("product_id").alias("__pid"), C("supplier_id").alias("__p_supplier")),
        C("product_id") == C("__pid"),
        "left",
    )
    drafts = pairs.select(
        sha256_hex(C("product_id"), C("warehouse_id"), F.date_format(as_of_ts, "yyyy-MM-dd")).alias("po_id"),
        "product_id",
        "warehouse_id",
        F.coalesce(C("preferred_supplier_id"), C("__p_supplier"), F.lit("UNKNOWN")).alias("supplier_id"),
        C("reorder_quantity").alias("ordered_quantity"),
        F.lit("AUTO_REORDER").alias("trigger_reason"),
        F.lit("DRAFT").alias("status"),
        as_of_ts.alias("created_at"),
    )
    return drafts.join(orders.select("po_id"), "po_id", "left_anti")


def order_status_list(orders: DataFrame, products: DataFrame, warehouses: DataFrame, suppliers: DataFrame, status=None) -> DataFrame:
    """Pending orders with names, optionally one status, newest first then po_id."""
    if status is not None:
        orders = orders.filter(C("status") == F.lit(status))
    out = (
        orders.join(products.select(C("product_id").alias("__pid"), "brand_name"), C("product_id") == C("__pid"), "left")
        .join(
            warehouses.select(C("warehouse_id").alias("__wid"), C("name").alias("warehouse_name")),
            C("warehouse_id") == C("__wid"),
            "left",
        )
        .join(
            suppliers.select(C("supplier_id").alias("__sid"), C("name").alias("supplier_name")),
            C("supplier_id") == C("__sid"),
            "left",
        )
    )
    return out.select(
        "po_id", "product_id", "brand_name", "warehouse_id", "warehouse_name", "supplier_id", "supplier_name",
        "ordered_quantity", "trigger_reason", "status", "created_at", "approved_at", "sent_at", "received_at",
        "approved_by",
    ).orderBy(C("created_at").desc_nulls_last(), C("po_id").asc_nulls_last())


def recent_movements(staged: DataFrame, limit: int = 50) -> DataFrame:
    """Latest staged movements, newest first (ties by larger id); page size clamped to 1..500."""
    n = max(1, min(500, int(limit)))
    return (
        staged.select(
            "event_id", "event_type", "event_time", "product_id", "warehouse_id", "batch_number", "quantity_delta",
            "adjustment_reason",
        )
        .orderBy(C("event_time").desc_nulls_last(), C("event_id").desc_nulls_last())
        .limit(n)
    )


def expiring_stock(balances: DataFrame, products: DataFrame, warehouses: DataFrame, as_of, within_days: int = 90) -> DataFrame:
    """Lots with stock on hand whose expiry falls within ``within_days`` of as_of (already expired included).

    Soonest expiry first; ``days_to_expiry`` is negative for expired lots.
    """
    as_of_date = F.to_date(F.lit(as_of).cast("timestamp"))
    days = F.datediff(C("expiry_date"), as_of_date)
    lots = balances.filter((C("current_quantity") > 0) & C("expiry_date").isNotNull() & (days <= within_days))
    out = lots.join(
        products.select(C("product_id").alias("__pid"), "brand_name", "generic_name"), C("product_id") == C("__pid"), "left"
    ).join(
        warehouses.select(C("warehouse_id").alias("__wid"), C("name").alias("warehouse_name")),
        C("warehouse_id") == C("__wid"),
        "left",
    )
    return out.select(
        *LOT, "brand_name", "generic_name", "warehouse_name", "expiry_date", days.cast("int").alias("days_to_expiry"),
        "current_quantity",
        F.when(days < 0, F.lit("EXPIRED")).when(days <= 30, F.lit("EXPIRES_30D")).otherwise(F.lit("EXPIRES_90D")).alias("expiry_band"),
    ).orderBy(C("expiry_date").asc_nulls_last(), *[C(c).asc_nulls_last() for c in LOT])


def monthly_stock_movements(facts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units moved per month, warehouse and movement type (signed sums and counts of facts)."""
    agg = facts.groupBy("event_month", "warehouse_id", "event_type").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(C("quantity_delta").cast("bigint")).alias("net_units"),
        F.sum(F.abs(C("quantity_delta")).cast("bigint")).alias("gross_units"),
    )
    return agg.join(
        warehouses.select(C("warehouse_id").alias("__wid"), C("name").alias("warehouse_name")),
        C("warehouse_id") == C("__wid"),
        "left",
    ).select("event_month", "warehouse_id", "warehouse_name", "event_type", "movements", "net_units", "gross_units")


def stock_valuation(final_lots: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock on hand per warehouse valued at the lots' receipt cost and sale prices.

    ``final_lots`` is the lot table of the command-log ledger (quantity on
    hand with first-receipt prices); empty lots are counted but add no value.
    """
    value = lambda price: F.sum((C("quantity_on_hand") * C(price)).cast("decimal(22,2)"))
    agg = final_lots.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count_if(C("quantity_on_hand") > 0).alias("lots_in_stock"),
        F.sum("quantity_on_hand").cast("bigint").alias("units_on_hand"),
        value("cost_price_per_unit").cast("decimal(22,2)").alias("cost_value"),
        value("sale_price_per_unit").cast("decimal(22,2)").alias("sale_value"),
    )
    return agg.join(
        warehouses.select(C("warehouse_id").alias("__wid"), C("name").alias("warehouse_name")),
        C("warehouse_id") == C("__wid"),
        "left",
    ).select("warehouse_id", "warehouse_name", "lots", "lots_in_stock", "units_on_hand", "cost_value", "sale_value")


def reorder_point_review(policies: DataFrame, velocity: DataFrame) -> DataFrame:
    """Every active policy's reorder point beside the units its warehouse sells during the lead time.

    Daily demand is the latest 30-active-day mean of the pair's sales; a
    positive shortfall means that the policy reorders too late.  Policies
    without sales stay, with unknown demand.
    """
    demand = velocity.groupBy(C("product_id").alias("__pid"), C("warehouse_id").alias("__wid")).agg(
        F.max_by("rolling_30d_avg", "event_date").alias("daily_demand")
    )
    pair = (C("product_id") == C("__pid")) & (C("warehouse_id") == C("__wid"))
    during = F.ceil(C("daily_demand") * C("lead_time_days")).cast("bigint")
    return policies.filter("active").join(demand, pair, "left").withColumn("lead_time_demand", during).select(
        "policy_id", "product_id", "warehouse_id", "reorder_point", "lead_time_days", "daily_demand", "lead_time_demand",
        (C("lead_time_demand") - C("reorder_point")).alias("shortfall"),
    )


def stockout_periods(facts: DataFrame) -> DataFrame:
    """Every unbroken period in which a warehouse had none of a product, with the lowest stock in it.

    A product that is sold all day everywhere may have most of the movements.
    So stock runs month by month from each month's opening stock, and only the
    moments at which it ran out or came back are put in order over all months.
    """
    pair, month = ["product_id", "warehouse_id"], F.trunc("event_time", "month").alias("month")
    moments = facts.groupBy(*pair, month, "event_time").agg(F.sum(C("quantity_delta").cast("bigint")).alias("change"))
    before = Window.partitionBy(*pair).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = moments.groupBy(*pair, "month").agg(F.sum("change").alias("change"))
    opening = months.select(*pair, "month", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("opening"))

    in_month = Window.partitionBy(*pair, "month").orderBy("event_time")
    stock = moments.join(opening, [*pair, "month"]).withColumn("stock", C("opening") + F.sum("change").over(in_month))
    stock = stock.withColumn("out", C("stock") <= 0)
    turned = F.coalesce(F.lag("out").over(in_month) != C("out"), F.lit(True))
    runs = stock.withColumn("turned", turned).withColumn("run", F.sum(C("turned").cast("int")).over(in_month))
    runs = runs.groupBy(*pair, "month", "run", "out").agg(F.min("event_time").alias("begin"), F.min("stock").alias("lowest"))

    # Runs of one kind on either side of a month's end are one period.
    in_order = Window.partitionBy(*pair).orderBy("begin")
    runs = runs.withColumn("new", F.coalesce(F.lag("out").over(in_order) != C("out"), F.lit(True)))
    periods = runs.withColumn("period", F.sum(C("new").cast("int")).over(in_order)).groupBy(*pair, "period", "out")
    periods = periods.agg(F.min("begin").alias("out_from"), F.min("lowest").alias("lowest_stock"))
    back = F.lead("out_from").over(Window.partitionBy(*pair).orderBy("period"))
    return periods.withColumn("back_at", back).filter("out").select(*pair, "out_from", "back_at", "lowest_stock")


def recall_trace(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Every lot of a recalled or banned product: its suppliers, what is left of it, and the sales that took units.

    ``movements`` are valid stock events, also those of closed warehouses, and
    ``products`` the latest extract.  Lots without stock stay, because their
    buyers must still be told.
    """
    recalled = products.filter(C("status").isin("recalled", "banned")).select("product_id", "brand_name", C("status").alias("product_status"))
    lot = ["product_id", "warehouse_id", "batch_number"]
    received, sold, units = C("event_type") == "STOCK_RECEIVED", C("event_type") == "STOCK_SOLD", C("quantity_delta").cast("bigint")

    def total(rows: F.Column, amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(rows, amount)), F.lit(0))

    return movements.join(recalled, "product_id").groupBy(*lot, "brand_name", "product_status").agg(
        total(received, units).alias("units_received"), total(sold, -units).alias("units_sold"), F.sum(units).alias("units_on_hand"),
        F.array_sort(F.collect_set(F.when(received, C("supplier_id")))).alias("supplier_ids"),
        F.array_sort(F.collect_set(F.when(sold, C("sale_id")))).alias("sale_ids"),
    ).select(*lot, "brand_name", "product_status", "units_received", "units_sold", "units_on_hand", "supplier_ids", "sale_ids")
