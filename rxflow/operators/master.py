"""Analytics over the operational master tables.

Whenever a row has several child collections (invoice lines, prescription
items, payments, receipts) each child is aggregated to its parent's key on
its own before any join, so one child never multiplies another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

C = F.col

CONTROLLED_SCHEDULES = ("Schedule H1", "Schedule X", "NDPS")
RECALL_STATUSES = ("recalled", "banned")


def _as_of_date(as_of) -> F.Column:
    return F.to_date(F.lit(as_of).cast("timestamp"))


def prescription_fill_rate(prescriptions: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Per prescription: listed products, distinct completed sales that used it, filled or not."""
    sales = (
        invoices.filter((C("status") == "completed") & C("prescription_id").isNotNull())
        .groupBy(C("prescription_id").alias("__rx"))
        .agg(F.count_distinct("sale_id").alias("linked_sales"))
    )
    cust = customers.select(C("customer_id").alias("__cid"), C("full_name").alias("customer_name"))
    out = (
        prescriptions.withColumn("prescribed_products", F.coalesce(F.size("items"), F.lit(0)).cast("bigint"))
        .join(sales, C("prescription_id") == C("__rx"), "left")
        .join(cust, C("customer_id") == C("__cid"), "left")
        .withColumn("linked_sales", F.coalesce(C("linked_sales"), F.lit(0)).cast("bigint"))
    )
    return out.select(
        "prescription_id", "customer_id", "customer_name", "doctor_name", "prescription_date",
        "prescribed_products", "linked_sales", (C("linked_sales") > 0).alias("fulfilled"),
    )


def _sale_lines(invoices: DataFrame, status_filter: F.Column | None) -> DataFrame:
    inv = invoices if status_filter is None else invoices.filter(status_filter)
    return inv.select(
        "sale_id", "user_id", "customer_id", "prescription_id", "invoice_number", "sale_timestamp", "status",
        F.explode("lines").alias("l"),
    ).select("*", "l.*").drop("l")


def controlled_substance_register(
    invoices: DataFrame, products: DataFrame, customers: DataFrame, prescriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Completed sale lines of controlled products with buyer, prescription and dispenser."""
    lines = _sale_lines(invoices, C("status") == "completed")
    prod = products.filter(C("drug_schedule").isin(*CONTROLLED_SCHEDULES)).select(
        C("product_id").alias("__pid"), "brand_name", "generic_name", "drug_schedule"
    )
    out = (
        lines.join(prod, C("product_id") == C("__pid"), "inner")
        .join(
            customers.select(C("customer_id").alias("__cid"), C("full_name").alias("customer_name"), "government_id"),
            C("customer_id") == C("__cid"),
            "left",
        )
        .join(
            prescriptions.select(C("prescription_id").alias("__rx"), "doctor_name", "prescription_date"),
            C("prescription_id") == C("__rx"),
            "left",
        )
        .join(users.select(C("user_id").alias("__uid"), C("username").alias("dispensed_by")), C("user_id") == C("__uid"), "left")
    )
    return out.select(
        "sale_item_id", "sale_id", "invoice_number", "sale_timestamp", "product_id", "brand_name", "generic_name",
        "drug_schedule", "quantity_sold", "mrp_at_sale", "price_per_unit_at_sale", "customer_id", "customer_name",
        "government_id", "prescription_id", "doctor_name", "prescription_date",
        C("prescription_id").isNull().alias("missing_prescription"), "dispensed_by",
    ).orderBy(C("sale_timestamp").desc_nulls_last(), C("sale_item_id").asc_nulls_last())


def prescription_violations(register: DataFrame) -> DataFrame:
    """Controlled-substance lines sold without a linked prescription id."""
    return register.filter(C("missing_prescription")).orderBy(
        C("sale_timestamp").desc_nulls_last(), C("sale_item_id").asc_nulls_last()
    )


def doctor_prescribing_patterns(prescriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Per (doctor, product): distinct prescriptions and the latest date, most first."""
    items = prescriptions.select(
        "prescription_id", "doctor_name", "prescription_date", F.explode("items").alias("i")
    ).select("prescription_id", "doctor_name", "prescription_date", C("i.product_id").alias("product_id"))
    agg = items.groupBy("doctor_name", "product_id").agg(
        F.count_distinct("prescription_id").alias("total_prescriptions"),
        F.max("prescription_date").alias("last_prescription_date"),
    )
    prod = products.select(
        C("product_id").alias("__pid"), "brand_name", "generic_name", "drug_schedule", "therapeutic_class"
    )
    return (
        agg.join(prod, C("product_id") == C("__pid"), "inner")
        .select(
            "doctor_name", "product_id", "brand_name", "generic_name", "drug_schedule", "therapeutic_class",
            "total_prescriptions", "last_prescription_date",
        )
        .orderBy(C("total_prescriptions").desc(), C("doctor_name").asc_nulls_last(), C("product_id").asc_nulls_last())
    )


def _primary_contacts(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(C("supplier_id").alias("__sid"), F.explode("contacts").alias("c")).filter(
        C("c.is_primary") == F.lit(True)
    ).select("__sid", "c.*")


def license_status(days: F.Column) -> F.Column:
    """EXPIRED (< 0), CRITICAL (<= 30), WARNING (<= 90), else VALID (also for no date)."""
    return (
        F.when(days < 0, F.lit("EXPIRED"))
        .when(days <= 30, F.lit("CRITICAL"))
        .when(days <= 90, F.lit("WARNING"))
        .otherwise(F.lit("VALID"))
    )


def supplier_license_expiry(suppliers: DataFrame, as_of) -> DataFrame:
    """Active suppliers, one row per primary contact (or one without), with licence status."""
    active = suppliers.filter(C("status") == "active")
    contacts = _primary_contacts(active)
    out = active.join(contacts, C("supplier_id") == C("__sid"), "left")
    days = F.datediff(C("license_expiry_date"), _as_of_date(as_of))
    return out.select(
        "supplier_id", "name", "drug_license_no", "license_expiry_date",
        days.cast("int").alias("days_until_expiry"), license_status(days).alias("license_status"),
        "contact_name", C("phone").alias("contact_phone"), C("email").alias("contact_email"),
    )


def supplier_directory(suppliers: DataFrame) -> DataFrame:
    """Active suppliers x (primary contacts) x (shipping addresses), keeping suppliers lacking either."""
    active = suppliers.filter(C("status") == "active")
    contacts = _primary_contacts(active).select(
        C("__sid").alias("__c_sid"), "contact_name", C("role").alias("contact_role"),
        C("phone").alias("contact_phone"), C("email").alias("contact_email"),
    )
    addresses = (
        active.select(C("supplier_id").alias("__a_sid"), F.explode("addresses").alias("a"))
        .filter(C("a.type") == "shipping")
        .select("__a_sid", "a.address_line_1", "a.city", "a.state", "a.pincode")
    )
    out = active.join(contacts, C("supplier_id") == C("__c_sid"), "left").join(
        addresses, C("supplier_id") == C("__a_sid"), "left"
    )
    return out.select(
        "supplier_id", "name", "gstin", "supplier_type", "payment_terms", "typical_lead_time_days", "contact_name",
        "contact_role", "contact_phone", "contact_email", "address_line_1", "city", "state", "pincode",
    )


def accounts_payable(
    purchase_orders: DataFrame, payments: DataFrame, suppliers: DataFrame, as_of, literal: bool = False
) -> DataFrame:
    """Outstanding amount per non-cancelled order with lines; lines and payments summed separately.

    ``literal=True`` joins lines and payments before summing, as the original
    view did, so each sum is multiplied by the other child's row count.
    """
    pos = purchase_orders.filter(~(C("status") == "cancelled") | C("status").isNull()).filter(F.size("lines") > 0)
    lines = pos.select("po_id", F.explode("lines").alias("l"))
    done = payments.filter((C("status") == "completed") & C("related_po_id").isNotNull())
    if literal:
        joined = lines.join(done.select(C("related_po_id").alias("__ppo"), "amount"), C("po_id") == C("__ppo"), "left")
        sums = joined.groupBy(C("po_id").alias("__tpo")).agg(
            F.sum("l.line_total").alias("po_total_amount"), F.sum("amount").alias("__paid")
        )
        totals = sums.select("__tpo", "po_total_amount")
        paid = sums.select(C("__tpo").alias("__ppo"), "__paid")
    else:
        totals = lines.groupBy(C("po_id").alias("__tpo")).agg(F.sum("l.line_total").alias("po_total_amount"))
        paid = done.groupBy(C("related_po_id").alias("__ppo")).agg(F.sum("amount").alias("__paid"))
    sup = suppliers.select(C("supplier_id").alias("__sid"), C("name").alias("supplier_name"))
    out = (
        pos.join(totals, C("po_id") == C("__tpo"), "inner")
        .join(paid, C("po_id") == C("__ppo"), "left")
        .join(sup, C("supplier_id") == C("__sid"), "left")
        .withColumn("amount_paid", F.coalesce(C("__paid"), F.lit(0)).cast("decimal(22,2)"))
        .withColumn("po_total_amount", C("po_total_amount").cast("decimal(22,2)"))
        .withColumn("outstanding_amount", (C("po_total_amount") - C("amount_paid")).cast("decimal(23,2)"))
        .filter(C("outstanding_amount") > 0)
    )
    return out.select(
        "po_id", "po_number", "supplier_id", "supplier_name", "order_date", C("status").alias("po_status"),
        "po_total_amount", "amount_paid", "outstanding_amount",
        F.datediff(_as_of_date(as_of), C("order_date")).cast("int").alias("age_days"),
    ).orderBy(C("outstanding_amount").desc_nulls_last(), C("po_id").asc_nulls_last())


def payment_method_breakdown(payments: DataFrame) -> DataFrame:
    """Count and amount per UTC month, payer type, method and status."""
    month = F.trunc(F.to_date("payment_date"), "month")
    return (
        payments.groupBy(month.alias("month"), "payer_type", "payment_method", "status")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast("decimal(22,2)").alias("total_amount"))
        .orderBy(C("month").desc_nulls_last(), C("total_amount").desc_nulls_last())
    )


def daily_collections(payments: DataFrame) -> DataFrame:
    """Completed customer payments per UTC day and method, newest day first."""
    return (
        payments.filter((C("payer_type") == "customer") & (C("status") == "completed"))
        .groupBy(F.to_date("payment_date").alias("collection_date"), "payment_method")
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast("decimal(22,2)").alias("total_collected"))
        .orderBy(C("collection_date").desc_nulls_last(), C("payment_method").asc_nulls_last())
    )


def customer_summary(customers: DataFrame, invoices: DataFrame, prescriptions: DataFrame, as_of) -> DataFrame:
    """Per customer: age, verification, purchases, lifetime value, first/last purchase, prescriptions."""
    sales = invoices.filter(C("customer_id").isNotNull()).groupBy(C("customer_id").alias("__sc")).agg(
        F.count_distinct("sale_id").alias("total_purchases"),
        F.sum(F.when(C("status") == "completed", C("total_amount_payable"))).alias("lifetime_value"),
        F.min("sale_timestamp").alias("first_purchase_date"),
        F.max("sale_timestamp").alias("last_purchase_date"),
    )
    rx = prescriptions.filter(C("customer_id").isNotNull()).groupBy(C("customer_id").alias("__rc")).agg(
        F.count_distinct("prescription_id").alias("total_prescriptions")
    )
    as_of_date = _as_of_date(as_of)
    age = F.expr("timestampdiff(YEAR, date_of_birth, __as_of)")
    out = (
        customers.withColumn("__as_of", as_of_date)
        .join(sales, C("customer_id") == C("__sc"), "left")
        .join(rx, C("customer_id") == C("__rc"), "left")
    )
    return out.select(
        "customer_id", "full_name", "phone", "email", "date_of_birth", age.cast("int").alias("age_years"),
        C("government_id").isNotNull().alias("id_verified"),
        F.coalesce(C("total_purchases"), F.lit(0)).cast("bigint").alias("total_purchases"),
        C("lifetime_value").cast("decimal(22,2)").alias("lifetime_value"),
        "first_purchase_date", "last_purchase_date",
        F.coalesce(C("total_prescriptions"), F.lit(0)).cast("bigint").alias("total_prescriptions"),
    )


def audit_activity(audit_logs: DataFrame, users: DataFrame) -> DataFrame:
    """Audit rows with the acting user's name and role; credentials never selected."""
    u = users.select(C("user_id").alias("__uid"), "username", C("role").alias("user_role"))
    return (
        audit_logs.join(u, C("user_id") == C("__uid"), "left")
        .select(
            "log_id", "timestamp", "user_id", "username", "user_role", "action", "entity", "entity_id",
            "old_values", "new_values", "ip_address",
        )
        .orderBy(C("timestamp").desc_nulls_last(), C("log_id").desc_nulls_last())
    )


def recalled_product_sales(invoices: DataFrame, products: DataFrame, customers: DataFrame, users: DataFrame) -> DataFrame:
    """Every sale line (any status, any date) of a product now recalled or banned."""
    lines = _sale_lines(invoices, None)
    prod = products.filter(C("status").isin(*RECALL_STATUSES)).select(
        C("product_id").alias("__pid"), "brand_name", "generic_name", C("status").alias("product_status")
    )
    out = (
        lines.join(prod, C("product_id") == C("__pid"), "inner")
        .join(customers.select(C("customer_id").alias("__cid"), C("full_name").alias("customer_name")), C("customer_id") == C("__cid"), "left")
        .join(users.select(C("user_id").alias("__uid"), C("username").alias("dispensed_by")), C("user_id") == C("__uid"), "left")
    )
    return out.select(
        "sale_item_id", "sale_id", "invoice_number", "sale_timestamp", "product_id", "brand_name", "generic_name",
        "product_status", "quantity_sold", "line_total", "customer_name", "dispensed_by",
    ).orderBy(C("sale_timestamp").desc_nulls_last(), C("sale_item_id").asc_nulls_last())


def staff_performance(users: DataFrame, invoices: DataFrame, commands: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Per active user: completed sales, returns, revenue, adjustments and goods receipts."""
    sales = invoices.filter(C("user_id").isNotNull()).groupBy(C("user_id").alias("__su")).agg(
        F.count_distinct(F.when(C("status") == "completed", C("sale_id"))).alias("completed_sales"),
        F.count_distinct(F.when(C("status") == "returned", C("sale_id"))).alias("returns_processed"),
        F.sum(F.when(C("status") == "completed", C("total_amount_payable"))).alias("total_revenue"),
    )
    adjustments = (
        commands.filter((C("action") == "stock_adjust") & C("operator").isNotNull())
        .groupBy(C("operator").alias("__au"))
        .agg(F.count(F.lit(1)).alias("stock_adjustments_made"))
    )
    receipts = (
        purchase_orders.select(F.explode("receipts").alias("r"))
        .filter(C("r.received_by").isNotNull())
        .groupBy(C("r.received_by").alias("__ru"))
        .agg(F.count_distinct("r.grn_id").alias("grns_received"))
    )
    out = (
        users.filter(C("status") == "active")
        .join(sales, C("user_id") == C("__su"), "left")
        .join(adjustments, C("user_id") == C("__au"), "left")
        .join(receipts, C("user_id") == C("__ru"), "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id", "username", "full_name", "role",
        F.coalesce(C("completed_sales"), zero).alias("completed_sales"),
        F.coalesce(C("returns_processed"), zero).alias("returns_processed"),
        C("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce(C("stock_adjustments_made"), zero).alias("stock_adjustments_made"),
        F.coalesce(C("grns_received"), zero).alias("grns_received"),
        "last_login", C("status").alias("account_status"),
    )


def inactive_user_accounts(users: DataFrame, as_of) -> DataFrame:
    """Active users who never logged in or not within 90 days of as_of."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    stale = C("last_login").isNull() | (C("last_login") < as_of_ts - F.expr("INTERVAL 90 DAYS"))
    days = F.datediff(F.to_date(as_of_ts), F.to_date("last_login"))
    return (
        users.filter((C("status") == "active") & stale)
        .select("user_id", "username", "full_name", "role", "last_login", days.cast("int").alias("days_since_login"), "status")
        .orderBy(C("days_since_login").desc_nulls_first(), C("user_id").asc_nulls_last())
    )
