"""Named queries: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a landing folder holding one ``<table>.parquet`` per landed
table (Bronze deliveries, master extracts, operational records, command
log).  Queries whose job persists something write below a fresh folder under
the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.functions.ranking import group_positions
from rxflow.functions.times import month_start
from rxflow.operators import commands as cmd
from rxflow.operators import dimensions as dims
from rxflow.operators import forecast, integrity, master, reconciliation
from rxflow.operators import inventory as inv
from rxflow.operators import observability as obs
from rxflow.operators.events import DOMAINS, contract_codes, parse_events, silver_messages
from rxflow.operators.silver import quarantine_rows
from rxflow.plans import jobs
from rxflow.plans.warehouse import EXTRACT_TABLES, Warehouse
from rxflow.session import configure, new_work_dir
from rxflow.sources.broker import publish
from rxflow.sources.schemas import read_declared
from rxflow.sources.tables import BRONZE_SCHEMA, table_path
from rxflow.streaming import bronze as bronze_stream
from rxflow.streaming import gold as gold_stream
from rxflow.streaming import idempotency as idempotency_stream
from rxflow.streaming import ledger as ledger_stream

C = F.col


# --- Silver, staging and producer contracts ----------------------------------------

def _silver_refresh(spark: SparkSession, base_dir: str, domain: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    refresh = jobs.refresh_silver(wh, domain, new_work_dir(spark, f"{domain}_silver_refresh"))
    return spark.read.parquet(refresh.silver_path).select(*DOMAINS[domain].silver_columns)


def inventory_silver_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory Silver rebuilt from all Bronze (quarantine written beside it)."""
    return _silver_refresh(spark, base_dir, "inventory")


def procurement_silver_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Procurement Silver rebuilt from all Bronze."""
    return _silver_refresh(spark, base_dir, "procurement")


def sales_silver_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales Silver rebuilt from all Bronze."""
    return _silver_refresh(spark, base_dir, "sales")


def _staging(spark: SparkSession, base_dir: str, domain: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    staged, _ = jobs.load_staging(wh.silver(domain), domain, new_work_dir(spark, f"{domain}_staging"), wh.as_of)
    return staged.select(*DOMAINS[domain].staging_columns, "loaded_at")


def inventory_event_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory Silver loaded into the staging layout (truncate and reload)."""
    return _staging(spark, base_dir, "inventory")


def procurement_event_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Procurement Silver loaded into the staging layout."""
    return _staging(spark, base_dir, "procurement")


def sales_event_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales Silver loaded into the staging layout."""
    return _staging(spark, base_dir, "sales")


def contract_check(wh: Warehouse, domain: str) -> DataFrame:
    """Producer-contract codes for every distinct delivery of a domain's topic."""
    d = DOMAINS[domain]
    deliveries = wh.bronze.filter(C("source_topic") == d.topic).dropDuplicates(
        ["source_topic", "source_partition", "source_offset"]
    )
    parsed = parse_events(deliveries, d).withColumn("codes", contract_codes(d))
    return parsed.select(
        "source_topic", "source_partition", "source_offset", "event_id", "event_type", "codes",
        (F.size("codes") == 0).alias("valid"),
    )


def inventory_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every inventory delivery checked against the producer contract."""
    return contract_check(Warehouse(spark, base_dir), "inventory")


def procurement_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every procurement delivery checked against the producer contract."""
    return contract_check(Warehouse(spark, base_dir), "procurement")


def sales_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales delivery checked against the producer contract."""
    return contract_check(Warehouse(spark, base_dir), "sales")


# --- dimensions ------------------------------------------------------------------

def _dimension_history(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    history, _ = jobs.refresh_dimension(wh, name, new_work_dir(spark, f"{name}_dimension"))
    return history.select(*dims.DIMENSIONS[name].columns)


def supplier_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 supplier history from every nightly extract."""
    return _dimension_history(spark, base_dir, "supplier")


def product_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 product history from every nightly extract."""
    return _dimension_history(spark, base_dir, "product")


def warehouse_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 warehouse history from every location extract."""
    return _dimension_history(spark, base_dir, "warehouse")


def nightly_dimension_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension versions closed and opened by the newest master extracts."""
    wh = Warehouse(spark, base_dir)
    root = new_work_dir(spark, "nightly_dimension_merge")
    return obs.union_all([jobs.merge_newest_extract(wh, name, root) for name in EXTRACT_TABLES])


def current_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every product, supplier and warehouse."""
    wh = Warehouse(spark, base_dir)
    frames = []
    for name, name_col in (("product", "brand_name"), ("supplier", "name"), ("warehouse", "name")):
        d = dims.DIMENSIONS[name]
        frames.append(
            wh.history(name).filter(C("is_current")).select(
                F.lit(name).alias("dimension"), C(d.natural_key).alias("natural_key"),
                C(d.surrogate).alias("surrogate_key"), C(name_col).alias("name"), "valid_from",
            )
        )
    return obs.union_all(frames)


def customer_type_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 customer dimension upserted from staged sales."""
    wh = Warehouse(spark, base_dir)
    table = jobs.upsert_customer_types(wh.staging("sales"), new_work_dir(spark, "customer_type_dimension"), wh.as_of)
    return table.select("customer_type_id", "customer_name", "customer_type", "updated_at")


# --- gold builds, facts and checks -----------------------------------------------

def _gold(spark: SparkSession, base_dir: str, domain: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    try:
        build = jobs.build_gold(wh, domain, new_work_dir(spark, f"{domain}_gold"))
    except jobs.QualityGateError as failed:
        build = failed.build
    return build.facts


def inventory_gold_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory facts after a gold build (the gate stops balances and reorders on issues)."""
    return _gold(spark, base_dir, "inventory")


def procurement_gold_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Procurement facts after a gold build."""
    return _gold(spark, base_dir, "procurement")


def sales_gold_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales facts after a gold build, cancellations priced from their original sale."""
    return _gold(spark, base_dir, "sales")


def monthly_fact_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per stored month of each domain's facts, with late deliveries counted."""
    wh = Warehouse(spark, base_dir)
    root = new_work_dir(spark, "monthly_fact_partitions")
    frames = []
    for domain in DOMAINS:
        stored = jobs.store_monthly_facts(wh, domain, root)
        delivered = wh.staging(domain).select("event_id", "source_kafka_timestamp")
        late = F.trunc(F.to_date("source_kafka_timestamp"), "month") > C("event_month")
        frames.append(
            stored.join(delivered, "event_id", "left")
            .groupBy("event_month")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"))
            .select(F.lit(domain).alias("domain"), "event_month", "row_count", "late_rows")
        )
    return obs.union_all(frames)


# --- inventory and replenishment ---------------------------------------------------

def inventory_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per lot: summed signed movements of the loaded facts."""
    return Warehouse(spark, base_dir).balances


def inventory_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty lots with product, warehouse and supplier attributes."""
    wh = Warehouse(spark, base_dir)
    return inv.stock_snapshot(wh.balances, wh.current("product"), wh.current("warehouse"), wh.current("supplier"))


def expiring_stock(spark: SparkSession, base_dir: str, within_days: int = 90) -> DataFrame:
    """Lots with stock on hand expiring within 90 days of as_of (or already expired)."""
    wh = Warehouse(spark, base_dir)
    return inv.expiring_stock(wh.balances, wh.current("product"), wh.current("warehouse"), wh.as_of, within_days)


def monthly_stock_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units received, sold, adjusted and expired per month and warehouse."""
    wh = Warehouse(spark, base_dir)
    return inv.monthly_stock_movements(wh.facts("inventory"), wh.current("warehouse"))


def stock_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock on hand per warehouse at cost and sale price, from the command-log lot ledger."""
    wh = Warehouse(spark, base_dir)
    lots = cmd.final_lots(cmd.lot_ledger(wh.stock_events()))
    return inv.stock_valuation(lots, wh.current("warehouse"))


def stockout_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every period in which a warehouse was out of stock of a product."""
    return inv.stockout_periods(Warehouse(spark, base_dir).facts("inventory"))


def recall_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lots of recalled and banned products with their suppliers, remaining stock and sales."""
    wh = Warehouse(spark, base_dir)
    return inv.recall_trace(wh.silver("inventory"), wh.latest("products"))


def reorder_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lots with an active reorder policy, classified by stock risk."""
    wh = Warehouse(spark, base_dir)
    return inv.reorder_risk(wh.balances, wh.policies, wh.current("product"), wh.current("warehouse"))


def draft_reorders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drafts inserted into the pending-order table for pairs below their reorder point."""
    wh = Warehouse(spark, base_dir)
    inserted = jobs.insert_draft_reorders(
        wh, wh.balances, wh.current("product"), new_work_dir(spark, "draft_reorders"), wh.as_of
    )
    return inserted.select(
        "po_id", "product_id", "warehouse_id", "supplier_id", "ordered_quantity", "trigger_reason", "status",
        "created_at",
    )


def purchase_order_status(spark: SparkSession, base_dir: str, status: str | None = None) -> DataFrame:
    """Pending orders with names, optionally filtered by status, newest first."""
    wh = Warehouse(spark, base_dir)
    return inv.order_status_list(wh.orders, wh.current("product"), wh.current("warehouse"), wh.current("supplier"), status)


def recent_movements(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    """The latest staged stock movements (default 50, at most 500)."""
    return inv.recent_movements(Warehouse(spark, base_dir).staging("inventory"), limit)


def reference_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product, supplier and warehouse pick-lists from the latest extracts, by name."""
    wh = Warehouse(spark, base_dir)
    lists = [
        ("product", "products", "product_id", "brand_name", "generic_name"),
        ("supplier", "suppliers", "supplier_id", "name", "gstin"),
        ("warehouse", "warehouse_locations", "location_id", "name", "temperature_range"),
    ]
    frames = [
        wh.latest(table).select(
            F.lit(name).alias("list"), C(id_col).alias("id"), C(name_col).alias("name"), C(detail).alias("detail")
        )
        for name, table, id_col, name_col, detail in lists
    ]
    order = [C("name").asc_nulls_last(), C("id").asc_nulls_last()]
    return group_positions(obs.union_all(frames), "list", order).select("list", "id", "name", "detail", "position")


# --- procurement and sales views ---------------------------------------------------


def demand_forecast(spark: SparkSession, base_dir: str, cutoff: dt.date = dt.date(2026, 6, 3)) -> DataFrame:
    """Units expected per week, product and warehouse in the four weeks from the cutoff on."""
    return forecast.demand_forecast(Warehouse(spark, base_dir).silver("sales"), cutoff)


# --- master-table analytics --------------------------------------------------------

def prescription_fill_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per prescription: listed products, completed sales using it, filled."""
    wh = Warehouse(spark, base_dir)
    return master.prescription_fill_rate(wh.table("prescriptions"), wh.table("invoices"), wh.table("customers"))


def _register(wh: Warehouse) -> DataFrame:
    return master.controlled_substance_register(
        wh.table("invoices"), wh.latest("products"), wh.table("customers"), wh.table("prescriptions"), wh.table("users")
    )


def controlled_substance_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed sale lines of Schedule H1, Schedule X and NDPS products."""
    return _register(Warehouse(spark, base_dir))


def prescription_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Controlled-substance lines dispensed without a prescription."""
    return master.prescription_violations(_register(Warehouse(spark, base_dir)))


def doctor_prescribing_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prescriptions per doctor and product, most first."""
    wh = Warehouse(spark, base_dir)
    return master.doctor_prescribing_patterns(wh.table("prescriptions"), wh.latest("products"))


def supplier_license_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence expiry calendar of active suppliers with primary contacts."""
    wh = Warehouse(spark, base_dir)
    return master.supplier_license_expiry(wh.latest("suppliers"), wh.as_of)


def supplier_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active suppliers with primary contacts and shipping addresses."""
    return master.supplier_directory(Warehouse(spark, base_dir).latest("suppliers"))


def accounts_payable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outstanding supplier amounts per purchase order, largest first."""
    wh = Warehouse(spark, base_dir)
    return master.accounts_payable(wh.table("purchase_orders"), wh.table("payments"), wh.latest("suppliers"), wh.as_of)


def unlicensed_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase orders placed after the supplier's drug licence had expired."""
    wh = Warehouse(spark, base_dir)
    return reconciliation.unlicensed_purchases(wh.table("purchase_orders"), wh.table("suppliers"))


def sale_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales still owed, overpaid or refundable, and payments without an invoice."""
    wh = Warehouse(spark, base_dir)
    return reconciliation.sale_payment_reconciliation(wh.table("invoices"), wh.table("payments"))


def master_integrity_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """References, allowed values, unique numbers and positive amounts of the operational tables."""
    configure(spark)
    names = {column.split(".")[0] for column in integrity.REFERENCES} | set(integrity.ID_COLUMNS)
    return integrity.integrity_checks({name: read_declared(spark, base_dir, name) for name in sorted(names)})


def payment_method_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per month, payer type, method and status."""
    return master.payment_method_breakdown(Warehouse(spark, base_dir).table("payments"))


def daily_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed customer payments per day and method."""
    return master.daily_collections(Warehouse(spark, base_dir).table("payments"))


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: age, verification, purchases, lifetime value, prescriptions."""
    wh = Warehouse(spark, base_dir)
    return master.customer_summary(wh.table("customers"), wh.table("invoices"), wh.table("prescriptions"), wh.as_of)


def audit_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail with user names and roles, newest first."""
    wh = Warehouse(spark, base_dir)
    return master.audit_activity(wh.table("audit_logs"), wh.table("users"))


def recalled_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale line of products now recalled or banned."""
    wh = Warehouse(spark, base_dir)
    return master.recalled_product_sales(wh.table("invoices"), wh.latest("products"), wh.table("customers"), wh.table("users"))


def staff_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active user: sales, returns, revenue, adjustments and goods receipts."""
    wh = Warehouse(spark, base_dir)
    return master.staff_performance(wh.table("users"), wh.table("invoices"), wh.commands, wh.table("purchase_orders"))


def inactive_user_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active accounts idle for over 90 days or never used."""
    wh = Warehouse(spark, base_dir)
    return master.inactive_user_accounts(wh.table("users"), wh.as_of)


# --- command log -------------------------------------------------------------------

def stock_command_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stock command as an inventory event envelope with contract codes."""
    return Warehouse(spark, base_dir).stock_events().select(
        "command_id", "event_id", "event_type", C("event_time_text").alias("event_time"), "quantity_delta",
        "event_json", "codes", "valid",
    )


def lot_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock commands replayed per lot with outcomes and quantities."""
    wh = Warehouse(spark, base_dir)
    return jobs.run_stock_ledger(wh, new_work_dir(spark, "lot_ledger")).select(*cmd.LEDGER_COLUMNS)


def ledger_event_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lot's stock in the ledger beside the stock its published events add up to."""
    wh = Warehouse(spark, base_dir)
    ledger = jobs.run_stock_ledger(wh, new_work_dir(spark, "ledger_event_reconciliation"))
    return reconciliation.ledger_event_reconciliation(wh.stock_events(), ledger, wh.order_replay)


def idempotent_stock_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock commands replayed with 24-hour idempotency keys."""
    wh = Warehouse(spark, base_dir)
    ledger = jobs.run_stock_ledger(wh, new_work_dir(spark, "idempotent_stock_commands"), idempotent=True)
    return ledger.select(*cmd.LEDGER_COLUMNS, "replayed_command_id")


def monthly_ledger_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lot's opening stock, movements and closing stock per month, closed month by month from the stored lots."""
    wh, root = Warehouse(spark, base_dir), new_work_dir(spark, "monthly_ledger_close")
    stock = wh.commands.filter(C("action").isin(*cmd.STOCK_ACTIONS))
    # A handful of months at most, however many commands.
    months = [r["month"] for r in stock.select(month_start(C("command_time")).alias("month")).distinct().orderBy("month").collect()]
    for month in months:
        jobs.close_ledger_month(wh, root, month)
    ledger = spark.read.schema(cmd.LEDGER_SCHEMA).parquet(f"{root}/outcomes/*") if months else spark.createDataFrame([], cmd.LEDGER_SCHEMA)
    return cmd.monthly_movements(ledger)


def po_state_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final state of every order after replaying the order commands."""
    wh = Warehouse(spark, base_dir)
    return jobs.run_order_commands(wh, new_work_dir(spark, "po_state_machine")).select(*cmd.ORDER_STATE_COLUMNS)


def po_receipt_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stock receipt event per purchase order received through the order commands."""
    wh = Warehouse(spark, base_dir)
    return cmd.order_receipt_events(wh.order_replay).select(
        "command_id", "po_id", "event_id", "product_id", "warehouse_id", "supplier_id", "batch_number",
        "quantity_delta", "expiry_date", "codes", "valid",
    )


def reorder_policy_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final reorder policies derived from the policy commands."""
    wh = Warehouse(spark, base_dir)
    return jobs.run_policy_commands(wh, new_work_dir(spark, "reorder_policy_changes")).select(*cmd.POLICY_COLUMNS)


def publish_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run of publishing applied stock events: the keyed messages."""
    wh = Warehouse(spark, base_dir)
    events = wh.stock_events()
    ledger = cmd.lot_ledger(events)
    return publish(cmd.broker_messages(cmd.applied_events(events, ledger)), dry_run=True)


def republish_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run of rebuilding the three event topics from Silver: the keyed messages."""
    wh = Warehouse(spark, base_dir)
    return publish(obs.union_all([silver_messages(wh.silver(name), d) for name, d in DOMAINS.items()]), dry_run=True)


# --- observability -----------------------------------------------------------------

def layer_metrics_frame(wh: Warehouse) -> DataFrame:
    """(domain, stage, row_count, last_update) for every layer.

    Bronze, Silver, quarantine and staging come from one aggregate over the
    classified Bronze rows of each domain (staging is Silver with a load
    time); facts and lot balances are one aggregate each.
    """
    frames = []
    for domain in DOMAINS:
        frames.append(obs.classified_stage_metrics(wh.classified(domain), domain, wh.as_of))
        frames.append(obs.stage_metric(wh.facts(domain), domain, "fact", "inserted_at"))
        if domain == "inventory":
            frames.append(obs.stage_metric(wh.balances, domain, "snapshot", "last_event_time"))
    return obs.union_all(frames)


def layer_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and latest update of every layer of every domain."""
    return layer_metrics_frame(Warehouse(spark, base_dir))


def stored_layer_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, bytes and newest change of every layer, after a refresh and a gold build of all domains."""
    wh = Warehouse(spark, base_dir)
    root = new_work_dir(spark, "stored_layer_files")
    for domain in DOMAINS:
        jobs.refresh_silver(wh, domain, root)
        jobs.build_gold(wh, domain, root, gate=False)
    return jobs.stored_layer_files(wh, root)


def layer_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-count gaps between layers and the unexplained Bronze gap per domain."""
    return obs.layer_reconciliation(layer_metrics_frame(Warehouse(spark, base_dir)))


def freshness_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layers older than their expected refresh interval."""
    wh = Warehouse(spark, base_dir)
    return obs.freshness_alerts(layer_metrics_frame(wh), wh.as_of)


def _volume(wh: Warehouse) -> DataFrame:
    return obs.volume_anomalies(obs.daily_volume(wh.bronze, {d.topic: n for n, d in DOMAINS.items()}))


def volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily Bronze volume per domain against its previous six days."""
    return _volume(Warehouse(spark, base_dir))


def quarantine_counts(wh: Warehouse) -> DataFrame:
    return obs.union_all(
        [wh.quarantine(d).agg(F.count(F.lit(1)).alias("quarantine_count")).select(F.lit(d).alias("domain"), "quarantine_count") for d in DOMAINS]
    )


def quarantine_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine size alerts per domain."""
    return obs.quarantine_alerts(quarantine_counts(Warehouse(spark, base_dir)))


def quarantine_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows by domain, event type and reason."""
    wh = Warehouse(spark, base_dir)
    rows = obs.union_all(
        [
            quarantine_rows(wh.classified(d), DOMAINS[d], with_key=True).select(
                F.lit(d).alias("domain"), "event_type", "dedupe_key", "quarantine_reasons"
            )
            for d in DOMAINS
        ]
    )
    return obs.quarantine_breakdown(rows)


def compliance_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence-expiry and controlled-substance compliance alerts."""
    wh = Warehouse(spark, base_dir)
    licences = master.supplier_license_expiry(wh.latest("suppliers"), wh.as_of)
    return obs.compliance_alerts(licences, master.prescription_violations(_register(wh)))


def _transitions(wh: Warehouse) -> DataFrame:
    return obs.alert_transitions(obs.volume_alert_evaluations(_volume(wh)))


def alert_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """ACTIVE / RESOLVED transitions of the daily volume alerts."""
    return _transitions(Warehouse(spark, base_dir))


def health_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active alerts by severity and the overall status."""
    return obs.health_summary(_transitions(Warehouse(spark, base_dir)))


# --- streams ---------------------------------------------------------------------

def _drain(query) -> None:
    """Wait for an available-now stream to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table, one file or a folder of files, read as a file stream: new files are new rows."""
    table = spark.read.parquet(table_path(base_dir, name))
    # A stream takes a single file only by a pattern; this one matches the table's own path alone.
    reader = spark.readStream.schema(table.schema).option("basePath", base_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(base_dir, f"{{{name}}}"))


def bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Bronze log after ingesting every delivery from the earliest offset."""
    Warehouse(spark, base_dir)
    root = new_work_dir(spark, "bronze_ingest")
    deliveries = _table_stream(spark, base_dir, "bronze_events")
    _drain(bronze_stream.start_bronze_ingest(deliveries, f"{root}/bronze", f"{root}/_checkpoint"))
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/bronze")


def streaming_lot_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lot ledger maintained from the command log read as a stream."""
    Warehouse(spark, base_dir)
    root = new_work_dir(spark, "streaming_lot_ledger")
    outcomes = ledger_stream.streaming_lot_ledger(_table_stream(spark, base_dir, "command_log"))
    query = (
        outcomes.writeStream.format("parquet").outputMode("append").option("path", f"{root}/outcomes")
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    _drain(query)
    return spark.read.schema(ledger_stream.OUTPUT_SCHEMA).parquet(f"{root}/outcomes")


def streaming_idempotency_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock requests passed by the streaming 24-hour idempotency filter."""
    Warehouse(spark, base_dir)
    root = new_work_dir(spark, "streaming_idempotency_filter")
    log = idempotency_stream.idempotency_filter(_table_stream(spark, base_dir, "command_log"))
    query = (
        log.writeStream.format("parquet").outputMode("append").option("path", f"{root}/log")
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    _drain(query)
    return idempotency_stream.passed_requests(spark.read.schema(idempotency_stream.LOG).parquet(f"{root}/log"))


def continuous_inventory_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory facts kept current from the Bronze stream, one micro-batch at a time."""
    wh = Warehouse(spark, base_dir)
    root = new_work_dir(spark, "continuous_inventory_gold")
    deliveries = _table_stream(spark, base_dir, "bronze_events")
    _drain(gold_stream.start_continuous_gold(deliveries, lambda: Warehouse(spark, base_dir).current_dims, f"{root}/facts", f"{root}/_checkpoint", wh.as_of))
    return spark.read.parquet(f"{root}/facts").select(*jobs.FACT_COLUMNS["inventory"])
