"""Jobs that persist layers: Silver refresh, staging, dimensions and gold builds.

Every job writes below a ``root`` folder it is given (on a cluster, a folder
under the shared ``spark.checkpoint.dir`` or the warehouse location):

    silver/<domain>, quarantine/<domain>   overwritten by each refresh
    staging/<domain>                       truncated and reloaded
    dimensions/<name>                      committed versions (type 2 history)
    customer_type_dimension                committed versions (type 1)
    facts/<domain>/event_month=YYYY-MM-01  append-only, new event ids only
    balance_snapshot, pending_orders       committed versions
    automatic_drafts                       one version per run; all of them count

A gold build gates on its quality checks: after the fact append, any check
count above zero raises ``QualityGateError`` and the later steps do not run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.operators import commands as cmd
from rxflow.operators import dimensions as dims
from rxflow.operators import facts as fct
from rxflow.operators import inventory as inv
from rxflow.operators import observability as obs
from rxflow.operators import procurement as proc
from rxflow.operators import quality
from rxflow.operators import sales as sal
from rxflow.operators.events import DOMAINS
from rxflow.operators.silver import quarantine_rows, silver_rows, staging_rows
from rxflow.plans.warehouse import EXTRACT_TABLES, Warehouse
from rxflow.sources.tables import broadcast_if_small
from rxflow.sources.storage import (
    append_by_month,
    commit_version,
    committed_path,
    list_files,
    overwrite,
    read_all_committed,
    read_committed,
    read_or_none,
    version_path,
    write_version,
)

C = F.col

FACT_COLUMNS = {
    "inventory": fct.INVENTORY_FACT_COLUMNS,
    "procurement": fct.PROCUREMENT_FACT_COLUMNS,
    "sales": fct.SALES_FACT_COLUMNS,
}


class QualityGateError(RuntimeError):
    """A gold build's quality checks found issues; carries the build so far."""

    def __init__(self, build: "GoldBuild"):
        issues = ", ".join(f"{k}={v}" for k, v in build.issues.items())
        super().__init__(f"{build.domain} quality checks failed: {issues}")
        self.build = build


@dataclass
class SilverRefresh:
    domain: str
    bronze_count: int
    silver_count: int
    quarantine_count: int
    silver_path: str
    quarantine_path: str


@dataclass
class GoldBuild:
    domain: str
    root: str
    facts: DataFrame
    checks: DataFrame
    issues: dict[str, int] = field(default_factory=dict)
    appended: int = 0
    steps: list[str] = field(default_factory=list)


def refresh_silver(wh: Warehouse, domain: str, root: str) -> SilverRefresh:
    """Rebuild one domain's Silver and quarantine from all Bronze.

    The classified frame is persisted once and feeds both writes and the
    counts, so Bronze is scanned and parsed a single time.
    """
    d = DOMAINS[domain]
    classified = wh.classified(domain).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver_path = overwrite(silver_rows(classified, d), f"{root}/silver/{domain}")
        quarantine_path = overwrite(quarantine_rows(classified, d), f"{root}/quarantine/{domain}")
        row = classified.agg(
            F.count(F.lit(1)).alias("b"),
            F.count_if(F.size("quarantine_reasons") == 0).alias("s"),
            F.count_if(F.size("quarantine_reasons") > 0).alias("q"),
        ).first()
    finally:
        classified.unpersist()
    return SilverRefresh(domain, row["b"], row["s"], row["q"], silver_path, quarantine_path)


def load_staging(silver: DataFrame, domain: str, root: str, loaded_at) -> tuple[DataFrame, int]:
    """Truncate and reload a domain's staging table; returns (staging, rows loaded)."""
    path = overwrite(staging_rows(silver, DOMAINS[domain], loaded_at), f"{root}/staging/{domain}")
    staged = silver.sparkSession.read.parquet(path)
    return staged, staged.count()


def refresh_dimension(wh: Warehouse, name: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild a type 2 history from every extract and commit it as the table's next version.

    Returns (committed history, affected count per extract).
    """
    extracts = wh.table(EXTRACT_TABLES[name])
    history = dims.replay_extracts(extracts, dims.DIMENSIONS[name])
    table = f"{root}/dimensions/{name}"
    version = commit_version(history, table)
    committed = wh.spark.read.parquet(version_path(table, version))
    return committed, dims.affected_per_extract(committed, extracts)


def merge_newest_extract(wh: Warehouse, name: str, root: str) -> DataFrame:
    """The nightly step: merge only the newest extract into the stored type 2 dimension.

    A dimension that is not stored yet starts from the history of all earlier
    extracts.  Returns one row per version that the merge closed or opened;
    their number is the affected count.  Merging an extract again changes nothing.
    """
    dim, extracts, table = dims.DIMENSIONS[name], wh.table(EXTRACT_TABLES[name]), f"{root}/dimensions/{name}"
    newest = extracts.agg(F.max("extract_date")).first()[0]
    stored = read_committed(wh.spark, table)
    if stored is None:
        commit_version(dims.replay_extracts(extracts.filter(C("extract_date") < F.lit(newest)), dim), table)
        stored = read_committed(wh.spark, table)
    merged, _ = dims.merge_extract(stored, extracts.filter(C("extract_date") == F.lit(newest)), dim, newest)
    commit_version(merged, table)
    was = stored.select(C(dim.surrogate), C("is_current").alias("__was_current"))
    after = read_committed(wh.spark, table).join(was, dim.surrogate, "left")
    change = F.when(C("__was_current").isNull(), "opened").when(C("__was_current") & ~C("is_current"), "closed")
    return after.select(
        F.lit(name).alias("dimension"), C(dim.natural_key).alias("natural_key"), change.alias("change"), "valid_from", "valid_to"
    ).filter(C("change").isNotNull())


def upsert_customer_types(staged_sales: DataFrame, root: str, as_of) -> DataFrame:
    """Upsert the type 1 customer dimension from staged sales; returns the committed table."""
    spark = staged_sales.sparkSession
    table = f"{root}/customer_type_dimension"
    existing = read_committed(spark, table)
    commit_version(dims.customer_type_members(staged_sales, existing, as_of), table)
    return read_committed(spark, table)


def _read_facts(wh: Warehouse, domain: str, path: str) -> DataFrame | None:
    facts = read_or_none(wh.spark, path)
    return None if facts is None else facts.select(*FACT_COLUMNS[domain])


def _checks(domain: str, staged: DataFrame, facts: DataFrame, history: dict[str, DataFrame]) -> DataFrame:
    if domain == "inventory":
        return quality.inventory_checks(staged, facts, history["product"], history["warehouse"])
    if domain == "procurement":
        return quality.procurement_checks(staged, facts)
    return quality.sales_checks(staged, facts)


def _register_views(domain: str, facts: DataFrame, current: dict[str, DataFrame], as_of) -> list[str]:
    names = [f"fact_{domain}_event"]
    facts.createOrReplaceTempView(names[0])
    p, w, s = current["product"], current["warehouse"], current["supplier"]
    if domain == "inventory":
        balances = inv.lot_balances(facts)
        views = {"v_inventory_balance": balances, "v_inventory_snapshot": inv.stock_snapshot(balances, p, w, s)}
    elif domain == "procurement":
        lifecycle = proc.po_lifecycle(facts, p, w, s)
        views = {
            "v_po_lifecycle": lifecycle,
            "v_supplier_performance": proc.supplier_performance(lifecycle, s),
            "v_po_aging": proc.po_aging(lifecycle, as_of),
        }
    else:
        views = {
            "v_revenue_summary": sal.revenue_summary(facts, p, w),
            "v_sales_velocity": sal.sales_velocity(facts, p, w),
            "v_returns_analysis": sal.returns_analysis(facts, p, w),
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return names + list(views)


def build_gold(wh: Warehouse, domain: str, root: str, as_of=None, loaded_at=None, gate: bool = True) -> GoldBuild:
    """Stage -> dimensions -> fact append by month -> views -> quality gate -> (inventory) balances and reorders."""
    as_of = as_of or wh.as_of
    loaded_at = loaded_at or as_of
    steps = []
    staged, _ = load_staging(wh.silver(domain), domain, root, loaded_at)
    steps.append("staging")
    history, current = {}, {}
    for name in EXTRACT_TABLES:
        history[name], _ = refresh_dimension(wh, name, root)
        current[name] = broadcast_if_small(
            dims.current_versions(history[name], dims.DIMENSIONS[name]), wh.latest_extract_rows(name)
        )
    steps.append("dimensions")
    if domain == "sales":
        upsert_customer_types(staged, root, as_of)
        steps.append("customer_type_dimension")
    path = f"{root}/facts/{domain}"
    existing = _read_facts(wh, domain, path)
    loader = {"inventory": fct.inventory_facts, "procurement": fct.procurement_facts, "sales": fct.sales_facts}[domain]
    new = loader(staged, existing, current, as_of)
    append_by_month(new, path)
    facts = _read_facts(wh, domain, path)
    steps.append("facts")
    steps += _register_views(domain, facts, current, as_of)
    checks = _checks(domain, staged, facts, history)
    # Only the handful of check rows reach the driver.
    issues = {r["issue_name"]: r["issue_count"] for r in checks.collect() if r["issue_count"] > 0}
    build = GoldBuild(domain, root, facts, checks, issues, steps=steps)
    if issues and gate:
        raise QualityGateError(build)
    if domain == "inventory":
        balances = inv.lot_balances(facts)
        refresh_balance_snapshot(facts, root, fresh=balances)
        steps.append("balance_snapshot")
        insert_draft_reorders(wh, balances, current["product"], root, as_of)
        steps.append("draft_reorders")
    return build


def refresh_balance_snapshot(
    facts: DataFrame, root: str, stored: DataFrame | None = None, fresh: DataFrame | None = None
) -> DataFrame:
    """Merge fresh lot balances into the stored snapshot and commit the next version.

    ``fresh`` defaults to balances over all ``facts``.  Returns the change rows
    ('upserted' / 'deleted'); their count is the affected count.
    """
    spark = facts.sparkSession
    table = f"{root}/balance_snapshot"
    if stored is None:
        stored = read_committed(spark, table)
    if fresh is None:
        fresh = inv.lot_balances(facts)
    if stored is None:
        stored = fresh.limit(0)
    changes = inv.snapshot_changes(stored, fresh)
    commit_version(changes, f"{root}/balance_snapshot_changes")
    changes = read_committed(spark, f"{root}/balance_snapshot_changes")
    commit_version(changes.filter(C("action") == "upserted").drop("action"), table)
    return changes


def insert_draft_reorders(wh: Warehouse, balances: DataFrame, products: DataFrame, root: str, as_of) -> DataFrame:
    """Insert today's drafts into the pending-order table, skipping existing ids; returns the inserted rows."""
    table = f"{root}/pending_orders"
    orders = read_committed(wh.spark, table)
    if orders is None:
        orders = wh.orders
    drafts = inv.draft_reorders(balances, wh.policies, orders, products, as_of)
    # Written first: a replay of the order commands starts from every draft kept here.
    drafts = wh.spark.read.parquet(write_version(drafts, f"{root}/automatic_drafts"))
    commit_version(orders.unionByName(drafts, allowMissingColumns=True), table)
    return drafts


def store_monthly_facts(wh: Warehouse, domain: str, root: str) -> DataFrame:
    """Append a domain's new facts into monthly partitions; returns the stored facts."""
    path = f"{root}/facts/{domain}"
    existing = _read_facts(wh, domain, path)
    new = wh.facts(domain, existing)
    append_by_month(new, path)
    return _read_facts(wh, domain, path)


def read_fact_month(wh: Warehouse, domain: str, root: str, month: dt.date) -> DataFrame:
    """One month's facts; the filter on the partition column prunes every other month's folder."""
    facts = wh.spark.read.parquet(f"{root}/facts/{domain}")
    return facts.filter(C("event_month") == F.lit(month)).select(*FACT_COLUMNS[domain])


# --- command-log jobs -----------------------------------------------------------

def run_stock_ledger(wh: Warehouse, root: str, idempotent: bool = False, id_seed: str | None = None) -> DataFrame:
    """Replay stock commands; write the outcomes, the final lot table and the applied events.

    Returns the written per-command outcomes.
    """
    events = wh.stock_events(id_seed or cmd.DEFAULT_ID_SEED)
    ledger = cmd.idempotent_lot_ledger(events) if idempotent else cmd.lot_ledger(events)
    name = "idempotent_ledger" if idempotent else "ledger"
    written = wh.spark.read.parquet(write_version(ledger, f"{root}/{name}/outcomes"))
    commit_version(cmd.final_lots(written), f"{root}/{name}/lots")
    write_version(cmd.applied_events(events, written), f"{root}/{name}/applied_events")
    return written


def close_ledger_month(wh: Warehouse, root: str, month: dt.date, id_seed: str | None = None) -> None:
    """Apply one month's stock commands to the lots that the close before stored.

    Writes the month's outcomes and applied events, then the new lot table.
    Months are closed in order.  A close that died is repeated from the same
    lots; a month that is closed already is left alone.
    """
    label, lots = f"{month:%Y-%m}", f"{root}/lots"
    if (committed_path(wh.spark, lots) or "") > version_path(lots, label):
        return
    after = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    commands = wh.commands.filter((C("command_time") >= F.lit(month).cast("timestamp")) & (C("command_time") < F.lit(after).cast("timestamp")))
    events, stored = cmd.stock_command_events(commands, id_seed or cmd.DEFAULT_ID_SEED), read_committed(wh.spark, lots)
    outcomes = wh.spark.read.parquet(overwrite(cmd.lot_ledger(events, stored), f"{root}/outcomes/month={month}"))
    overwrite(cmd.applied_events(events, outcomes), f"{root}/applied_events/month={month}")
    closing = cmd.final_lots(outcomes)
    if stored is not None:
        closing = closing.unionByName(stored.join(closing, cmd.LOT, "left_anti"))
    commit_version(closing, lots, label)


def run_order_commands(wh: Warehouse, root: str) -> DataFrame:
    """Replay order commands on top of all automatic drafts; write their outcomes and the pending-order table.

    Drafts appear among the outcomes as created, without a command_id.
    """
    drafts = read_all_committed(wh.spark, f"{root}/automatic_drafts")
    replay = wh.order_replay
    if drafts is not None:
        replay = cmd.order_replay(wh.commands.unionByName(cmd.draft_commands(drafts), allowMissingColumns=True))
    replay = wh.spark.read.parquet(write_version(replay, f"{root}/order_commands"))
    commit_version(cmd.order_states(replay), f"{root}/pending_orders")
    return read_committed(wh.spark, f"{root}/pending_orders")


def run_policy_commands(wh: Warehouse, root: str) -> DataFrame:
    """Replay policy commands; write each command's outcome and the policy table."""
    replay = wh.spark.read.parquet(write_version(wh.policy_replay, f"{root}/policy_commands"))
    commit_version(cmd.policy_states(replay), f"{root}/reorder_policies")
    return read_committed(wh.spark, f"{root}/reorder_policies")


def stored_layer_metrics(wh: Warehouse, root: str) -> DataFrame:
    """(domain, stage, row_count, last_update) from the layers stored under ``root``.

    Reads only the count and the one timestamp column of each stored layer
    (column pruning), so monitoring never re-parses Bronze.  Layers not yet
    written report zero rows and no update time.
    """
    spark = wh.spark

    def metric(path: str, domain: str, stage: str, time_col: str, versioned: bool = True) -> DataFrame:
        df = read_committed(spark, path) if versioned else read_or_none(spark, path)
        if df is None:
            return spark.createDataFrame([(domain, stage, 0, None)], "domain string, stage string, row_count bigint, last_update timestamp")
        return obs.stage_metric(df.select(time_col), domain, stage, time_col)

    frames = []
    for domain, d in DOMAINS.items():
        frames.append(obs.stage_metric(wh.bronze.filter(C("source_topic") == d.topic), domain, "bronze", "source_kafka_timestamp"))
        frames.append(metric(f"{root}/silver/{domain}", domain, "silver", "source_kafka_timestamp", versioned=False))
        frames.append(metric(f"{root}/quarantine/{domain}", domain, "quarantine", "source_kafka_timestamp", versioned=False))
        frames.append(metric(f"{root}/staging/{domain}", domain, "staging", "loaded_at", versioned=False))
        frames.append(metric(f"{root}/facts/{domain}", domain, "fact", "inserted_at", versioned=False))
    frames.append(metric(f"{root}/balance_snapshot", "inventory", "snapshot", "last_event_time"))
    return obs.union_all(frames)


def stored_layer_files(wh: Warehouse, root: str) -> DataFrame:
    """(layer, domain, file_count, total_bytes, last_modified) of every layer stored under ``root``.

    Only file listings are read, not the files.  Of tables with versions, the
    newest committed one counts.  Layers not yet written have no row.
    """
    spark = wh.spark
    folders = {("dimension", name): f"{root}/dimensions/{name}" for name in EXTRACT_TABLES}
    folders |= {("dimension", "customer_type"): f"{root}/customer_type_dimension", ("snapshot", "inventory"): f"{root}/balance_snapshot"}
    paths = {layer: committed_path(spark, folder) for layer, folder in folders.items()}
    layers = {"silver": "silver", "quarantine": "quarantine", "staging": "staging", "fact": "facts"}
    paths |= {(layer, d): f"{root}/{folder}/{d}" for layer, folder in layers.items() for d in DOMAINS}
    frames = []
    for (layer, domain), path in paths.items():
        files = None if path is None else list_files(spark, path)
        if files is not None:
            frames.append(
                files.agg(
                    F.count("*").alias("file_count"), F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"),
                    F.max("modificationTime").alias("last_modified"),
                ).select(F.lit(layer).alias("layer"), F.lit(domain).alias("domain"), "file_count", "total_bytes", "last_modified")
            )
    return obs.union_all(frames)
