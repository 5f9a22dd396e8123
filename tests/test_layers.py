"""Laws of the jobs over stored layers, and of the demand forecast, on landed tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxflow.operators import dimensions as dims
from rxflow.operators.events import DOMAINS
from rxflow.operators.forecast import demand_forecast
from rxflow.operators.silver import classify, quarantine_rows, silver_rows
from rxflow.plans import jobs, queries
from rxflow.plans.warehouse import Warehouse
from rxflow.sources.storage import read_committed


@pytest.mark.parametrize("name", ["supplier", "product", "warehouse"])
def test_nightly_merge_equals_the_full_history(spark, mid_dir, tmp_path, name):
    wh, dim = Warehouse(spark, mid_dir), dims.DIMENSIONS[name]
    changes = jobs.merge_newest_extract(wh, name, str(tmp_path))
    stored = read_committed(spark, f"{tmp_path}/dimensions/{name}").select(*dim.columns)
    full = wh.history(name).select(*dim.columns)
    assert changes.count() > 0
    assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()
    assert jobs.merge_newest_extract(wh, name, str(tmp_path)).isEmpty()


def test_republished_topics_give_the_same_silver(spark, data_root):
    base = f"{data_root}/odd"
    sent = queries.republish_topics(spark, base)
    landed = sent.select(
        F.col("key").alias("kafka_key"), F.col("value").alias("raw_event"), F.col("topic").alias("source_topic"),
        F.lit(0).alias("source_partition"), F.xxhash64("event_id").alias("source_offset"), F.lit(dt.datetime(2026, 7, 1)).alias("source_kafka_timestamp"),
    )
    for name, domain in DOMAINS.items():
        again = classify(landed, domain)
        kept = [c for c in domain.silver_columns if c not in ("raw_event", "kafka_key") and not c.startswith("source_")]
        before, after = Warehouse(spark, base).silver(name).select(*kept), silver_rows(again, domain).select(*kept)
        assert quarantine_rows(again, domain).isEmpty()
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


@pytest.mark.parametrize("cutoff", [dt.date(2026, 5, 6), dt.date(2026, 6, 3)])
def test_forecast_beats_the_plain_mean(spark, mid_dir, cutoff):
    sales = Warehouse(spark, mid_dir).silver("sales").filter("event_type = 'SALE_CREATED'").toPandas()
    sales["event_date"] = sales["event_date"].map(lambda d: d if isinstance(d, dt.date) else d.date())
    got = demand_forecast(spark.createDataFrame(sales[["event_type", "event_date", "product_id", "warehouse_id", "quantity"]]), cutoff)
    pair = ["product_id", "warehouse_id"]
    past = sales[(sales.event_date < cutoff) & (sales.event_date >= cutoff - dt.timedelta(91))].groupby(pair).quantity.sum()
    ours = plain = 0.0
    found = got.collect()
    actual = {}
    for r in sales.itertuples():
        week = (r.event_date - cutoff).days // 7
        actual[r.product_id, r.warehouse_id, week] = actual.get((r.product_id, r.warehouse_id, week), 0) + r.quantity
    for r in found:
        units = actual.get((r.product_id, r.warehouse_id, (r.week_start - cutoff).days // 7), 0)
        ours += (r.forecast_units - units) ** 2
        plain += (past[r.product_id, r.warehouse_id] / 13 - units) ** 2
    assert len(found) == 4 * len(past) and min(r.forecast_units for r in found) >= 0
    assert ours <= plain


def test_forecast_without_sales_to_learn_from(spark):
    day = dt.date(2026, 6, 3)
    ddl = "event_type string, event_date date, product_id string, warehouse_id string, quantity int"
    assert demand_forecast(spark.createDataFrame([], ddl), day).isEmpty()
    one = spark.createDataFrame([("SALE_CREATED", day - dt.timedelta(1), "p", "w", 26), ("SALE_CREATED", day, "q", "w", 26)], ddl)
    assert [(r.product_id, r.forecast_units) for r in demand_forecast(one, day).collect()] == [("p", 2.0)] * 4


def test_automatic_drafts_survive_a_replay_of_the_order_commands(spark, small_dir, tmp_path):
    wh, root = Warehouse(spark, small_dir), str(tmp_path)
    columns = wh.commands.schema

    def commands(*given):
        return spark.createDataFrame([tuple(g.get(c) for c in columns.names) for g in given], columns)

    policy = {
        "command_id": 1, "command_time": dt.datetime(2026, 1, 1), "action": "policy_create", "policy_id": 1, "product_id": "p",
        "warehouse_id": "w", "reorder_point": 10, "reorder_quantity": 40, "lead_time_days": 7,
    }
    wh.__dict__["commands"] = commands(policy)
    balances = spark.createDataFrame([("p", "w", 3)], "product_id string, warehouse_id string, current_quantity bigint")
    products = spark.createDataFrame([("p", "s")], "product_id string, supplier_id string")
    (draft,) = jobs.insert_draft_reorders(wh, balances, products, root, wh.as_of).collect()
    assert (draft.supplier_id, draft.ordered_quantity, draft.status) == ("s", 40, "DRAFT")

    later = Warehouse(spark, small_dir)
    approve = {"command_id": 2, "command_time": dt.datetime(2026, 7, 2), "action": "order_approve", "po_id": draft.po_id, "operator": "u"}
    later.__dict__["commands"] = commands(policy, approve)
    (order,) = jobs.run_order_commands(later, root).collect()
    assert (order.po_id, order.status, order.approved_by, order.created_at) == (draft.po_id, "APPROVED", "u", draft.created_at)
    assert jobs.insert_draft_reorders(later, balances, products, root, wh.as_of).isEmpty()
    assert jobs.run_order_commands(later, root).count() == 1


def test_a_second_refresh_replaces_silver_quarantine_and_staging(spark, data_root, tmp_path):
    wh, root = Warehouse(spark, f"{data_root}/odd"), str(tmp_path)
    for _ in range(2):
        for name in DOMAINS:
            found = jobs.refresh_silver(wh, name, root)
            jobs.load_staging(wh.silver(name), name, root, wh.as_of)
            rows = {layer: spark.read.parquet(f"{root}/{layer}/{name}").count() for layer in ("silver", "quarantine", "staging")}
            assert rows == {"silver": found.silver_count, "quarantine": found.quarantine_count, "staging": found.silver_count}


def test_stored_layers_report_their_files(spark, small_dir, tmp_path):
    wh, root = Warehouse(spark, small_dir), tmp_path
    jobs.refresh_silver(wh, "sales", str(root))
    jobs.merge_newest_extract(wh, "warehouse", str(root))
    jobs.store_monthly_facts(wh, "sales", str(root))
    got = {(r.layer, r.domain): r for r in jobs.stored_layer_files(wh, str(root)).collect()}
    newest = max((root / "dimensions/warehouse").glob("v=*"))  # of a table with versions, the newest one counts
    folders = {
        ("silver", "sales"): root / "silver/sales", ("quarantine", "sales"): root / "quarantine/sales",
        ("fact", "sales"): root / "facts/sales", ("dimension", "warehouse"): newest,
    }
    assert got.keys() == folders.keys()
    for layer, folder in folders.items():
        files = [f.stat() for f in folder.rglob("*.parquet")]
        assert (got[layer].file_count, got[layer].total_bytes) == (len(files), sum(f.st_size for f in files))
        assert got[layer].last_modified.timestamp() == pytest.approx(max(f.st_mtime for f in files), abs=0.01)
