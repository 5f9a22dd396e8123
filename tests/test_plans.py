"""Plan shape: no Python in declarative operators, no cartesian products, pruned scans."""

import os

import pytest

from rxflow.plans import jobs, queries
from rxflow.plans.warehouse import Warehouse
from rxflow.session import new_work_dir
from rxflow.sources.storage import append_by_month


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    text = plan_text(wh.silver("sales"))
    assert "PushedFilters: [IsNotNull(source_topic), EqualTo(source_topic,sales_events)]" in text or "EqualTo(source_topic,sales_events)" in text


def test_a_first_load_writes_few_files_per_month(spark, tmp_path):
    rows = spark.range(0, 24_000, 1, 12).selectExpr("id", "make_date(2026, 1 + cast(id % 12 as int), 1) AS event_month")
    append_by_month(rows, f"{tmp_path}/facts")
    months = [list(folder.glob("*.parquet")) for folder in (tmp_path / "facts").glob("event_month=*")]
    assert len(months) == 12 and max(map(len, months)) == 1
    assert spark.read.parquet(f"{tmp_path}/facts").count() == 24_000


def test_month_filter_prunes_fact_partitions(spark, mid_dir):
    import datetime as dt

    wh = Warehouse(spark, mid_dir)
    root = new_work_dir(spark, "test-pruning")
    stored = jobs.store_monthly_facts(wh, "sales", root)
    month = jobs.read_fact_month(wh, "sales", root, dt.date(2026, 3, 1))
    text = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in text
    assert month.count() == stored.filter("event_month = DATE'2026-03-01'").count() > 0
    # A rerun appends nothing.
    again = jobs.store_monthly_facts(wh, "sales", root)
    assert again.count() == stored.count()


def test_gold_rerun_adds_nothing(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    root = new_work_dir(spark, "test-gold")
    first = jobs.build_gold(wh, "procurement", root, gate=False).facts.collect()
    second = jobs.build_gold(wh, "procurement", root, gate=False).facts.collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_gate_stops_later_inventory_steps(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    root = new_work_dir(spark, "test-gate")
    try:
        build = jobs.build_gold(wh, "inventory", root)
    except jobs.QualityGateError as failed:
        build = failed.build
        assert "balance_snapshot" not in build.steps and build.issues
    else:
        assert "balance_snapshot" in build.steps and "draft_reorders" in build.steps
    assert os.path.basename(root)


def test_layer_metrics_agree_with_direct_counts(spark, mid_dir):
    wh = Warehouse(spark, mid_dir)
    got = {(r["domain"], r["stage"]): r["row_count"] for r in queries.layer_metrics(spark, mid_dir).collect()}
    for d in ("inventory", "procurement", "sales"):
        assert got[(d, "silver")] == wh.silver(d).count()
        assert got[(d, "quarantine")] == wh.quarantine(d).count()
        assert got[(d, "staging")] == wh.staging(d).count()
        assert got[(d, "bronze")] == wh.bronze.filter(f"source_topic = '{d}_events'").count()
        assert got[(d, "fact")] == wh.facts(d).count()
    assert got[("inventory", "snapshot")] == wh.balances.count()


def test_stored_layer_metrics_read_the_written_layers(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    root = new_work_dir(spark, "test-stored-metrics")
    jobs.refresh_silver(wh, "sales", root)
    jobs.build_gold(wh, "sales", root, gate=False)
    got = {(r["domain"], r["stage"]): r["row_count"] for r in jobs.stored_layer_metrics(wh, root).collect()}
    assert got[("sales", "silver")] == wh.silver("sales").count() == got[("sales", "staging")]
    assert got[("sales", "quarantine")] == wh.quarantine("sales").count()
    assert got[("sales", "fact")] == wh.facts("sales").count()
    assert got[("inventory", "silver")] == 0 and got[("inventory", "snapshot")] == 0
