import datetime as dt
import os

import pytest

import models
from rxflow.operators import dimensions as dims
from rxflow.sources.tables import read_table

TABLES = {"supplier": "suppliers", "product": "products", "warehouse": "warehouse_locations"}


def _key(dim):
    return dim.natural_key


def _model_history(rows, dim):
    by_date = {}
    for r in rows:
        by_date.setdefault(r["extract_date"], []).append(r)
    history, affected = [], {}
    for d in sorted(by_date):
        extract = [{dim.natural_key: r[dim.source_key], **{a: r[a] for a in dim.tracked}} for r in by_date[d]]
        as_of = dt.datetime.combine(d, dt.time())
        history, affected[d] = models.scd2_merge(history, extract, dim.natural_key, dim.tracked, as_of)
    return history, affected


def _versions(rows, dim):
    return sorted(
        (r[dim.natural_key], r["valid_from"], r["valid_to"], r["is_current"], *[r[a] for a in dim.tracked])
        for r in rows
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["supplier", "product", "warehouse"])
def test_replay_matches_nightly_merges(spark, data_root, folder, name):
    dim = dims.DIMENSIONS[name]
    extracts = read_table(spark, os.path.join(data_root, folder), TABLES[name]).select(dim.source_key, *dim.tracked, "extract_date")
    history = dims.replay_extracts(extracts, dim)
    got = [r.asDict() for r in history.collect()]
    want, affected = _model_history([r.asDict() for r in extracts.collect()], dim)
    assert _versions(got, dim) == _versions(want, dim)
    keys = [r[dim.surrogate] for r in got]
    assert len(set(keys)) == len(keys)
    current = [r[dim.natural_key] for r in got if r["is_current"]]
    assert len(current) == len(set(current))
    per_extract = {r["extract_date"]: r["affected"] for r in dims.affected_per_extract(history, extracts).collect()}
    assert per_extract == affected


@pytest.mark.parametrize("name", ["supplier", "warehouse"])
def test_incremental_merges_equal_replay(spark, data_root, name):
    dim = dims.DIMENSIONS[name]
    extracts = read_table(spark, os.path.join(data_root, "sf0.01"), TABLES[name])
    dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    table = None
    for d in dates:
        as_of = dt.datetime.combine(d, dt.time())
        merged, _ = dims.merge_extract(table, extracts.filter(extracts.extract_date == d), dim, as_of)
        table = spark.createDataFrame(merged.collect(), merged.schema)
    replay = dims.replay_extracts(extracts, dim)
    assert sorted(map(tuple, table.select(*dim.columns).collect())) == sorted(map(tuple, replay.select(*dim.columns).collect()))
    # Rerunning the last extract changes nothing.
    again, affected = dims.merge_extract(table, extracts.filter(extracts.extract_date == dates[-1]), dim, dt.datetime.combine(dates[-1], dt.time()))
    assert affected.first()["affected"] == 0


def test_type2_golden_case(spark):
    dim = dims.SUPPLIER
    rows = [
        ("A", "a", "g1", dt.date(2026, 1, 1)), ("B", "b", "g2", dt.date(2026, 1, 1)),
        ("C", "c", "g3", dt.date(2026, 1, 1)), ("E", "e", "", dt.date(2026, 1, 1)),
        ("A", "a", "g1", dt.date(2026, 2, 1)), ("B", "b2", "g2", dt.date(2026, 2, 1)),
        ("D", "d", "g4", dt.date(2026, 2, 1)), ("E", "e", None, dt.date(2026, 2, 1)),
    ]
    extracts = spark.createDataFrame(rows, "supplier_id string, name string, gstin string, extract_date date")
    history = dims.replay_extracts(extracts, dim)
    affected = {r["extract_date"]: r["affected"] for r in dims.affected_per_extract(history, extracts).collect()}
    assert affected[dt.date(2026, 2, 1)] == 4
    current = {r["supplier_id"]: r for r in history.filter("is_current").collect()}
    assert set(current) == {"A", "B", "D", "E"} and current["B"]["name"] == "b2" and current["E"]["gstin"] == ""


def test_customer_type_members_keep_old_types(spark):
    staged = spark.createDataFrame([("RETAIL",), (None,), ("RETAIL",), ("retail ",)], "customer_type string")
    first = dims.customer_type_members(staged, None, dt.datetime(2026, 7, 1))
    later = dims.customer_type_members(staged.limit(0), first, dt.datetime(2026, 8, 1))
    assert sorted(r["customer_type_id"] for r in later.collect()) == ["RETAIL", "retail "]
