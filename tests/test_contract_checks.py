import os

import pytest

import models
from rxflow.plans import queries


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("domain", ["inventory", "procurement", "sales"])
def test_contract_check_matches_model(spark, data_root, folder, domain):
    base = os.path.join(data_root, folder)
    got = {
        (r["source_partition"], r["source_offset"]): (list(r["codes"]), r["valid"])
        for r in getattr(queries, f"{domain}_contract_check")(spark, base).collect()
    }
    rows = spark.read.parquet(os.path.join(base, "bronze_events.parquet")).filter(f"source_topic = '{domain}_events'").collect()
    want = {}
    for r in rows:
        codes = models.contract_codes(r["raw_event"], domain)
        want[(r["source_partition"], r["source_offset"])] = (codes, not codes)
    assert got == want


@pytest.mark.parametrize("domain", ["inventory", "procurement", "sales"])
def test_broken_document_lacks_everything_and_has_no_type(spark, domain):
    from rxflow.operators.events import DOMAINS, contract_codes, parse_events
    from rxflow.sources.tables import BRONZE_SCHEMA

    bodies = ['{"event_id": "e", "event_type"', "[]", "", None]
    rows = spark.createDataFrame([("k", body, f"{domain}_events", 0, i, None) for i, body in enumerate(bodies)], BRONZE_SCHEMA)
    envelope = ["missing_event_id", "missing_event_type", "missing_event_time", "missing_producer", "missing_schema_version"]
    got = parse_events(rows, DOMAINS[domain]).select(contract_codes(DOMAINS[domain]).alias("codes")).collect()
    assert [r.codes for r in got] == [[*envelope, "unsupported_event_type"]] * 4
