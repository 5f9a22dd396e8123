import collections
import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxflow.operators import commands as cmd
from rxflow.sources.tables import BRONZE_SCHEMA, read_table
from rxflow.streaming import bronze, idempotency, ledger


def _write_chunks(table, folder, chunks, start=0):
    """Write ``table`` as numbered Parquet files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-table.num_rows // chunks))
    names = []
    for i in range(chunks):
        part = table.slice(i * size, size)
        if part.num_rows == 0:
            continue
        name = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(part, name)
        os.utime(name, (1_700_000_000 + start + i, 1_700_000_000 + start + i))
        names.append(name)
    return names


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_bronze_ingest_restart_keeps_every_delivery_once(spark, data_root, tmp_path):
    source = pq.read_table(os.path.join(data_root, "odd", "bronze_events.parquet"))
    half = source.num_rows // 2
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    _write_chunks(source.slice(0, half), src, 3)
    _run(bronze.start_bronze_ingest(bronze.read_delivery_files(spark, src, 1), out, ckpt))
    _write_chunks(source.slice(half), src, 2, start=10)
    # A restart from the checkpoint picks up only the new files.
    _run(bronze.start_bronze_ingest(bronze.read_delivery_files(spark, src, 1), out, ckpt))
    _run(bronze.start_bronze_ingest(bronze.read_delivery_files(spark, src, 1), out, ckpt))
    got = collections.Counter(map(tuple, spark.read.schema(BRONZE_SCHEMA).parquet(out).collect()))
    want = collections.Counter(map(tuple, spark.read.schema(BRONZE_SCHEMA).parquet(os.path.join(data_root, "odd", "bronze_events.parquet")).collect()))
    assert got == want


def _sorted_commands(data_root, folder):
    table = pq.read_table(os.path.join(data_root, folder, "command_log.parquet"))
    return table.sort_by([("command_time", "ascending"), ("command_id", "ascending")])


def _stream_ledger(spark, src, out, ckpt):
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    q = (
        ledger.streaming_lot_ledger(stream).writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    _run(q)


def test_streaming_ledger_equals_batch_across_restart(spark, data_root, tmp_path):
    table = _sorted_commands(data_root, "odd")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = table.num_rows // 2
    _write_chunks(table.slice(0, half), src, 4)
    _stream_ledger(spark, src, out, ckpt)
    _write_chunks(table.slice(half), src, 3, start=10)
    _stream_ledger(spark, src, out, ckpt)
    got = {r["command_id"]: tuple(r) for r in spark.read.schema(ledger.OUTPUT_SCHEMA).parquet(out).collect()}
    batch = cmd.lot_ledger(cmd.stock_command_events(read_table(spark, os.path.join(data_root, "odd"), "command_log")))
    want = {r["command_id"]: tuple(r) for r in batch.select(*cmd.LEDGER_COLUMNS).collect()}
    assert got == want


def _passed(spark, folder, tmp_path):
    """Ids that the streaming filter passes, reading one file a batch."""
    out = str(tmp_path / "log")
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", "1").parquet(folder)
    _run(
        idempotency.idempotency_filter(stream).writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    )
    return sorted(r["command_id"] for r in idempotency.passed_requests(spark.read.schema(idempotency.LOG).parquet(out)).collect())


@pytest.mark.parametrize("late", [0, 50])
def test_streaming_idempotency_filter_equals_exact_rule(spark, data_root, tmp_path, late):
    """Also if each command arrives up to 50 minutes late."""
    table, rng = _sorted_commands(data_root, "sf0.01"), random.Random(1)
    arrival = [t.timestamp() + rng.uniform(0, 60 * late) for t in table["command_time"].to_pylist()]
    table = table.take(sorted(range(len(arrival)), key=arrival.__getitem__))
    _write_chunks(table, str(tmp_path / "src"), 12)
    exact = idempotency.exact_filter(read_table(spark, os.path.join(data_root, "sf0.01"), "command_log"))
    assert _passed(spark, str(tmp_path / "src"), tmp_path) == sorted(r["command_id"] for r in exact.collect())


@pytest.mark.parametrize(
    "minutes, passed",
    [
        # 0:00 comes half an hour late and takes 0:30 back; so 24:10 is far enough from the last one that passed.
        ([30, 0, 24 * 60 + 10, 24 * 60 + 20, 48 * 60 + 21], [1, 2, 4]),
        # Here it comes two batches after the watermark has passed it, too late to count.
        ([30, 24 * 60 + 10, 24 * 60 + 11, 0, 24 * 60 + 20, 48 * 60 + 21], [0, 5]),
    ],
)
def test_late_command_takes_back_a_later_one(spark, tmp_path, minutes, passed):
    for i, minute in enumerate(minutes):
        time = pa.array([(1_000_000 + minute) * 60_000_000], pa.timestamp("us", "UTC"))
        row = pa.table({"command_id": [i], "command_time": time, "action": ["stock_sell"], "idempotency_key": [" k "]})
        _write_chunks(row, str(tmp_path / "src"), 1, start=i)
    assert _passed(spark, str(tmp_path / "src"), tmp_path) == passed


def test_continuous_gold_is_safe_under_replays(spark, data_root, tmp_path):
    from rxflow.plans.warehouse import Warehouse
    from rxflow.streaming import gold

    base = os.path.join(data_root, "sf0.01")
    wh = Warehouse(spark, base)
    source = pq.read_table(os.path.join(base, "bronze_events.parquet"))
    src, facts = str(tmp_path / "src"), str(tmp_path / "facts")
    _write_chunks(source, src, 4)
    _run(gold.start_continuous_gold(bronze.read_delivery_files(spark, src, 1), lambda: wh.current_dims, facts, str(tmp_path / "ckpt1"), wh.as_of))
    first = spark.read.parquet(facts).count()
    # A new checkpoint replays every delivery: nothing is appended twice.
    _run(gold.start_continuous_gold(bronze.read_delivery_files(spark, src, 2), lambda: wh.current_dims, facts, str(tmp_path / "ckpt2"), wh.as_of))
    stored = spark.read.parquet(facts)
    assert stored.count() == first == stored.select("event_id").distinct().count()
    batch_ids = {r[0] for r in wh.facts("inventory").select("event_id").collect()}
    stream_ids = {r[0] for r in stored.select("event_id").collect()}
    # Ids whose latest copy is invalid stay out of batch Silver but may load from an earlier micro-batch.
    assert batch_ids <= stream_ids


def test_events_wait_for_their_product(spark, data_root, tmp_path):
    from rxflow.plans.warehouse import Warehouse
    from rxflow.streaming import gold

    wh, facts = Warehouse(spark, os.path.join(data_root, "sf0.001")), str(tmp_path / "facts")
    known, expected = wh.current_dims, wh.facts("inventory").count()
    without = known | {"product": known["product"].limit(0)}
    gold.load_micro_batch(wh.bronze, lambda: without, facts, wh.as_of)
    assert expected > 0 and gold._loaded(spark, facts) is None
    # Nothing new arrives but the products.
    for _ in range(2):
        gold.load_micro_batch(wh.bronze.limit(0), lambda: known, facts, wh.as_of)
        assert spark.read.parquet(facts).count() == expected


@pytest.mark.parametrize("layout", ["file", "folder", "folder by topic"])
def test_continuous_gold_reads_every_file_of_a_table(spark, tmp_path, layout):
    from rxflow.plans import queries

    night = dt.date(2026, 2, 1)
    masters = {
        "products": (
            "product_id string, supplier_id string, brand_name string, generic_name string, hsn_code string, form_factor string, "
            "drug_schedule string, therapeutic_class string, status string, mrp_per_unit decimal(10,2), extract_date date",
            {"product_id": "p", "extract_date": night},
        ),
        "suppliers": (
            "supplier_id string, name string, gstin string, drug_license_no string, license_expiry_date date, supplier_type string, "
            "payment_terms string, typical_lead_time_days int, status string, extract_date date",
            {"supplier_id": "s", "extract_date": night},
        ),
        "warehouse_locations": (
            "location_id string, name string, temperature_range string, is_active boolean, extract_date date",
            {"location_id": "w", "extract_date": night},
        ),
    }
    for name, (schema, row) in masters.items():
        spark.createDataFrame([row], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    # Made-up deliveries.
    payload = {"product_id": "p", "warehouse_id": "w", "supplier_id": "s", "batch_number": "b", "expiry_date": "2027-01-01", "quantity_delta": 5}
    event = {"event_type": "STOCK_RECEIVED", "event_time": "2026-02-02T10:00:00Z", "producer": "inventory_service", "schema_version": 1, "payload": payload}
    ids = [f"00000000-0000-4000-8000-00000000000{i}" for i in range(4)]
    deliveries = pa.table({
        "kafka_key": ["p"] * 4, "raw_event": [json.dumps({"event_id": i} | event) for i in ids],
        "source_topic": ["inventory_events"] * 3 + ["sales_events"], "source_partition": pa.array([0] * 4, pa.int32()),
        "source_offset": [0, 1, 2, 0], "source_kafka_timestamp": pa.array([1_770_100_000_000_000] * 4, pa.timestamp("us", "UTC")),
    })
    path = str(tmp_path / "bronze_events.parquet")
    if layout == "file":
        pq.write_table(deliveries, path)
    elif layout == "folder":
        _write_chunks(deliveries, path, 2)
    else:
        pq.write_to_dataset(deliveries, path, partition_cols=["source_topic"])
    assert sorted(r["event_id"] for r in queries.continuous_inventory_gold(spark, str(tmp_path)).collect()) == ids[:3]
