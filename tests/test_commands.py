import datetime as dt
import os
import random

import pytest

import models
from rxflow.operators import commands as cmd
from rxflow.sources.tables import read_table

COMMAND_DDL = (
    "command_id bigint, command_time timestamp, action string, idempotency_key string, operator string, "
    "product_id string, warehouse_id string, batch_number string, quantity int, expiry_date date, "
    "cost_price_per_unit decimal(10,2), sale_price_per_unit decimal(10,2), supplier_id string, sale_id string, "
    "reason string, po_id string, policy_id bigint, reorder_point int, reorder_quantity int, "
    "lead_time_days int, preferred_supplier_id string"
)
T0 = dt.datetime(2026, 1, 1, 8, 0)


def command(cid, hours, action, qty=None, key=None, product="P-1", batch="B1", **extra):
    """A made-up command-log row for the tests."""
    row = dict.fromkeys([f.split()[0] for f in COMMAND_DDL.split(", ")])
    row.update(
        command_id=cid, command_time=T0 + dt.timedelta(hours=hours), action=action, idempotency_key=key,
        operator="u1", product_id=product, warehouse_id="W-1", batch_number=batch, quantity=qty,
        expiry_date=dt.date(2027, 1, 1), sale_id="S-1" if action == "stock_sell" else None,
        reason="COUNT" if action == "stock_adjust" else None,
    )
    row.update(extra)
    return row


def frame(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], COMMAND_DDL)


def _model_input(events):
    out = []
    for r in events.collect():
        lot = (r["product_id"], r["warehouse_id"], r["batch_number"])
        key = (r["idempotency_key"] or "").strip() or None
        out.append(
            dict(
                command_id=r["command_id"], command_time=r["command_time"], action=r["action"],
                lot=None if None in lot else lot, delta=r["quantity_delta"], valid=r["valid"], key=key,
            )
        )
    return out


def test_uuid5_matches_python():
    assert models.uuid5("unit-test", "inventory:STOCK_RECEIVED:0") == "2873a6b4-c3ee-5666-9386-f35705560414"


def test_uuid5_column_matches_python(spark):
    from pyspark.sql import functions as F

    from rxflow.functions.ids import uuid5_url

    names = ["unit-test:inventory:STOCK_RECEIVED:0", "seed:sold:x:2026-01-01T00:00:00+00:00", "s:é"]
    got = spark.createDataFrame([(n,) for n in names], "n string").select(uuid5_url(F.col("n")).alias("u")).collect()
    assert [r["u"] for r in got] == [models.uuid5(*n.split(":", 1)) for n in names]


def test_event_time_text_and_ids(spark):
    rows = [
        command(1, 0, "stock_receive", 10),
        command(2, 0.5, "stock_sell", 4, command_time=dt.datetime(2026, 1, 1, 8, 30, 0, 120000)),
    ]
    ev = {r["command_id"]: r for r in cmd.stock_command_events(frame(spark, rows), "seed").collect()}
    assert ev[1]["event_time_text"] == "2026-01-01T08:00:00+00:00"
    assert ev[2]["event_time_text"] == "2026-01-01T08:30:00.120000+00:00"
    assert ev[1]["event_id"] == models.uuid5("seed", "received:P-1:B1:2026-01-01T08:00:00+00:00")
    assert ev[2]["event_id"] == models.uuid5("seed", "sold:S-1:2026-01-01T08:30:00.120000+00:00")
    assert ev[2]["quantity_delta"] == -4 and ev[1]["valid"] and ev[2]["valid"]
    import json

    payload = json.loads(ev[1]["event_json"])["payload"]
    assert set(payload) == {"product_id", "warehouse_id", "batch_number", "expiry_date", "quantity_delta", "supplier_id", "sale_id", "reason"}


def test_ledger_golden_case(spark):
    rows = [
        command(1, 0, "stock_receive", 10),
        command(2, 1, "stock_sell", 15),
        command(3, 2, "stock_sell", 4),
        command(4, 3, "stock_adjust", -100),
        command(5, 4, "stock_receive", 3),
    ]
    got = {r["command_id"]: r for r in cmd.lot_ledger(cmd.stock_command_events(frame(spark, rows))).collect()}
    assert [got[i]["quantity_after"] for i in range(1, 6)] == [10, 10, 6, 0, 3]
    assert got[2]["outcome"] == "insufficient_stock" and got[2]["applied_delta"] == 0
    assert got[4]["applied_delta"] == -6 and got[4]["requested_delta"] == -100


def test_ledger_rejections(spark):
    rows = [
        command(1, 0, "stock_receive", -5),
        command(2, 1, "stock_sell", 3),
        command(3, 2, "stock_adjust", 4, batch="NEW"),
        command(4, 3, "stock_receive", 5, product=None),
    ]
    got = {r["command_id"]: r for r in cmd.lot_ledger(cmd.stock_command_events(frame(spark, rows))).collect()}
    assert got[1]["outcome"] == "invalid"
    assert got[2]["outcome"] == "insufficient_stock" and got[2]["quantity_after"] is None
    assert got[3]["outcome"] == "lot_not_found"
    assert got[4]["outcome"] == "invalid"


def test_idempotency_golden_case(spark):
    rows = [command(i + 1, h, "stock_receive", 1, key=" k1 ") for i, h in enumerate([0, 24, 25, 26])]
    got = {r["command_id"]: r for r in cmd.idempotent_lot_ledger(cmd.stock_command_events(frame(spark, rows))).collect()}
    assert [got[i]["outcome"] for i in range(1, 5)] == ["applied", "replayed", "applied", "replayed"]
    assert got[2]["replayed_command_id"] == 1 and got[4]["replayed_command_id"] == 3


def test_idempotency_key_shared_across_lots(spark):
    rows = [
        command(1, 0, "stock_receive", 5, key="k"),
        command(2, 1, "stock_receive", 5, batch="B2", key="k"),
        command(3, 30, "stock_sell", 50, batch="B2", key="k"),
        command(4, 31, "stock_sell", 1, key="k"),
        command(5, 32, "stock_receive", 1, batch="B3", key="   "),
    ]
    got = {r["command_id"]: r for r in cmd.idempotent_lot_ledger(cmd.stock_command_events(frame(spark, rows))).collect()}
    assert [got[i]["outcome"] for i in range(1, 6)] == ["applied", "replayed", "insufficient_stock", "applied", "applied"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("idempotent", [False, True])
def test_ledger_matches_sequential_model(spark, data_root, folder, idempotent):
    commands = read_table(spark, os.path.join(data_root, folder), "command_log")
    events = cmd.stock_command_events(commands)
    ledger = cmd.idempotent_lot_ledger(events) if idempotent else cmd.lot_ledger(events)
    got = {r["command_id"]: (r["outcome"], r["applied_delta"], r["quantity_after"], r["replayed_command_id"]) for r in ledger.collect()}
    want = models.replay_ledger(_model_input(events), idempotent)
    assert got == want
    assert all(q is None or q >= 0 for _, _, q, _ in got.values())


def test_order_state_machine(spark):
    rows = [
        command(1, 0, "order_draft", 40, po_id="po1", supplier_id="S1", reason="MANUAL"),
        command(2, 1, "order_send", po_id="po1"),
        command(3, 2, "order_approve", po_id="po1", operator="boss"),
        command(4, 3, "order_send", po_id="po1"),
        command(5, 4, "order_cancel", po_id="po1"),
        command(6, 5, "order_receive", po_id="po1"),
        command(7, 6, "order_approve", po_id="missing"),
        command(8, 7, "order_draft", 5, po_id="po1"),
    ]
    replay = cmd.order_replay(frame(spark, rows))
    outcomes = {r["command_id"]: r["outcome"] for r in replay.collect()}
    assert outcomes == {
        1: "created", 2: "not_found_or_not_approved", 3: "approved", 4: "sent",
        5: "not_found_or_already_terminal", 6: "received", 7: "not_found_or_wrong_state", 8: "duplicate",
    }
    final = cmd.order_states(replay).collect()
    assert len(final) == 1 and final[0]["status"] == "RECEIVED" and final[0]["approved_by"] == "boss"
    receipts = cmd.order_receipt_events(replay, "seed").collect()
    assert receipts[0]["batch_number"] == "PO-PO1" and receipts[0]["event_id"] == models.uuid5("seed", "po_received:po1")
    assert receipts[0]["codes"] == [] and receipts[0]["quantity_delta"] == 40


def test_order_replay_matches_sequential_model(spark):
    rng = random.Random(7)
    actions = ["order_draft", "order_approve", "order_send", "order_receive", "order_cancel"]
    rows = [
        command(i, rng.randrange(60), rng.choice(actions), 5, po_id=rng.choice([None, *"abcdefghijklmnop"]), operator=f"u{i % 9}")
        for i in range(600)
    ]
    replay = cmd.order_replay(frame(spark, rows).repartition(4))
    got = {r.command_id: (r.outcome, r.status, r.approved_by) for r in replay.collect()}
    assert got == models.replay_orders(rows)
    assert {outcome for outcome, _, _ in got.values()} >= {"created", "approved", "sent", "received", "cancelled"}
    assert "Python" not in replay._jdf.queryExecution().executedPlan().toString()


def test_policy_changes(spark):
    rows = [
        command(1, 0, "policy_create", policy_id=1, reorder_point=10, reorder_quantity=50),
        command(2, 1, "policy_update", policy_id=1, product=None, reorder_point=-1),
        command(3, 2, "policy_create", policy_id=2, reorder_point=5, reorder_quantity=20, lead_time_days=3),
        command(4, 3, "policy_update", policy_id=1, product=None, reorder_quantity=70),
        command(5, 4, "policy_deactivate", policy_id=9, product=None),
        command(6, 5, "policy_create", policy_id=3, reorder_point=None, reorder_quantity=20),
    ]
    replay = cmd.policy_replay(frame(spark, rows))
    outcomes = {r["command_id"]: r["outcome"] for r in replay.collect()}
    assert outcomes[2] == "rejected_invalid" and outcomes[5] == "rejected_unknown_policy" and outcomes[6] == "rejected_invalid"
    final = {r["policy_id"]: r for r in cmd.policy_states(replay).collect()}
    assert set(final) == {1, 2}
    assert final[1]["active"] is False and final[1]["reorder_quantity"] == 70 and final[1]["lead_time_days"] == 7
    assert final[1]["updated_at"] == T0 + dt.timedelta(hours=3)
    assert final[2]["active"] is True


def test_invalid_create_does_not_block_a_later_valid_create(spark):
    rows = [
        command(1, 0, "policy_create", policy_id=5, reorder_point=-1, reorder_quantity=10),
        command(2, 1, "policy_create", policy_id=5, reorder_point=3, reorder_quantity=10),
        command(3, 2, "policy_create", policy_id=5, reorder_point=4, reorder_quantity=10),
    ]
    replay = cmd.policy_replay(frame(spark, rows))
    assert {r["command_id"]: r["outcome"] for r in replay.collect()} == {1: "rejected_invalid", 2: "created", 3: "rejected_duplicate"}
    final = cmd.policy_states(replay).collect()
    assert len(final) == 1 and final[0]["reorder_point"] == 3 and final[0]["created_at"] == T0 + dt.timedelta(hours=1)


def test_stock_valuation_matches_a_hand_count(spark):
    from decimal import Decimal

    from rxflow.operators import inventory as inv

    rows = [
        command(1, 0, "stock_receive", 10, cost_price_per_unit=Decimal("2.50"), sale_price_per_unit=Decimal("4.00")),
        command(2, 1, "stock_sell", 4),
        command(3, 2, "stock_receive", 5, batch="B2", cost_price_per_unit=Decimal("1.00"), sale_price_per_unit=None),
        command(4, 3, "stock_receive", 3, batch="B2", cost_price_per_unit=Decimal("9.00")),
        command(5, 4, "stock_expire", 8, batch="B2"),
    ]
    lots = cmd.final_lots(cmd.lot_ledger(cmd.stock_command_events(frame(spark, rows))))
    warehouses = spark.createDataFrame([("W-1", "Main")], "warehouse_id string, name string")
    got = inv.stock_valuation(lots, warehouses).first()
    # B1: 6 left at 2.50 / 4.00; B2: 0 left (first-receipt prices 1.00 / 0 stay).
    assert (got["lots"], got["lots_in_stock"], got["units_on_hand"]) == (2, 1, 6)
    assert got["cost_value"] == Decimal("15.00") and got["sale_value"] == Decimal("24.00")


def test_keys_link_lots_over_a_long_chain_and_ignore_white_space(spark):
    # Made up: each key is used for two lots in turn, so all lots are linked.
    rows = []
    for i in range(60):
        rows.append(command(2 * i, i / 60, "stock_receive", 5, key=f"k{i}", batch=f"B{i}"))
        rows.append(command(2 * i + 1, i / 60 + 0.001, "stock_receive", 5, key=f"\tk{i}\n", batch=f"B{i + 1}"))
    events = cmd.stock_command_events(frame(spark, rows))
    got = {r.command_id: r.outcome for r in cmd.idempotent_lot_ledger(events).collect()}
    assert got == {i: "replayed" if i % 2 else "applied" for i in range(120)}


def test_a_replay_frees_stock_for_requests_of_other_keys(spark):
    """Made up so that every outcome hangs on the one before, across lots and keys."""
    rows = []
    for i in range(6):
        # Key k0 is used first; then each lot's second sale runs only if the first was replayed.
        rows.append(command(10 * i, i, "stock_receive", 5, batch=f"B{i}"))
        rows.append(command(10 * i + 1, i + 0.1, "stock_sell", 5, key=f"k{i}", batch=f"B{i}"))
        rows.append(command(10 * i + 2, i + 0.2, "stock_sell", 5, key=f"k{i + 1}", batch=f"B{i}"))
    rows.append(command(-1, -1, "stock_receive", 1, key="k0", batch="other"))
    events = cmd.stock_command_events(frame(spark, rows))
    got = {r.command_id: r.outcome for r in cmd.idempotent_lot_ledger(events).collect()}
    assert [got[10 * i + 1] for i in range(6)] == ["replayed"] * 6 and [got[10 * i + 2] for i in range(6)] == ["applied"] * 6


def test_monthly_closes_equal_one_replay(spark, data_root, tmp_path):
    from rxflow.plans import jobs
    from rxflow.plans.warehouse import Warehouse

    for folder in ("odd", "sf0.01"):
        wh, root = Warehouse(spark, os.path.join(data_root, folder)), str(tmp_path / folder)
        months = [dt.date(2026, m, 1) for m in range(1, 8)]
        for month in [months[0], *months]:  # a month that is closed stays as it is
            jobs.close_ledger_month(wh, root, month)
        whole = cmd.lot_ledger(wh.stock_events())
        parts = spark.read.schema(cmd.LEDGER_SCHEMA).parquet(f"{root}/outcomes/*")
        assert sorted(map(tuple, parts.select(*cmd.LEDGER_COLUMNS).collect())) == sorted(map(tuple, whole.select(*cmd.LEDGER_COLUMNS).collect()))
        lots = jobs.read_committed(spark, f"{root}/lots")
        assert sorted(map(str, lots.select(*cmd.LOT, "quantity_on_hand", "expiry_date", "received_at").collect())) == sorted(
            map(str, cmd.final_lots(whole).select(*cmd.LOT, "quantity_on_hand", "expiry_date", "received_at").collect())
        )
        emitted = spark.read.parquet(f"{root}/applied_events/*")
        assert emitted.count() == whole.filter("outcome = 'applied'").count() == emitted.select("event_id", "command_id").distinct().count()


def test_monthly_movements_state_opening_and_closing_stock(spark):
    rows = [
        command(1, 0, "stock_receive", 10), command(2, 1, "stock_sell", 4), command(3, 2, "stock_sell", 40),
        command(4, 24 * 40, "stock_adjust", -100), command(5, 24 * 40 + 1, "stock_receive", 7), command(6, 24 * 40 + 2, "stock_expire", 2),
        command(7, 24 * 80, "stock_sell", 9),
    ]
    got = cmd.monthly_movements(cmd.lot_ledger(cmd.stock_command_events(frame(spark, rows)))).orderBy("month").collect()
    # The last month has no applied command.
    assert [tuple(r)[4:] for r in got] == [(0, 10, 4, 0, 0, 6), (6, 7, 0, 2, -6, 5)]


def test_rejected_create_does_not_name_the_pair_of_its_policy(spark):
    def create(cid, policy, product, point):
        return command(cid, cid, "policy_create", product=product, policy_id=policy, reorder_point=point, reorder_quantity=5)

    rows = [create(1, 1, "P-B", 10), create(2, 2, "P-A", -1), create(3, 2, "P-B", 20)]
    states = cmd.policy_states(cmd.policy_replay(frame(spark, rows))).collect()
    assert {(r.policy_id, r.product_id, r.active) for r in states} == {(1, "P-B", False), (2, "P-B", True)}
