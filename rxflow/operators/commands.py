"""Operator commands replayed from the command log.

Each request the operators sent (stock movements, purchase-order steps,
reorder-policy changes) is one row of the command log.  Replaying the log in
``(command_time, command_id)`` order gives each command's outcome and the
resulting state, as if the requests had been applied one at a time.
"""

from __future__ import annotations

from copy import copy
from datetime import timedelta
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxflow.functions.ids import uuid5_url
from rxflow.functions.rules import codes
from rxflow.functions.times import iso_utc_text, month_start
from rxflow.operators.events import INVENTORY
from rxflow.operators.folds import ordered_fold
from rxflow.session import new_work_dir

C = F.col

# Default seed of the producers' deterministic event ids (ids must match theirs).
DEFAULT_ID_SEED = "medical-warehouse-local"

STOCK_ACTIONS = {
    "stock_receive": ("STOCK_RECEIVED", "received"),
    "stock_sell": ("STOCK_SOLD", "sold"),
    "stock_adjust": ("STOCK_ADJUSTED", "adjusted"),
    "stock_expire": ("STOCK_EXPIRED", "expired"),
}
POLICY_ACTIONS = ("policy_create", "policy_update", "policy_deactivate")
COMMAND_ORDER = ("command_time", "command_id")
REPLAY_WINDOW = timedelta(hours=24)


def _name_part(c: Column) -> Column:
    """Text of an id inside an event-id name; a missing value is written 'None'."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def _mapped(action: Column, index: int) -> Column:
    """Event type (index 0) or id verb (index 1) of a stock action."""
    return F.coalesce(*[F.when(action == name, F.lit(values[index])) for name, values in STOCK_ACTIONS.items()])


def _event_envelope_json(event_id, event_type, event_time_text, producer, payload_cols: dict[str, Column]) -> Column:
    payload = F.struct(*[v.alias(k) for k, v in payload_cols.items()])
    envelope = F.struct(
        event_id.alias("event_id"),
        event_type.alias("event_type"),
        event_time_text.alias("event_time"),
        producer.alias("producer"),
        F.lit(1).alias("schema_version"),
        payload.alias("payload"),
    )
    return F.to_json(envelope, {"ignoreNullFields": "false"})


def _inventory_contract(df: DataFrame) -> DataFrame:
    """codes/valid of the producer contract for event columns already in ``df``."""
    return df.withColumn("codes", codes(INVENTORY.contract_rules())).withColumn("valid", F.size("codes") == 0)


def stock_command_events(commands: DataFrame, id_seed: str = DEFAULT_ID_SEED) -> DataFrame:
    """Each stock command as its inventory event envelope, with contract codes.

    Columns: command_id, event_id, event_type, event_time (ISO text),
    quantity_delta, event_json, codes, valid, plus the event's payload
    columns and the command fields the ledger needs.
    """
    stock = commands.filter(C("action").isin(*STOCK_ACTIONS))
    action = C("action")
    t = iso_utc_text(C("command_time"))
    verb = _mapped(action, 1)
    name = F.when(
        action == "stock_sell", F.concat(F.lit("sold:"), _name_part(C("sale_id")), F.lit(":"), t)
    ).otherwise(
        F.concat(verb, F.lit(":"), _name_part(C("product_id")), F.lit(":"), _name_part(C("batch_number")), F.lit(":"), t)
    )
    qty = C("quantity")
    delta = F.when(action.isin("stock_sell", "stock_expire"), -F.abs(qty)).otherwise(qty)
    ev = stock.select(
        "command_id", "command_time", "action", "operator", "idempotency_key", "cost_price_per_unit",
        "sale_price_per_unit",
        uuid5_url(F.concat(F.lit(id_seed), F.lit(":"), name)).alias("event_id"),
        _mapped(action, 0).alias("event_type"),
        t.alias("event_time_text"),
        C("command_time").alias("event_time"),
        C("operator").alias("producer"),
        F.lit(1).alias("schema_version"),
        "product_id",
        "warehouse_id",
        "batch_number",
        F.when(action != "stock_adjust", C("expiry_date")).alias("expiry_date"),
        delta.cast("int").alias("quantity_delta"),
        F.when(action == "stock_receive", C("supplier_id")).alias("supplier_id"),
        F.when(action == "stock_sell", C("sale_id")).alias("sale_id"),
        F.when(action == "stock_adjust", C("reason")).alias("adjustment_reason"),
    )
    payload = {
        "product_id": C("product_id"),
        "warehouse_id": C("warehouse_id"),
        "batch_number": C("batch_number"),
        "expiry_date": F.date_format("expiry_date", "yyyy-MM-dd"),
        "quantity_delta": C("quantity_delta"),
        "supplier_id": C("supplier_id"),
        "sale_id": C("sale_id"),
        "reason": C("adjustment_reason"),
    }
    ev = ev.withColumn(
        "event_json", _event_envelope_json(C("event_id"), C("event_type"), C("event_time_text"), C("producer"), payload)
    )
    return _inventory_contract(ev)


# --- lot ledger -------------------------------------------------------------

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("command_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("batch_number", T.StringType()),
        T.StructField("requested_delta", T.IntegerType()),
        T.StructField("applied_delta", T.IntegerType()),
        T.StructField("quantity_after", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("replayed_command_id", T.LongType()),
        T.StructField("command_time", T.TimestampType()),
        T.StructField("lot_expiry_date", T.DateType()),
        T.StructField("lot_cost_price", T.DecimalType(10, 2)),
        T.StructField("lot_sale_price", T.DecimalType(10, 2)),
        T.StructField("lot_received_at", T.TimestampType()),
    ]
)
# Outcomes as the key rule needs them: with each request's key, and whether it would succeed if it ran.
KEYED_LEDGER_SCHEMA = T.StructType(
    LEDGER_SCHEMA.fields + [T.StructField("request_key", T.StringType()), T.StructField("succeeds", T.BooleanType())]
)
REPLAYS_SCHEMA = T.StructType([T.StructField("command_id", T.LongType()), T.StructField("replayed_command_id", T.LongType())])
LOT = ["product_id", "warehouse_id", "batch_number"]
STORED_LOT = "stored_lot"  # the action of a row that brings a lot's stock from an earlier replay
LEDGER_COLUMNS = [
    "command_id", "action", "product_id", "warehouse_id", "batch_number", "requested_delta", "applied_delta",
    "quantity_after", "outcome",
]


class LotState:
    __slots__ = ("quantity", "expiry_date", "cost_price", "sale_price", "received_at")

    def __init__(self, quantity, expiry_date, cost_price, sale_price, received_at):
        self.quantity = quantity
        self.expiry_date = expiry_date
        self.cost_price = cost_price
        self.sale_price = sale_price
        self.received_at = received_at


def apply_stock_command(lot: LotState | None, row: dict[str, Any]) -> tuple[LotState | None, int, str]:
    """One valid-or-not stock command against a lot; returns (lot, applied delta, outcome)."""
    if not row["valid"]:
        return lot, 0, "invalid"
    action, delta = row["action"], row["quantity_delta"]
    if action == "stock_receive":
        if lot is None:
            zero = 0
            lot = LotState(
                delta, row["expiry_date"], row["cost_price_per_unit"] or zero, row["sale_price_per_unit"] or zero,
                row["command_time"],
            )
        else:
            lot.quantity += delta
            lot.received_at = row["command_time"]
        return lot, delta, "applied"
    if action in ("stock_sell", "stock_expire"):
        need = abs(delta)
        if lot is None or lot.quantity < need:
            return lot, 0, "insufficient_stock"
        lot.quantity -= need
        return lot, -need, "applied"
    if lot is None:
        return lot, 0, "lot_not_found"
    before = lot.quantity
    lot.quantity = max(0, before + delta)
    return lot, lot.quantity - before, "applied"


def _ledger_row(row, lot: LotState | None, applied: int, outcome: str, replayed=None) -> dict[str, Any]:
    return {
        "command_id": row["command_id"],
        "action": row["action"],
        "product_id": row["product_id"],
        "warehouse_id": row["warehouse_id"],
        "batch_number": row["batch_number"],
        "requested_delta": row["quantity_delta"],
        "applied_delta": applied,
        "quantity_after": None if lot is None else lot.quantity,
        "outcome": outcome,
        "replayed_command_id": replayed,
        "command_time": row["command_time"],
        "lot_expiry_date": None if lot is None else lot.expiry_date,
        "lot_cost_price": None if lot is None else lot.cost_price,
        "lot_sale_price": None if lot is None else lot.sale_price,
        "lot_received_at": None if lot is None else lot.received_at,
    }


class StockLedger:
    """One lot's stock; each command row yields its outcome and the lot after it.

    A row that names a replayed command changes nothing.
    """

    def __init__(self):
        self.lot: LotState | None = None

    def step(self, row: dict[str, Any]) -> dict[str, Any] | None:
        if row["action"] == STORED_LOT:
            self.lot = LotState(row["quantity_delta"], row["expiry_date"], row["cost_price_per_unit"], row["sale_price_per_unit"], row["command_time"])
            return None
        replayed = row.get("replayed_command_id")
        if replayed is None:
            self.lot, applied, outcome = apply_stock_command(self.lot, row)
            result = _ledger_row(row, self.lot, applied, outcome)
        else:
            _, _, outcome = apply_stock_command(copy(self.lot), row)
            result = _ledger_row(row, self.lot, 0, "replayed", replayed)
        return result | {"request_key": row["request_key"], "succeeds": outcome == "applied"}


class KeyHistory:
    """One idempotency key's stored success; yields the requests that replay it."""

    def __init__(self):
        self.success: dict[str, Any] | None = None

    def step(self, row: dict[str, Any]) -> dict[str, Any] | None:
        if self.success and row["command_time"] - self.success["command_time"] <= REPLAY_WINDOW:
            return {"command_id": row["command_id"], "replayed_command_id": self.success["command_id"]}
        if row["succeeds"]:
            self.success = row
        return None


def request_key(c: Column) -> Column:
    """Idempotency key without the white space around it; null when absent or blank."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def _ledger_input(events: DataFrame) -> DataFrame:
    """What the ledger reads of each command, with its lot as ``__group``; one without a complete lot is on its own."""
    incomplete = F.greatest(*[C(part).isNull().cast("int") for part in LOT]) == 1
    return events.select(
        "command_id", "command_time", "action", *LOT, C("quantity_delta").cast("bigint").alias("quantity_delta"),
        "expiry_date", "cost_price_per_unit", "sale_price_per_unit", "valid",
        request_key(C("idempotency_key")).alias("request_key"),
        F.when(incomplete, F.concat(F.lit("#"), C("command_id").cast("string"))).otherwise(F.to_json(F.array(*LOT))).alias("__group"),
    )


def lot_ledger(events: DataFrame, stored_lots: DataFrame | None = None) -> DataFrame:
    """Replay stock command events per lot; one outcome row per command.

    With ``stored_lots``, the final lots of an earlier replay, only commands
    since then are needed.
    """
    rows = _ledger_input(events)
    if stored_lots is not None:
        # A lot's last receipt comes before every later command.
        stored = stored_lots.select(
            *LOT, C("quantity_on_hand").alias("quantity_delta"), "expiry_date", "cost_price_per_unit", "sale_price_per_unit",
            C("received_at").alias("command_time"), F.lit(STORED_LOT).alias("action"), F.to_json(F.array(*LOT)).alias("__group"),
        )
        rows = rows.unionByName(stored, allowMissingColumns=True)
    return ordered_fold(rows, ["__group"], list(COMMAND_ORDER), StockLedger, LEDGER_SCHEMA)


def idempotent_lot_ledger(events: DataFrame) -> DataFrame:
    """Lot ledger where a trimmed key repeated within 24 h of its stored success is replayed.

    A key can be used for several lots, so whether a request runs can depend
    on other lots.  Each round replays the lots one by one with the requests
    that the round before found to be repeated, then the keys one by one with
    the outcomes of the lots; only lots with a request that changed sides are
    replayed again.  Each round settles at least the earliest request that was
    still wrong, and when none changes, all follow from those before them, as
    if they had been applied one at a time.  A few rounds are usual.
    """
    spark, work = events.sparkSession, new_work_dir(events.sparkSession, "idempotent_ledger")
    _ledger_input(events).write.parquet(f"{work}/commands")
    commands = spark.read.parquet(f"{work}/commands")
    no_replays = spark.createDataFrame([], REPLAYS_SCHEMA)
    known, ledger, lots = no_replays, None, None
    for turn in count():
        due = commands if lots is None else commands.join(lots, "__group", "left_semi")
        replayed = ordered_fold(due.join(known, "command_id", "left"), ["__group"], list(COMMAND_ORDER), StockLedger, KEYED_LEDGER_SCHEMA)
        if ledger is not None:
            settled = ledger.join(due.select("command_id"), "command_id", "left_anti")
            replayed = settled.unionByName(replayed)
        replayed.write.parquet(f"{work}/ledger/{turn}")
        ledger = spark.read.parquet(f"{work}/ledger/{turn}")
        keyed = ledger.filter(C("request_key").isNotNull()).select("request_key", "command_time", "command_id", "succeeds")
        ordered_fold(keyed, ["request_key"], list(COMMAND_ORDER), KeyHistory, REPLAYS_SCHEMA).write.parquet(f"{work}/replays/{turn}")
        found = spark.read.schema(REPLAYS_SCHEMA).parquet(f"{work}/replays/{turn}")
        before = known.withColumnRenamed("replayed_command_id", "before")
        changed = found.join(before, "command_id", "full_outer").filter(~C("replayed_command_id").eqNullSafe(C("before")))
        commands.join(changed, "command_id", "left_semi").select("__group").distinct().write.parquet(f"{work}/lots/{turn}")
        lots, known = spark.read.parquet(f"{work}/lots/{turn}"), found
        if lots.isEmpty():
            return ledger.select(*LEDGER_SCHEMA.names)


def final_lots(ledger: DataFrame) -> DataFrame:
    """Final lot table: state after each lot's last command."""
    last = F.struct(*COMMAND_ORDER)
    return (
        ledger.filter(C("quantity_after").isNotNull())
        .groupBy(*LOT)
        .agg(
            F.max_by(C("quantity_after"), last).alias("quantity_on_hand"),
            F.max_by(C("lot_expiry_date"), last).alias("expiry_date"),
            F.max_by(C("lot_cost_price"), last).alias("cost_price_per_unit"),
            F.max_by(C("lot_sale_price"), last).alias("sale_price_per_unit"),
            F.max_by(C("lot_received_at"), last).alias("received_at"),
        )
    )


def monthly_movements(ledger: DataFrame) -> DataFrame:
    """Opening stock, movements and closing stock per month and lot with an applied command."""
    def moved(action: str) -> Column:
        return F.coalesce(F.sum(F.when(C("action") == action, C("applied_delta").cast("bigint"))), F.lit(0))

    sums = ledger.filter(C("outcome") == "applied").groupBy(month_start(C("command_time")).alias("month"), *LOT).agg(
        moved("stock_receive").alias("received"), (-moved("stock_sell")).alias("sold"), (-moved("stock_expire")).alias("expired"),
        moved("stock_adjust").alias("adjusted"), F.max_by("quantity_after", F.struct(*COMMAND_ORDER)).alias("closing_quantity"),
    )
    opening = C("closing_quantity") - C("received") - C("adjusted") + C("sold") + C("expired")
    return sums.select("month", *LOT, opening.alias("opening_quantity"), "received", "sold", "expired", "adjusted", "closing_quantity")


def applied_events(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events of the commands the ledger applied."""
    applied = ledger.filter(C("outcome") == "applied").select("command_id")
    return events.join(applied, "command_id", "left_semi")


def broker_messages(events: DataFrame) -> DataFrame:
    """Keyed JSON messages on the inventory topic: key = payload product id ('' if null), value = the envelope."""
    return events.select(
        "command_id",
        F.lit(INVENTORY.topic).alias("topic"),
        F.coalesce(C(INVENTORY.key_field), F.lit("")).alias("key"),
        C("event_json").alias("value"),
    )


# --- purchase-order state machine ------------------------------------------

ORDER_STATE_COLUMNS = [
    "po_id", "product_id", "warehouse_id", "supplier_id", "ordered_quantity", "trigger_reason", "status",
    "created_at", "approved_at", "sent_at", "received_at", "approved_by",
]
# action -> (new state, success outcome, failure outcome)
ORDER_STEPS = {
    "order_draft": ("DRAFT", "created", "duplicate"),
    "order_approve": ("APPROVED", "approved", "not_found_or_wrong_state"),
    "order_send": ("SENT", "sent", "not_found_or_not_approved"),
    "order_receive": ("RECEIVED", "received", "not_found_or_not_sent"),
    "order_cancel": ("CANCELLED", "cancelled", "not_found_or_already_terminal"),
}


def _of_step(action: Column, index: int) -> Column:
    """New state (0), success (1) or failure outcome (2) of an order command."""
    return F.coalesce(*[F.when(action == name, F.lit(values[index])) for name, values in ORDER_STEPS.items()])


def order_replay(commands: DataFrame) -> DataFrame:
    """Every order command with its outcome and the order's state after it.

    An order enters each state once: it is drafted, then approved, sent and
    received, or cancelled before it is sent.  So each step is the first
    fitting command after the step before it, and all steps are running
    windows over one sort of an order's commands.
    """
    rows = commands.filter(C("action").isin(*ORDER_STEPS)).select(
        "command_id", "command_time", "action", "po_id", "operator", "product_id", "warehouse_id", "supplier_id",
        "quantity", "reason", "expiry_date",
    )
    # Commands without an order id stand alone.
    log = Window.partitionBy(F.coalesce("po_id", F.concat(F.lit("#"), C("command_id").cast("string")))).orderBy(*COMMAND_ORDER)
    so_far = log.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    command = F.struct("place", "action", "command_time", "operator", "product_id", "warehouse_id", "supplier_id", "quantity", "reason")

    def first(fits: Column) -> Column:
        return F.first(F.when(fits, command), ignorenulls=True).over(so_far)

    def after(step: str, action: str) -> Column:
        return (C("place") > C(f"{step}.place")) & (C(f"{step}.action") == action)

    steps = rows.withColumn("place", F.row_number().over(log))
    steps = steps.withColumn("drafted", first((C("action") == "order_draft") & C("po_id").isNotNull()))
    steps = steps.withColumn("decided", first(after("drafted", "order_draft") & C("action").isin("order_approve", "order_cancel")))
    steps = steps.withColumn("sent", first(after("decided", "order_approve") & C("action").isin("order_send", "order_cancel")))
    steps = steps.withColumn("received", first(after("sent", "order_send") & (C("action") == "order_receive")))
    steps = steps.withColumn("latest", F.coalesce("received", "sent", "decided", "drafted"))
    approved = C("decided.action") == "order_approve"
    return steps.select(
        "command_id",
        "command_time",
        "action",
        "po_id",
        F.when(C("latest.place") == C("place"), _of_step(C("action"), 1)).otherwise(_of_step(C("action"), 2)).alias("outcome"),
        "operator",
        "expiry_date",
        "drafted.product_id",
        "drafted.warehouse_id",
        "drafted.supplier_id",
        C("drafted.quantity").alias("ordered_quantity"),
        C("drafted.reason").alias("trigger_reason"),
        _of_step(C("latest.action"), 0).alias("status"),
        C("drafted.command_time").alias("created_at"),
        F.when(approved, C("decided.command_time")).alias("approved_at"),
        F.when(C("sent.action") == "order_send", C("sent.command_time")).alias("sent_at"),
        C("received.command_time").alias("received_at"),
        F.when(approved, C("decided.operator")).alias("approved_by"),
    )


def draft_commands(drafts: DataFrame) -> DataFrame:
    """Automatic drafts as the order commands that would have created them."""
    return drafts.select(
        C("created_at").alias("command_time"), F.lit("order_draft").alias("action"), "po_id", "product_id", "warehouse_id",
        "supplier_id", C("ordered_quantity").alias("quantity"), C("trigger_reason").alias("reason"),
    )


def order_states(replay: DataFrame) -> DataFrame:
    """Final state of every created order."""
    last = F.struct(*COMMAND_ORDER)
    created = replay.filter(C("status").isNotNull() & C("po_id").isNotNull())
    return created.groupBy("po_id").agg(
        *[F.max_by(C(c), last).alias(c) for c in ORDER_STATE_COLUMNS if c != "po_id"]
    ).select(*ORDER_STATE_COLUMNS)


def order_receipt_events(replay: DataFrame, id_seed: str = DEFAULT_ID_SEED) -> DataFrame:
    """A STOCK_RECEIVED event for every successful order_receive, checked against the contract."""
    received = replay.filter((C("action") == "order_receive") & (C("outcome") == "received"))
    ev = received.select(
        "command_id",
        "po_id",
        uuid5_url(F.concat(F.lit(id_seed), F.lit(":po_received:"), C("po_id"))).alias("event_id"),
        F.lit("STOCK_RECEIVED").alias("event_type"),
        C("command_time").alias("event_time"),
        C("operator").alias("producer"),
        F.lit(1).alias("schema_version"),
        "product_id",
        "warehouse_id",
        "supplier_id",
        F.concat(F.lit("PO-"), F.upper(F.substring("po_id", 1, 8))).alias("batch_number"),
        C("ordered_quantity").alias("quantity_delta"),
        "expiry_date",
        F.lit(None).cast("string").alias("sale_id"),
        F.lit(None).cast("string").alias("adjustment_reason"),
    )
    return _inventory_contract(ev)


# --- reorder policies ---------------------------------------------------------

POLICY_SCHEMA = T.StructType(
    [
        T.StructField("command_id", T.LongType()),
        T.StructField("command_time", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("policy_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("reorder_point", T.IntegerType()),
        T.StructField("reorder_quantity", T.IntegerType()),
        T.StructField("preferred_supplier_id", T.StringType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("superseded_policy_id", T.LongType()),
    ]
)
POLICY_COLUMNS = [
    "policy_id", "product_id", "warehouse_id", "reorder_point", "reorder_quantity", "preferred_supplier_id",
    "lead_time_days", "active", "created_at", "updated_at",
]
PATCHABLE = ("reorder_point", "reorder_quantity", "preferred_supplier_id", "lead_time_days")
DEFAULT_LEAD_TIME_DAYS = 7


def _policy_ok(p: dict[str, Any]) -> bool:
    return (
        p["reorder_point"] is not None
        and p["reorder_point"] >= 0
        and p["reorder_quantity"] is not None
        and p["reorder_quantity"] > 0
        and p["lead_time_days"] is not None
        and p["lead_time_days"] > 0
    )


class PolicyBook:
    """Policies of one (product, warehouse) pair; emits one row per command."""

    def __init__(self):
        self.policies: dict[int, dict[str, Any]] = {}

    def step(self, row: dict[str, Any]) -> dict[str, Any]:
        action, t, pid = row["action"], row["command_time"], row["policy_id"]
        superseded = None
        policy = self.policies.get(pid)
        if action == "policy_create":
            lead = row["lead_time_days"] if row["lead_time_days"] is not None else DEFAULT_LEAD_TIME_DAYS
            candidate = {
                "policy_id": pid, "product_id": row["product_id"], "warehouse_id": row["warehouse_id"],
                "reorder_point": row["reorder_point"], "reorder_quantity": row["reorder_quantity"],
                "preferred_supplier_id": row["preferred_supplier_id"], "lead_time_days": lead, "active": True,
                "created_at": t, "updated_at": t,
            }
            if pid is None or policy is not None:
                outcome = "rejected_duplicate"
            elif not _policy_ok(candidate):
                outcome = "rejected_invalid"
            else:
                for other in self.policies.values():
                    if other["active"]:
                        other["active"] = False
                        other["updated_at"] = t
                        superseded = other["policy_id"]
                self.policies[pid] = policy = candidate
                outcome = "created"
        elif policy is None:
            outcome = "rejected_unknown_policy"
        elif action == "policy_update":
            patched = dict(policy)
            for f in PATCHABLE:
                if row[f] is not None:
                    patched[f] = row[f]
            if _policy_ok(patched):
                patched["updated_at"] = t
                policy.update(patched)
                outcome = "updated"
            else:
                outcome = "rejected_invalid"
        else:
            policy["active"] = False
            policy["updated_at"] = t
            outcome = "deactivated"
        out = {"command_id": row["command_id"], "command_time": t, "action": action, "policy_id": pid, "outcome": outcome, "superseded_policy_id": superseded}
        if policy is not None:
            out.update({k: v for k, v in policy.items() if k != "policy_id"})
        return out


def policy_replay(commands: DataFrame) -> DataFrame:
    """Every policy command with its outcome and the policy's state after it.

    The fold key is the policy's (product, warehouse) pair, taken from the
    create that was accepted: the first valid one of its id.  A create
    supersedes the pair's active policy.  Commands on ids never created form
    their own group.
    """
    cmds = commands.filter(C("action").isin(*POLICY_ACTIONS)).select(
        "command_id", "command_time", "action", "policy_id", "product_id", "warehouse_id", "reorder_point",
        "reorder_quantity", "preferred_supplier_id", "lead_time_days",
    )
    pair = F.to_json(F.array(C("product_id"), C("warehouse_id")))
    lead_time = F.coalesce(C("lead_time_days"), F.lit(DEFAULT_LEAD_TIME_DAYS))
    valid = (C("reorder_point") >= 0) & (C("reorder_quantity") > 0) & (lead_time > 0)
    creates = (
        cmds.filter((C("action") == "policy_create") & valid)
        .groupBy("policy_id")
        .agg(F.min_by(pair, F.struct(*COMMAND_ORDER)).alias("__pair"))
    )
    rows = cmds.join(creates, "policy_id", "left").withColumn(
        "__group",
        F.coalesce(C("__pair"), F.concat(F.lit("#"), F.coalesce(C("policy_id").cast("string"), C("command_id").cast("string")))),
    )
    return ordered_fold(rows, ["__group"], list(COMMAND_ORDER), PolicyBook, POLICY_SCHEMA)


def policy_states(replay: DataFrame) -> DataFrame:
    """Final state of every created policy (updates to superseded ones are folded in)."""
    last = F.struct(*COMMAND_ORDER)
    created = replay.filter(C("created_at").isNotNull())
    finals = created.groupBy("policy_id").agg(
        *[F.max_by(C(c), last).alias(c) for c in POLICY_COLUMNS if c != "policy_id"]
    )
    # A create supersedes older policies of its pair without a row of theirs;
    # the supersede time is carried on the create's row.
    closes = replay.filter(C("superseded_policy_id").isNotNull()).select(
        C("superseded_policy_id").alias("policy_id"), C("command_time").alias("__closed_at"),
        F.struct(*COMMAND_ORDER).alias("__closed_order"),
    )
    latest = created.groupBy("policy_id").agg(F.max(F.struct(*COMMAND_ORDER)).alias("__last_order"))
    finals = finals.join(latest, "policy_id").join(
        closes.groupBy("policy_id").agg(F.max_by("__closed_at", "__closed_order").alias("__closed_at"), F.max("__closed_order").alias("__closed_order")),
        "policy_id",
        "left",
    )
    closed_later = C("__closed_order").isNotNull() & (C("__closed_order") > C("__last_order"))
    return finals.select(
        "policy_id", "product_id", "warehouse_id", "reorder_point", "reorder_quantity", "preferred_supplier_id",
        "lead_time_days",
        F.when(closed_later, F.lit(False)).otherwise(C("active")).alias("active"),
        "created_at",
        F.when(closed_later, C("__closed_at")).otherwise(C("updated_at")).alias("updated_at"),
    )
