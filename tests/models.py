"""Plain-Python models of the rules, written from their specification.

They process a handful of rows one at a time, so tests can compare the
distributed operators with an obviously sequential version.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_instant(text):
    if not isinstance(text, str) or not INSTANT.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def parse_date(text):
    if not isinstance(text, str) or not DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def as_price(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(str(v)) if not isinstance(v, str) else Decimal(v.strip())
    except InvalidOperation:
        return None
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


PAYLOAD = {
    "inventory": {
        "product_id": as_text, "warehouse_id": as_text, "batch_number": as_text, "expiry_date": as_text,
        "quantity_delta": as_int, "supplier_id": as_text, "sale_id": as_text, "reason": as_text,
    },
    "procurement": {
        "po_id": as_text, "product_id": as_text, "ordered_quantity": as_int, "supplier_id": as_text,
        "trigger_reason": as_text, "approved_by": as_text, "received_quantity": as_int, "warehouse_id": as_text,
        "reason": as_text,
    },
    "sales": {
        "sale_id": as_text, "product_id": as_text, "warehouse_id": as_text, "quantity": as_int,
        "unit_price": as_price, "currency": as_text, "customer_type": as_text, "original_event_id": as_text,
    },
}


def parse_event(raw, domain):
    """Flat parsed fields of one raw envelope (all None for broken JSON)."""
    try:
        env = json.loads(raw) if raw is not None else None
    except ValueError:
        env = None
    if not isinstance(env, dict):
        env = {}
    payload = env.get("payload") if isinstance(env.get("payload"), dict) else {}
    out = {
        "event_id": as_text(env.get("event_id")),
        "event_type": as_text(env.get("event_type")),
        "event_time": parse_instant(env.get("event_time")),
        "producer": as_text(env.get("producer")),
        "schema_version": as_int(env.get("schema_version")),
    }
    for name, conv in PAYLOAD[domain].items():
        out[name] = conv(payload.get(name))
    if domain == "inventory":
        out["expiry_date"] = parse_date(out["expiry_date"])
        out["adjustment_reason"] = out.pop("reason")
    return out


def silver_codes(e, domain):
    t = e["event_type"]
    codes = []

    def add(code, cond):
        if cond:
            codes.append(code)

    types = {
        "inventory": ("STOCK_RECEIVED", "STOCK_SOLD", "STOCK_ADJUSTED", "STOCK_EXPIRED"),
        "procurement": ("PO_CREATED", "PO_APPROVED", "PO_RECEIVED", "PO_CANCELLED"),
        "sales": ("SALE_CREATED", "SALE_CANCELLED"),
    }[domain]
    add("missing_event_id", e["event_id"] is None)
    add("missing_event_type", t is None)
    add("invalid_event_time", e["event_time"] is None)
    add("missing_producer", e["producer"] is None)
    add("unsupported_event_type", t is not None and t not in types)
    if domain == "inventory":
        q = e["quantity_delta"]
        for f in ("product_id", "warehouse_id", "batch_number", "quantity_delta"):
            add(f"missing_{f}", e[f] is None)
        add("missing_expiry_date", t in ("STOCK_RECEIVED", "STOCK_SOLD", "STOCK_EXPIRED") and e["expiry_date"] is None)
        add("received_quantity_must_be_positive", t == "STOCK_RECEIVED" and q is not None and q <= 0)
        add("decrement_event_must_be_negative", t in ("STOCK_SOLD", "STOCK_EXPIRED") and q is not None and q >= 0)
        add("adjustment_quantity_must_be_non_zero", t == "STOCK_ADJUSTED" and q == 0)
        add("missing_adjustment_reason", t == "STOCK_ADJUSTED" and e["adjustment_reason"] is None)
        add("missing_sale_id", t == "STOCK_SOLD" and e["sale_id"] is None)
    elif domain == "procurement":
        c, a, r, x = (t == k for k in types)
        add("po_created_missing_po_id", c and e["po_id"] is None)
        add("po_created_missing_product_id", c and e["product_id"] is None)
        add("po_created_invalid_ordered_quantity", c and (e["ordered_quantity"] is None or e["ordered_quantity"] <= 0))
        add("po_created_missing_supplier_id", c and e["supplier_id"] is None)
        add("po_created_invalid_trigger_reason", c and e["trigger_reason"] is not None and e["trigger_reason"] not in ("AUTO_REORDER", "MANUAL"))
        add("po_approved_missing_po_id", a and e["po_id"] is None)
        add("po_approved_missing_approved_by", a and e["approved_by"] is None)
        add("po_received_missing_po_id", r and e["po_id"] is None)
        add("po_received_missing_product_id", r and e["product_id"] is None)
        add("po_received_invalid_received_quantity", r and (e["received_quantity"] is None or e["received_quantity"] <= 0))
        add("po_received_missing_warehouse_id", r and e["warehouse_id"] is None)
        add("po_cancelled_missing_po_id", x and e["po_id"] is None)
        add("po_cancelled_missing_reason", x and e["reason"] is None)
    else:
        c, x = t == "SALE_CREATED", t == "SALE_CANCELLED"
        for f in ("sale_id", "product_id", "warehouse_id"):
            add(f"missing_{f}", e[f] is None)
        add("quantity_must_be_positive", e["quantity"] is None or e["quantity"] <= 0)
        add("sale_created_missing_unit_price", c and e["unit_price"] is None)
        add("sale_created_unit_price_must_be_positive", c and e["unit_price"] is not None and e["unit_price"] <= 0)
        add("sale_created_missing_currency", c and e["currency"] is None)
        add("sale_created_invalid_customer_type", c and e["customer_type"] is not None and e["customer_type"] not in ("RETAIL", "HOSPITAL", "DISTRIBUTOR"))
        add("sale_cancelled_missing_original_event_id", x and e["original_event_id"] is None)
    return codes


def silver_refresh(bronze_rows, domain):
    """(silver event ids, quarantine (dedupe_key, reasons) multiset) from Bronze row dicts."""
    topic = f"{domain}_events"
    rows = [r for r in bronze_rows if r["source_topic"] == topic]
    parsed = []
    for r in rows:
        e = parse_event(r["raw_event"], domain)
        key = e["event_id"]
        if key is None and r["raw_event"] is not None:
            key = hashlib.sha256(r["raw_event"].encode()).hexdigest()
        parsed.append((r, e, key, silver_codes(e, domain)))
    by_key = {}
    for item in parsed:
        by_key.setdefault(item[2], []).append(item)
    silver, quarantine = [], []
    for key, items in by_key.items():
        items.sort(key=lambda it: (it[0]["source_kafka_timestamp"], it[0]["source_offset"], it[0]["source_partition"]), reverse=True)
        for rank, (r, e, k, codes) in enumerate(items, start=1):
            reasons = codes + (["duplicate_event_id"] if rank > 1 else [])
            if reasons:
                quarantine.append((k, tuple(reasons)))
            else:
                silver.append(e["event_id"])
    return silver, quarantine


def uuid5(seed, name):
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{seed}:{name}"))


def replay_ledger(commands, idempotent=False):
    """commands: dicts with command_id, command_time, action, lot, delta, valid, key, expiry, cost, sale."""
    lots, successes, out = {}, {}, {}
    for c in sorted(commands, key=lambda c: (c["command_time"], c["command_id"])):
        lot = lots.get(c["lot"]) if c["lot"] is not None else None
        key = c.get("key")
        if idempotent and key is not None:
            s = successes.get(key)
            if s is not None and c["command_time"] - s[0] <= dt.timedelta(hours=24):
                out[c["command_id"]] = ("replayed", 0, None if lot is None else lot, s[1])
                continue
        if not c["valid"]:
            res = ("invalid", 0)
        elif c["action"] == "stock_receive":
            lot = (lot or 0) + c["delta"]
            res = ("applied", c["delta"])
        elif c["action"] in ("stock_sell", "stock_expire"):
            need = abs(c["delta"])
            if lot is None or lot < need:
                res = ("insufficient_stock", 0)
            else:
                lot -= need
                res = ("applied", -need)
        elif lot is None:
            res = ("lot_not_found", 0)
        else:
            new = max(0, lot + c["delta"])
            res = ("applied", new - lot)
            lot = new
        if c["lot"] is not None and lot is not None:
            lots[c["lot"]] = lot
        if idempotent and key is not None and res[0] == "applied":
            successes[key] = (c["command_time"], c["command_id"])
        out[c["command_id"]] = (res[0], res[1], lot, None)
    return out


def scd2_merge(dimension, extract, key, tracked, as_of):
    """One nightly merge: dimension is a list of dicts with valid_from/valid_to/is_current."""
    norm = lambda row: tuple("" if row[a] is None else row[a] for a in tracked)
    current = {r[key]: r for r in dimension if r["is_current"]}
    incoming = {r[key]: r for r in extract}
    affected = 0
    out = [dict(r) for r in dimension if not r["is_current"]]
    for k, r in current.items():
        new = incoming.get(k)
        if new is None or norm(new) != norm(r):
            closed = dict(r, valid_to=as_of, is_current=False)
            out.append(closed)
            affected += 1
        else:
            out.append(dict(r))
    for k, new in incoming.items():
        old = current.get(k)
        if old is None or norm(new) != norm(old):
            out.append({key: k, **{a: new[a] for a in tracked}, "valid_from": as_of, "valid_to": None, "is_current": True})
            affected += 1
    return out, affected


def _missing(v):
    return v is None or v == "" or v == 0


def contract_codes(raw, domain):
    """Producer-contract codes of one raw delivery (parsed as Silver parses it)."""
    e = parse_event(raw, domain)
    codes = [f"missing_{f}" for f in ("event_id", "event_type", "event_time", "producer", "schema_version") if _missing(e[f])]
    if e["schema_version"] is not None and e["schema_version"] != 1:
        codes.append("unsupported_schema_version")
    t = e["event_type"]
    types = {
        "inventory": ("STOCK_RECEIVED", "STOCK_SOLD", "STOCK_ADJUSTED", "STOCK_EXPIRED"),
        "procurement": ("PO_CREATED", "PO_APPROVED", "PO_RECEIVED", "PO_CANCELLED"),
        "sales": ("SALE_CREATED", "SALE_CANCELLED"),
    }[domain]
    if t not in types:
        return codes + ["unsupported_event_type"]
    text = lambda v: v is None or v == ""
    if domain == "inventory":
        required = ["product_id", "warehouse_id", "batch_number"]
        if t != "STOCK_ADJUSTED":
            required.append("expiry_date")
        if t == "STOCK_SOLD":
            required.append("sale_id")
        if t == "STOCK_ADJUSTED":
            required.append("reason")
        for f in required:
            v = e["adjustment_reason"] if f == "reason" else e[f]
            if text(v):
                codes.append(f"missing_payload_{f}")
        q = e["quantity_delta"]
        if q is None:
            return codes + ["missing_payload_quantity_delta"]
        if (t == "STOCK_RECEIVED" and q <= 0) or (t in ("STOCK_SOLD", "STOCK_EXPIRED") and q >= 0):
            codes.append("invalid_quantity_sign")
        if t == "STOCK_ADJUSTED" and q == 0:
            codes.append("invalid_quantity_zero")
        return codes
    if domain == "procurement":
        required = {
            "PO_CREATED": ["po_id", "product_id", "ordered_quantity", "supplier_id", "trigger_reason"],
            "PO_APPROVED": ["po_id", "approved_by"],
            "PO_RECEIVED": ["po_id", "product_id", "received_quantity", "warehouse_id"],
            "PO_CANCELLED": ["po_id", "reason"],
        }[t]
        codes += [f"missing_payload_{f}" for f in required if _missing(e[f])]
        if t == "PO_CREATED":
            if e["ordered_quantity"] is not None and e["ordered_quantity"] <= 0:
                codes.append("ordered_quantity_must_be_positive")
            if not text(e["trigger_reason"]) and e["trigger_reason"] not in ("AUTO_REORDER", "MANUAL"):
                codes.append("invalid_trigger_reason")
        if t == "PO_RECEIVED" and e["received_quantity"] is not None and e["received_quantity"] <= 0:
            codes.append("received_quantity_must_be_positive")
        return codes
    required = ["sale_id", "product_id", "warehouse_id", "quantity"]
    required += ["unit_price", "currency", "customer_type"] if t == "SALE_CREATED" else ["original_event_id"]
    for f in required:
        v = e[f]
        if v is None or v == "" or (f == "quantity" and v == 0):
            codes.append(f"missing_payload_{f}")
    if e["quantity"] is not None and e["quantity"] <= 0:
        codes.append("quantity_must_be_positive")
    if t == "SALE_CREATED":
        if e["unit_price"] is not None and e["unit_price"] <= 0:
            codes.append("unit_price_must_be_positive")
        if not text(e["customer_type"]) and e["customer_type"] not in ("RETAIL", "HOSPITAL", "DISTRIBUTOR"):
            codes.append("invalid_customer_type")
        if not text(e["currency"]) and e["currency"] not in ("INR", "USD", "EUR", "GBP"):
            codes.append("invalid_currency")
    return codes


def replay_orders(commands):
    """Order commands applied one at a time: command_id -> (outcome, status, approved_by)."""
    steps = {  # action: (states it applies to, new state, outcome, outcome otherwise)
        "order_draft": ((None,), "DRAFT", "created", "duplicate"),
        "order_approve": (("DRAFT",), "APPROVED", "approved", "not_found_or_wrong_state"),
        "order_send": (("APPROVED",), "SENT", "sent", "not_found_or_not_approved"),
        "order_receive": (("SENT",), "RECEIVED", "received", "not_found_or_not_sent"),
        "order_cancel": (("DRAFT", "APPROVED"), "CANCELLED", "cancelled", "not_found_or_already_terminal"),
    }
    orders, out = {}, {}
    for c in sorted(commands, key=lambda c: (c["command_time"], c["command_id"])):
        status, by = orders.get(c["po_id"], (None, None))
        states, new, done, failed = steps[c["action"]]
        if c["po_id"] is not None and status in states:
            status, by = new, c["operator"] if new == "APPROVED" else by
            orders[c["po_id"]] = status, by
            out[c["command_id"]] = done, status, by
        else:
            out[c["command_id"]] = failed, status, by
    return out
