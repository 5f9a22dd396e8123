"""Streaming lot ledger: per-lot stock kept in state across triggers and restarts.

Commands are grouped by lot; each micro-batch's commands of a lot are
applied in (command_time, command_id) order to the lot's stored state with
``applyInPandasWithState``.  State lives in the checkpoint, so a restart
resumes exactly after the last committed micro-batch.  Each micro-batch is
bounded by the source's rate limit, which bounds the rows a group holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rxflow.operators import commands as cmd
from rxflow.operators.folds import ship_package

LOT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("quantity", T.LongType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("cost_price", T.DecimalType(10, 2)),
        T.StructField("sale_price", T.DecimalType(10, 2)),
        T.StructField("received_at", T.TimestampType()),
    ]
)
OUTPUT_SCHEMA = T.StructType([f for f in cmd.LEDGER_SCHEMA.fields if f.name in cmd.LEDGER_COLUMNS])


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def _records(pdf: pd.DataFrame) -> list[dict]:
    return [{k: _none(v) for k, v in r.items()} for r in pdf.to_dict("records")]


def _apply(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = [r for pdf in batches for r in _records(pdf)]
    rows.sort(key=lambda r: (r["command_time"], r["command_id"]))
    lot = None
    if state.exists:
        q, exp, cost, sale, rec = state.get
        lot = cmd.LotState(int(q), _none(exp), _none(cost), _none(sale), _none(rec))
    for r in rows:
        for k in ("quantity_delta",):
            if r[k] is not None:
                r[k] = int(r[k])
        r["valid"] = bool(r["valid"])
    out = []
    for r in rows:
        lot, applied, outcome = cmd.apply_stock_command(lot, r)
        out.append(cmd._ledger_row(r, lot, applied, outcome))
    if lot is not None:
        state.update((lot.quantity, lot.expiry_date, lot.cost_price, lot.sale_price, lot.received_at))
    frame = pd.DataFrame([{k: o[k] for k in OUTPUT_SCHEMA.names} for o in out], columns=OUTPUT_SCHEMA.names)
    yield frame.astype({"command_id": "int64", "quantity_after": "Int64", "requested_delta": "Int32", "applied_delta": "int32"})


def streaming_lot_ledger(commands_stream: DataFrame, id_seed: str = cmd.DEFAULT_ID_SEED) -> DataFrame:
    """Ledger outcomes from a stream of command-log rows (append mode)."""
    ship_package()
    events = cmd.stock_command_events(commands_stream, id_seed).select(
        "command_id", "command_time", "action", "product_id", "warehouse_id", "batch_number", "quantity_delta",
        "expiry_date", "cost_price_per_unit", "sale_price_per_unit", "valid",
    )
    return events.groupBy("product_id", "warehouse_id", "batch_number").applyInPandasWithState(
        _apply, OUTPUT_SCHEMA, LOT_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
