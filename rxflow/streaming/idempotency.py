"""Streaming idempotency filter over keyed stock requests.

A keyed request passes unless an earlier passed request with the same
(trimmed) key lies within the 24 hours before it; requests without a key
always pass.  Requests are judged as they arrive.  One that comes late can
change what was said about later ones, so a key's requests stay in its state
until the watermark has passed them, and every change of mind is written as
well: the output is a log of requests that pass (+1) or no longer do (-1), and
``passed_requests`` adds it up.

The result equals the rule over the sorted table for all requests that arrive
within the watermark delay.  Later ones are dropped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rxflow.operators.commands import REPLAY_WINDOW, STOCK_ACTIONS, request_key
from rxflow.operators.folds import ordered_fold, ship_package

C = F.col

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("command_id", T.LongType()),
        T.StructField("command_time", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("idempotency_key", T.StringType()),
    ]
)
LOG = "command_id bigint, at bigint, action string, idempotency_key string, times int"
# When the key last let a request pass that is settled by now, and the requests that are not settled yet.
KEY_STATE = "settled bigint, open string"
WINDOW = int(REPLAY_WINDOW.total_seconds()) * 1_000_000


def judge(requests: list[list], last: int | None) -> tuple[list[bool], int | None]:
    """Which of a key's requests (time first, in order) pass, after one that passed at ``last``; and when the last one passed."""
    passed = []
    for request in requests:
        passed.append(last is None or request[0] - last > WINDOW)
        last = request[0] if passed[-1] else last
    return passed, last


def _filter(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:  # nothing that can still arrive lies within the window of what is known
        state.remove()
        return
    settled, known = (state.get[0], json.loads(state.get[1])) if state.exists else (None, [])
    settled = None if pd.isna(settled) else int(settled)
    new = [[*row, False] for rows in batches for row in rows[["at", "command_id", "action", "idempotency_key"]].values.tolist()]
    requests = sorted(known + new, key=lambda r: r[:2])
    passed, _ = judge(requests, settled)
    changes = [(r[1], r[0], r[2], r[3], 1 if now else -1) for r, now in zip(requests, passed) if now != r[4]]
    watermark = state.getCurrentWatermarkMs() * 1000
    done = sum(r[0] <= watermark for r in requests)
    _, settled = judge(requests[:done], settled)
    state.update((settled, json.dumps([[*r[:4], now] for r, now in zip(requests[done:], passed[done:])])))
    last = max([r[0] for r in requests], default=settled)
    state.setTimeoutTimestamp(max(last + WINDOW, watermark) // 1000 + 1)
    yield pd.DataFrame(changes, columns=["command_id", "at", "action", "idempotency_key", "times"])


def idempotency_filter(commands_stream: DataFrame, watermark_delay: str = "1 hour") -> DataFrame:
    """The log of passed stock requests from a stream of command-log rows (append mode)."""
    ship_package()
    stock = commands_stream.filter(C("action").isin(*STOCK_ACTIONS)).withWatermark("command_time", watermark_delay)
    stock = stock.select(
        "command_time", "command_id", F.unix_micros("command_time").alias("at"), "action", "idempotency_key", request_key(C("idempotency_key")).alias("request_key")
    )
    unkeyed = stock.filter(C("request_key").isNull()).select("command_id", "at", "action", "idempotency_key", F.lit(1).alias("times"))
    keyed = stock.filter(C("request_key").isNotNull()).groupBy("request_key").applyInPandasWithState(
        _filter, LOG, KEY_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return keyed.unionByName(unkeyed)


def passed_requests(log: DataFrame) -> DataFrame:
    """The requests that pass by all that the log says so far."""
    passed = log.groupBy("command_id", "at", "action", "idempotency_key").agg(F.sum("times").alias("times")).filter("times > 0")
    return passed.select("command_id", F.timestamp_micros("at").alias("command_time"), "action", "idempotency_key")


def exact_filter(commands: DataFrame) -> DataFrame:
    """The exact rule over a whole (batch) table, for comparison: a sorted scan per key."""
    class _Keys:
        def __init__(self):
            self.last = None

        def step(self, row):
            t = row["command_time"]
            if row["request_key"] is not None and self.last is not None and t - self.last <= REPLAY_WINDOW:
                return None
            if row["request_key"] is not None:
                self.last = t
            return row

    stock = commands.filter(F.col("action").isin(*STOCK_ACTIONS)).select(
        "command_id", "command_time", "action", "idempotency_key", request_key(F.col("idempotency_key")).alias("request_key")
    ).withColumn("__group", F.coalesce(F.col("request_key"), F.concat(F.lit("#"), F.col("command_id").cast("string"))))
    return ordered_fold(stock, ["__group"], ["command_time", "command_id"], _Keys, OUTPUT_SCHEMA)
