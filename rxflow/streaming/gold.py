"""Continuous inventory gold: Bronze micro-batches parsed, validated and appended to facts.

Each micro-batch is classified like a Silver refresh (parse, rules, rank of
copies within the batch), staged, joined to the current dimensions and
appended to the monthly fact partitions, skipping event ids already loaded.
A replayed micro-batch (after a failure) therefore appends nothing twice,
and the first loaded copy of an event id wins.

Events of products or warehouses that the dimensions do not know yet are kept
beside the facts and tried again with every later micro-batch, so the
dimensions are looked up anew each time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxflow.operators import facts as fct
from rxflow.operators.events import INVENTORY
from rxflow.operators.silver import classify, silver_rows, staging_rows
from rxflow.sources.storage import append_by_month, read_or_none


def waiting_path(facts_path: str) -> str:
    """Where events wait for their product or warehouse."""
    return f"{facts_path.rstrip('/')}_waiting"


def load_micro_batch(batch: DataFrame, current_dims: Callable[[], dict[str, DataFrame]], facts_path: str, as_of) -> None:
    """Load one Bronze micro-batch, and what waited for its dimensions, into the inventory facts."""
    spark, waiting = batch.sparkSession, waiting_path(facts_path)
    staged = staging_rows(silver_rows(classify(batch, INVENTORY), INVENTORY), INVENTORY, as_of).persist()
    try:
        waited = read_or_none(spark, waiting)
        ready = staged if waited is None else _latest_copies(staged.unionByName(waited))
        append_by_month(fct.inventory_facts(ready, _loaded(spark, facts_path), current_dims(), as_of), facts_path)
        loaded = _loaded(spark, facts_path)
        left = staged if loaded is None else staged.join(loaded, "event_id", "left_anti")
        left.write.mode("append").parquet(waiting)
    finally:
        staged.unpersist()


def _loaded(spark: SparkSession, facts_path: str) -> DataFrame | None:
    facts = read_or_none(spark, facts_path)
    return None if facts is None else facts.select("event_id")


def _latest_copies(staged: DataFrame) -> DataFrame:
    """One row per event id, that of the latest delivery."""
    latest = F.max_by(F.struct(*staged.columns), F.struct("source_kafka_timestamp", "source_offset", "source_partition"))
    return staged.groupBy("event_id").agg(latest.alias("row")).select("row.*")


def start_continuous_gold(
    bronze_stream: DataFrame, current_dims: Callable[[], dict[str, DataFrame]], facts_path: str, checkpoint_path: str, as_of,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``load_micro_batch`` for every Bronze micro-batch."""
    writer = bronze_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, _epoch: load_micro_batch(batch, current_dims, facts_path, as_of)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
