"""Bronze -> Silver and quarantine: validate, rank copies, split.

Plan shape (one pass over the topic's Bronze rows):

1. Exact copies of a delivery (same topic, partition, offset and body) are
   collapsed with a hash aggregate first.  The aggregate combines map-side,
   so even a delivery copied into a third of all rows costs one row after
   the partial aggregation.
2. Distinct deliveries are parsed once and ranked per ``dedupe_key`` with a
   window (newest broker time, then offset, then partition first).  Keys are
   event ids, so groups are small; copies no longer inflate them.
3. Each distinct delivery is expanded back into its copies, which take the
   consecutive ranks the collapsed row stood for; rank 1 is the survivor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.functions.rules import codes
from rxflow.operators.events import Domain, parse_events
from rxflow.sources.tables import BRONZE_COLUMNS

C = F.col

QUARANTINE_EXTRA = ("validation_errors", "dedupe_rank", "quarantine_reasons")


def classify(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Every Bronze row of the domain's topic with Silver columns, codes and rank.

    Adds ``dedupe_key``, ``validation_errors`` (rule codes in rule order),
    ``dedupe_rank`` and ``quarantine_reasons`` (codes, then
    ``duplicate_event_id`` for rank > 1).  One output row per input row.
    """
    topic_rows = bronze.filter(C("source_topic") == F.lit(domain.topic)).select(*BRONZE_COLUMNS)
    deliveries = topic_rows.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    parsed = parse_events(deliveries, domain, carry=("__copies",))
    parsed = parsed.withColumn("validation_errors", codes(domain.silver_rules()))
    return _rank_copies(parsed)


def _rank_copies(parsed: DataFrame) -> DataFrame:
    order = Window.partitionBy("dedupe_key").orderBy(
        C("source_kafka_timestamp").desc_nulls_last(),
        C("source_offset").desc_nulls_last(),
        C("source_partition").desc_nulls_last(),
    )
    ranked = parsed.withColumn("__last_rank", F.sum("__copies").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    expanded = ranked.withColumn(
        "dedupe_rank",
        F.explode(F.sequence((C("__last_rank") - C("__copies") + 1).cast("int"), C("__last_rank").cast("int"))),
    )
    reasons = F.when(
        C("dedupe_rank") > 1, F.concat(C("validation_errors"), F.array(F.lit("duplicate_event_id")))
    ).otherwise(C("validation_errors"))
    return expanded.withColumn("quarantine_reasons", reasons).drop("__last_rank", "__copies")


def silver_rows(classified: DataFrame, domain: Domain) -> DataFrame:
    """Rows with no reason: valid survivors, one per event id, Silver columns only."""
    return classified.filter(F.size("quarantine_reasons") == 0).select(*domain.silver_columns)


def quarantine_rows(classified: DataFrame, domain: Domain, with_key: bool = False) -> DataFrame:
    """Rows with at least one reason: Silver columns plus codes, rank and reasons (and ``dedupe_key`` on request)."""
    extra = ["dedupe_key"] if with_key else []
    return classified.filter(F.size("quarantine_reasons") > 0).select(*domain.silver_columns, *extra, *QUARANTINE_EXTRA)


def staging_rows(silver: DataFrame, domain: Domain, loaded_at) -> DataFrame:
    """Silver projected to the staging layout with a load time."""
    return silver.select(*domain.staging_columns, F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
