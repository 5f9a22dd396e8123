"""Reading the landed tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a base
folder.  Readers select only the columns an operator needs, so Catalyst
prunes the scan (``ReadSchema``) and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_TOPICS = ("inventory_events", "procurement_events", "sales_events")

BRONZE_COLUMNS = (
    "kafka_key",
    "raw_event",
    "source_topic",
    "source_partition",
    "source_offset",
    "source_kafka_timestamp",
)

BRONZE_SCHEMA = (
    "kafka_key string, raw_event string, source_topic string, source_partition int, "
    "source_offset bigint, source_kafka_timestamp timestamp"
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def read_bronze(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """The Bronze delivery log, optionally one topic (pushed down to the scan)."""
    df = read_table(spark, base_dir, "bronze_events").select(*BRONZE_COLUMNS)
    if topic is not None:
        df = df.filter(F.col("source_topic") == F.lit(topic))
    return df


def latest_extract(df: DataFrame, date_col: str = "extract_date") -> DataFrame:
    """Rows of the most recent nightly extract.

    The latest date is a one-row aggregate; joining on it keeps the work on
    executors (no value is collected to the driver).
    """
    latest = df.agg(F.max(date_col).alias("__latest"))
    return df.join(F.broadcast(latest), F.col(date_col) == F.col("__latest"), "inner").drop("__latest")


# Largest dimension (in rows) broadcast to every task; dimension rows are a
# few hundred bytes, so this keeps a broadcast under roughly 100 MB.
BROADCAST_MAX_ROWS = 500_000


def latest_extract_rows(df: DataFrame, date_col: str = "extract_date") -> int:
    """Row count of the most recent extract (one small aggregate per extract date)."""
    per_date = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col(date_col).desc()).limit(1).collect()
    return per_date[0]["n"] if per_date else 0


def broadcast_if_small(df: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a proven row bound is under ``max_rows``."""
    return F.broadcast(df) if row_bound <= max_rows else df
