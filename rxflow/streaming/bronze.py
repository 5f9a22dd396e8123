"""Bronze ingest: every broker delivery appended to the Bronze log, restartable.

The file sink records each micro-batch in its own log under the checkpoint,
so a restart from the checkpoint neither loses nor repeats a delivery
(exactly-once output), whatever the trigger sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxflow.sources.tables import BRONZE_COLUMNS, BRONZE_SCHEMA, EVENT_TOPICS


def read_topics(spark: SparkSession, bootstrap_servers: str, topics=EVENT_TOPICS, starting_offsets: str = "earliest") -> DataFrame:
    """The event topics from Kafka as Bronze-shaped rows (key and value cast to text).

    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("raw_event"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("source_kafka_timestamp"),
    )


def read_delivery_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze-shaped Parquet files arriving in a folder, read as a stream (oldest first)."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_bronze_ingest(
    deliveries: DataFrame, bronze_path: str, checkpoint_path: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append the six Bronze columns, unparsed and unfiltered, to a Parquet folder."""
    writer = (
        deliveries.select(*BRONZE_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()
