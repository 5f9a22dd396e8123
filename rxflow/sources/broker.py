"""Publishing keyed messages to the event broker.

Messages are rows of (topic, key, value) text.  A real run writes them with
Spark's Kafka sink (the ``spark-sql-kafka`` package must be on the
classpath); a dry run returns the rows instead of sending them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, dry_run: bool = True, bootstrap_servers: str | None = None) -> DataFrame:
    """Send ``messages`` (topic, key, value, ...) to the broker unless ``dry_run``; returns them."""
    if not dry_run:
        if not bootstrap_servers:
            raise ValueError("bootstrap_servers is required to publish")
        (
            messages.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .save()
        )
    return messages
