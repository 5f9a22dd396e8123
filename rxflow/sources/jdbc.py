"""Loading staging rows into an external relational database over JDBC.

The staging tables are replaced wholesale: the database table is truncated
(keeping its definition, grants and indexes) and reloaded in parallel by
the executors, ``num_partitions`` connections at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_staging(
    staged: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> int:
    """Truncate ``table`` and load ``staged`` into it; returns the row count loaded."""
    options = dict(properties or {})
    rows = staged.count()
    (
        staged.repartition(num_partitions)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .options(**options)
        .mode("overwrite")
        .save()
    )
    return rows
