"""Positions within large groups without sending a group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.session import new_work_dir


def group_positions(df: DataFrame, group_col: str, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` numbering rows within ``group_col`` by ``order``.

    Rows are range-partitioned on (group, order), so one group spreads over
    many tasks; each task numbers its slice, and a slice's offset is the
    number of rows of the same group in earlier slices.  The offset table has
    one row per (slice, group), bounded by the partition count, so it is
    broadcast.  ``order`` must be a total order within a group.  The slices
    are written once with their numbers, because range bounds are sampled and
    a second evaluation could cut elsewhere.
    """
    slices = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    path = f"{new_work_dir(df.sparkSession, 'positions')}/slices"
    ranged = df.repartitionByRange(int(slices), F.col(group_col), *order).withColumn("__slice", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    counts = ranged.groupBy("__slice", group_col).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group_col).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__slice", group_col, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__slice", group_col).orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), ["__slice", group_col])
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop("__slice", "__local", "__offset")
    )
