"""Parquet table storage: overwritten folders, monthly appends and committed versions.

No transactional table format is assumed.  Layers that are rebuilt in full
from the one below (Silver, quarantine, staging) are overwritten.  Tables that
build on their own last state (type 2 dimensions, the balance snapshot,
command-derived state) are written as a new version folder, then committed by
appending one row to the table's ``_commits`` log; readers take the newest
committed version, and no version is deleted.  A job that dies before its
commit leaves the previous version current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def overwrite(df: DataFrame, path: str) -> str:
    """Truncate and reload the folder ``path``; returns it."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_version(df: DataFrame, table_path: str) -> str:
    """Commit ``df`` as the table's newest version; returns the folder just written."""
    return version_path(table_path, commit_version(df, table_path))


def append_by_month(df: DataFrame, path: str, month_col: str = "event_month") -> None:
    """Append rows into one sub-folder per calendar month (``month_col=YYYY-MM-01``).

    Rows are first rebalanced by month, so that a month comes from few tasks
    and gets few files.  Spark splits a month that is larger than the advisory
    partition size over several tasks.
    """
    df.hint("rebalance", month_col).write.mode("append").partitionBy(month_col).parquet(path)


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is no such folder; any other fault is raised."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        # A folder whose first load wrote no row has no file to take a schema from.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def version_path(table_path: str, version: str) -> str:
    return f"{table_path}/v={version}"


def commit_version(df: DataFrame, table_path: str, label: str | None = None) -> str:
    """Write ``df`` as a new version of the table and commit it; returns the version id.

    Versions are in the order of their ``label``, by default the time.
    """
    version = f"{label or format(time.time_ns(), '020d')}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").parquet(version_path(table_path, version))
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "version string").withColumn(
        "committed_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(f"{table_path}/_commits")
    return version


def committed_path(spark: SparkSession, table_path: str, before: str | None = None) -> str | None:
    """The folder of a table's newest committed version, or the newest below the label ``before``; None if it has none."""
    commits = read_or_none(spark, f"{table_path}/_commits")
    if commits is not None and before is not None:
        commits = commits.filter(F.col("version") < before)
    latest = None if commits is None else commits.agg(F.max("version")).first()[0]
    return None if latest is None else version_path(table_path, latest)


def read_all_committed(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The rows of all committed versions of a table, or None if it has none."""
    commits = read_or_none(spark, f"{table_path}/_commits")
    paths = [] if commits is None else [version_path(table_path, row["version"]) for row in commits.select("version").collect()]
    return spark.read.parquet(*paths) if paths else None


def read_committed(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest committed version of a table, or None if it has none."""
    path = committed_path(spark, table_path)
    return None if path is None else spark.read.parquet(path)


def list_files(spark: SparkSession, path: str) -> DataFrame | None:
    """(path, modificationTime, length) of the Parquet files below a folder, or None if it is missing."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        return reader.load(path).drop("content")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def drop_work_table(spark: SparkSession, path: str) -> None:
    """Delete a work table that the same run wrote and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
