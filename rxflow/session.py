"""Session settings and the shared work folder.

Every job in this package runs in UTC with adaptive query execution on, so
that Spark re-plans joins and shuffles from runtime sizes (broadcasts only
sides it has measured, coalesces small partitions, splits skewed ones).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the operators rely on.  They are session-scoped, so
# they can be applied to a session someone else built.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # A mistyped JSON value nulls only its own field (the rest of the record is kept).
    "spark.sql.json.enablePartialResults": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (UTC, AQE, ANSI)."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rxflow") -> SparkSession:
    """A local session for development and tests (no UI, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only
    a local-mode session without it gets a fresh folder under the system temp
    directory, registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rxflow jobs")
    root = tempfile.mkdtemp(prefix="rxflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
