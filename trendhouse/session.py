"""Session settings the warehouse relies on, and the shared work folder.

All dates in the warehouse are UTC calendar dates, so the session time zone
must be UTC. Adaptive execution re-plans joins at run time: a side whose
measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is
broadcast, anything larger stays a sort-merge join, and skewed shuffle
partitions are split.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM never compiles methods of over 8000 bytes, as code generated for the typing of 16 fields would be.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

#: Most bytes of stored or shuffled rows that one task is given. Compressed texts of videos take five to ten times as
#: much in memory, where tasks sort them by video; a task that has no room for its rows writes them all to disk and reads
#: them again.
TASK_BYTES = 16 * 1024 * 1024
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "trendhouse") -> SparkSession:
    """Create (or reuse) a session with the warehouse's settings.

    Used by tests and local runs; on a cluster the submitter configures the
    session and calls :func:`configure` instead.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse's semantics depend on, and keep tasks small enough to sort in memory.

    Smaller task sizes that the session already has are left as they are.
    """
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in TASK_SIZES:
        if to_bytes(spark.conf.get(key)) > TASK_BYTES:
            spark.conf.set(key, str(TASK_BYTES))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir`` (on a cluster this names storage all
    executors can reach), or from the context's checkpoint folder. Only when
    the session has neither, as in local tests, a fresh folder is made and
    registered as the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="trendhouse-"))
    return context.getCheckpointDir().rstrip("/")


#: Compression of stored tables: texts take less than half the room that Spark's default leaves them.
CODEC = "zstd"


def cut_lineage(df, near: str | None = None):
    """Write ``df`` as Parquet in the shared folder and return it as stored.

    Later steps plan against a short lineage, survive lost executors, and read
    only the columns and row groups they need. Each file is sorted by ``near``
    if given. Snapshots of one video repeat its long texts; next to each other
    they compress well, in the file and in shuffles that read it.
    """
    path = new_run_dir(df.sparkSession, "step")
    if near:
        df = df.sortWithinPartitions(near)
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts]) if "://" in root else os.path.join(root, *parts)
