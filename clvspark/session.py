"""Session helpers: a local session for tests and tools, and the shared
folder jobs write their tables to.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or ``clvspark.output.dir`` when set); it must be visible to every executor.
Only a local-mode session without either setting gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "clvspark.output.dir"
_RUN_ID = uuid.uuid4().hex[:12]


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "clvspark") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.caseSensitive", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a scratch one only for
    a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clvspark-ckpt-"))
    return sc.getCheckpointDir()


def output_base(spark: SparkSession) -> str:
    """Folder below which all runs keep their tables."""
    base = spark.conf.get(OUTPUT_CONF, None)
    return base.rstrip("/") if base else ensure_checkpoint_dir(spark).rstrip("/") + "/clvspark-output"


def output_root(spark: SparkSession) -> str:
    """Folder for the tables this run writes: one fresh sub-folder per process,
    so overwriting never touches another run's output."""
    return f"{output_base(spark)}/run-{_RUN_ID}"


def output_path(spark: SparkSession, name: str) -> str:
    """A new folder for one table of one call: results returned earlier keep
    the files that they read."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def local_path(path: str) -> str:
    """Plain filesystem path of a ``file:`` URI (for tests and tools)."""
    return os.path.abspath(_strip_scheme(path))
