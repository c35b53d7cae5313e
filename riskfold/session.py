"""Session helpers: the shared work folder and a local session for command-line use."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


# Work folders of local sessions started without spark.checkpoint.dir, by application id.
_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # The setting cannot change in a running session; keep one fresh folder per application.
        if sc.applicationId not in _local_roots:
            _local_roots[sc.applicationId] = tempfile.mkdtemp(prefix="riskfold-")
        root = _local_roots[sc.applicationId]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder under the shared checkpoint root for written tables, models and streams."""
    path = "/".join([checkpoint_root(spark), "riskfold", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def local_session(cores: int | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs are written for (AQE on, UI off, UTC)."""
    cores = cores or int(os.environ.get("RISKFOLD_CORES", "8"))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("riskfold")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def run_concurrently(tasks, threads: int = 8) -> list:
    """Run independent driver-side steps (each submitting its own Spark jobs) at the same time
    and return their results in order. Spark schedules the jobs side by side."""
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
