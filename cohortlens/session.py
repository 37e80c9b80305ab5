"""Session helpers: the shared work folder and a session for command-line runs."""

from __future__ import annotations

import getpass
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints, saved models and result tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one uses a folder of its own under the system temporary folder (the same
    one for every local session of the user, so saved models are reused); on
    a cluster a missing setting is an error, because a machine-local folder
    would not survive a lost executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints and result tables")
        base = os.path.join(tempfile.gettempdir(), f"cohortlens-{getpass.getuser()}")
        os.makedirs(base, exist_ok=True)
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder name under the work root, unique to this call."""
    return f"{work_root(spark)}/cohortlens/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    Used before a relation is read many times (model fitting) or counted to
    choose a join strategy, so that a lost executor re-reads the checkpoint
    instead of recomputing the plan from the sources.
    """
    work_root(df.sparkSession)
    # Persist while checkpointing: otherwise the plan is computed once to
    # count and once more to write the checkpoint files.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


# Runs whose Spark jobs share the cluster at a time.
RUNS_AT_A_TIME = 3


def side_by_side(spark: SparkSession, run: Callable, items: Iterable) -> list:
    """``run`` of every item, in order. The Spark jobs of several items run at the same
    time, so that cores which one leaves idle, such as while a model is fitted, serve the others."""
    with ThreadPoolExecutor(RUNS_AT_A_TIME) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(run), item) for item in items]
        return [one.result() for one in started]


def local_session(cores: str = "*", app_name: str = "cohortlens") -> SparkSession:
    """A local session for command-line use and tests; clusters bring their own."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
