"""Session helpers: a tuned SparkSession for local runs and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is missing in a local session
(a laptop or a test) does :func:`work_root` create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs rely on: AQE re-plans joins and coalesces partitions at run time,
# splits skewed join partitions, and decides broadcasts from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Typing a 25-field record generates large methods; above HotSpot's 8000-byte limit
    # they would run interpreted, so fall back to smaller per-operator code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "voxstar", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set a private one only if none is named."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="voxstar-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession, name: str = "work") -> str:
    """A fresh folder under the shared checkpoint folder for tables a job writes."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/voxstar-{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, steps: list[Callable]) -> list:
    """Run steps that do not need each other at the same time; their results in order.

    Small Spark jobs mostly wait for planning and storage, which so overlaps. If a step fails, its error
    is raised once the others have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with the os module."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
