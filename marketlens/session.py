"""Session settings and the shared work folder.

``build_session`` gives the settings the library is tuned for: adaptive query
execution (runtime join strategy, partition coalescing, skew-join splitting),
ANSI casts and a UTC session zone. Jobs that store intermediate results or
streaming progress place them under ``work_root``, which follows the cluster's
``spark.checkpoint.dir`` so every executor and a restarted driver see it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key (a top seller or product) even when the split costs
    # a later join its reused partitioning: one extra shuffle is cheaper than
    # a task holding a large share of all item lines.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state that grows with the data (one entry per review) lives
    # in RocksDB on local disk, checkpointed to the shared folder.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "marketlens", **conf: str) -> SparkSession:
    """A session with the recommended settings; keyword settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting uses a folder in its warehouse. On a
    cluster that folder may lie on the driver's own disk, so there the setting
    is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/marketlens/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back, with its true size known to the planner."""
    path = work_root(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def run_together(jobs: Mapping[str, Callable[[], int]], threads: int = 4) -> dict[str, int]:
    """Run independent Spark jobs from a few driver threads so their stages share the cluster.

    Each job is a zero-argument function that triggers its own action; the
    first failure is raised once all submitted jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}
