"""Spark session settings used by the jobs, and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on: UTC timestamps, adaptive execution (runtime re-planning,
# partition coalescing, skew-join splitting), Arrow for the few pandas steps, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local runs (tests, timing) give the single driver JVM room; a cluster sets its own.
LOCAL_CONF = {"spark.driver.memory": "8g"}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "scrutin",
                  extra: dict | None = None) -> SparkSession:
    """Start or reuse a session with the settings above (a cluster passes its own master)."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if master.startswith("local"):
        conf.update(LOCAL_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster names it. Only a session whose executors live in its own process
    (``local[n]``) may go without: it gets a folder on this machine, once. The folder is
    also registered with the SparkContext so ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that driver and executors share")
        path = tempfile.mkdtemp(prefix="scrutin-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    The result's plan starts at those files, so a lost executor re-reads them instead of
    replaying the lineage from the raw tables. Writing a table computes the plan once,
    where a reliable RDD checkpoint of an unpersisted plan computes it twice (once for
    the action, once more to write the checkpoint files).
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHARED: dict = {}
_SHARED_LOCKS: dict = {}
_SHARED_GUARD = threading.Lock()


def files_state(spark: SparkSession, folder: str) -> tuple:
    """What changes when a file of ``folder`` is added, removed or written anew; reads no file contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return tuple(files.agg(F.count(F.lit(1)), F.max("modificationTime"), F.sum("length")).first())


def shared(spark: SparkSession, key: tuple, build) -> DataFrame:
    """A result several jobs of one session reuse, built once and checkpointed.

    ``key`` names the result, the data folder, and what else it depends on (for example the
    election year and the minimum population). New or changed files give a new result. The first call
    builds it and cuts its lineage into the shared checkpoint folder; later calls in the same
    session read the checkpoint instead of recomputing the plan from the raw tables.
    """
    k = (spark.sparkContext.applicationId, *key, files_state(spark, key[1]))
    with _SHARED_GUARD:
        lock = _SHARED_LOCKS.setdefault(k, threading.RLock())
    with lock:  # parallel callers build a table once
        if k not in _SHARED:
            _SHARED[k] = cut_lineage(build())
        return _SHARED[k]


def clear_shared() -> None:
    """Forget the shared results (for example between timed runs or after the inputs change)."""
    _SHARED.clear()
