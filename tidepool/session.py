"""Session construction and the shared working folder.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must name shared
storage; only a local session without it gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidepool",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume: UTC time,
    adaptive execution with skew handling, Arrow transfer for Python steps."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). A local session without one gets a new
    scratch folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    scratch = tempfile.mkdtemp(prefix="tidepool-ckpt-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root, for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        local = path[len("file:"):]
        os.makedirs(local, exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """How many tasks to deal ``rows`` out to, so that each gets about ``rows_per_task`` at most and no core is idle."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers on every executor.

    Steps that run Python on executors (Arrow-batch decoders) need the
    package there. When it is not installed in site-packages, its sources are
    zipped once per session and added with ``SparkContext.addPyFile``.
    """
    import zipfile

    import tidepool

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    conf = sc.getConf()
    if conf.get("spark.tidepool.shipped", "false") == "true" or getattr(sc, "_tidepool_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(tidepool.__file__))
    if "site-packages" in pkg_dir or "dist-packages" in pkg_dir:
        sc._tidepool_shipped = True
        return
    parent = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tidepool-pyfiles-"), "tidepool.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    sc._tidepool_shipped = True
