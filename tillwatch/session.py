"""Session settings and the shared working folder for job outputs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and coalesces shuffle
# partitions at run time; the session time zone only affects how timestamps
# print, since every job computes times from epoch milliseconds.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tillwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only when neither is set, as in a local test session, a fresh
    folder is made and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tillwatch-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not jdir.isDefined():
        # The setting was made on a running session; DataFrame.checkpoint needs it on the context.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of a job under the shared root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a pattern whose write ended, told by the marker that Spark writes last."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return [str(status.getPath().getParent()) for status in found or []]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    The few operators that run Python on executors (the ledger fold and the
    streaming state function) pickle functions of this package by reference.
    When the package is not installed on the executors, a zip of it is added
    with ``addPyFile``, the same mechanism as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tillwatch_shipped", False):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="tillwatch-pyfiles-")
    zip_path = os.path.join(zip_dir, "tillwatch.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(zip_path)
    sc._tillwatch_shipped = True
