"""Spark session settings and the shared working folder.

Jobs that write intermediate tables or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. Only where that setting is
absent and Spark runs on one machine does :func:`shared_dir` make a private one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # each Python task over a TCP port waits some 40 ms for a delayed acknowledgement
    "spark.python.unix.domain.socket.enabled": "true",
    # reports share many plan shapes; a larger cache of generated classes avoids recompiling them
    "spark.sql.codegen.cache.maxEntries": "2000",
}


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, partition_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Shuffle and scan sizing for an input of ``input_bytes`` (compressed Parquet size).

    Scan splits and post-shuffle partitions aim at ``partition_bytes`` each, so a task's
    share fits in executor memory with room for hashing and sorting; adaptive execution
    then merges small shuffle partitions and splits skewed ones (a customer or a group of
    copies holding a large share of the lines).
    """
    # shuffled rows are wider than compressed Parquet; plan on about 4x
    partitions = max(8, -(-4 * input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "basketlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None, input_bytes: int | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for.

    With ``input_bytes`` (the size of the invoice-line input), shuffle and scan
    partitions are sized for it (see ``sizing_conf``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if input_bytes:
        conf.update(sizing_conf(input_bytes))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and intermediate tables.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``). When none is
    configured and Spark runs on one machine, a private folder is made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="basketlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's own files."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Pandas-backed operators run functions from this package inside tasks. On a
    cluster where the package is installed on every node this is harmless; else
    a zip of the package is built next to the driver and added with ``addPyFile``,
    which ships it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_basketlens_shipped", False):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="basketlens-code-"), "basketlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    sc._basketlens_shipped = True


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Bytes of all files and folders that a path or glob pattern names, on any Hadoop-compatible file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(hpath) or [])


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself, on any Hadoop-compatible file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
