"""Spark session settings and the shared working folder.

Jobs that persist state (snapshots, logs, stream progress, lineage cuts) write under one
shared folder. On a cluster that folder is the one named by ``spark.checkpoint.dir``;
only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from runtime sizes
# (broadcast only when the measured side is small), splits skewed join partitions and
# coalesces small shuffle partitions; the session zone is pinned so timestamps never shift.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
}


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def partitions_for(shuffle_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                   minimum: int = 200) -> int:
    """Shuffle partitions for a job that shuffles about ``shuffle_bytes``: enough for
    partitions of ``target_bytes``. Adaptive execution only merges partitions (and splits
    skewed ones), so the count must start at least this high."""
    return max(minimum, -(-int(shuffle_bytes) // int(target_bytes)))


def build_session(master: str | None = None, app_name: str = "claimsmith",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  shuffle_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``shuffle_bytes``, the largest shuffle expected (about the size of the claim and line
    columns read), sets the shuffle partition count when ``shuffle_partitions`` is not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if not shuffle_partitions and shuffle_bytes:
        shuffle_partitions = partitions_for(shuffle_bytes)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder of this cluster.

    Reads ``spark.checkpoint.dir``. A local session without it gets a fresh temporary
    folder, which also becomes its checkpoint folder; a cluster session without it is an
    error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="claimsmith-")
    sc.setCheckpointDir(base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


# Python workers live on between tasks. With these, buffers of a megabyte or more go back to the
# system once freed, so that a worker does not hold on to the most it ever used.
WORKER_MEMORY = {
    "MALLOC_MMAP_THRESHOLD_": str(1 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(1 << 20),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}


def let_workers_import(spark: SparkSession) -> None:
    """Let local Python workers import this package when it is not installed, and give freed
    memory back. On a cluster the package ships with ``--py-files``; this path means nothing there."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = [x for x in environment.get("PYTHONPATH", "").split(os.pathsep) if x]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])
    for name, value in WORKER_MEMORY.items():
        environment.setdefault(name, value)


def location(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. ``location(spark, "warehouse", "t")``."""
    return "/".join([shared_dir(spark), "claimsmith", *parts])


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, never-used path under the shared folder (one per call)."""
    return location(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(hadoop_path)]


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and change time of every file at or under ``path``, in order of name."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        f = files.next()
        found.append((str(f.getPath()), int(f.getLen()), int(f.getModificationTime())))
    return sorted(found)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by plain Python."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["SCALE_SETTINGS", "TARGET_PARTITION_BYTES", "partitions_for", "build_session", "shared_dir", "ensure_checkpoint_dir", "let_workers_import",
           "location", "fresh_location", "path_exists", "child_names", "file_listing",
           "local_path"]
