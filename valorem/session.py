"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, skew handling splits hot partitions,
# streaming state (the ids a stream has seen) lives in RocksDB on executor
# disk rather than on the JVM heap, and timestamps are read as wall-clock
# values with no zone shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "valorem", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor and the driver can reach;
    jobs write their tables, streaming checkpoints and lineage cuts below it.
    Only when the session names no folder (a local run) is one created here.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="valorem-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` below the checkpoint root.

    Passing the same ``run_id`` again returns the same folder, which is how a
    restarted job finds its own earlier progress.
    """
    run_id = run_id or uuid.uuid4().hex
    return os.path.join(checkpoint_root(spark), "valorem-jobs", job, run_id)


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path itself, as JVM objects.

    Going through Hadoop keeps markers and listings on the same storage as the
    tables (HDFS, object stores or a local disk).
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def modified_at(spark: SparkSession, path: str) -> int:
    """Modification time of a file as its storage reports it, in milliseconds."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).getModificationTime()


def content_stamp(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Modification time of a file or folder, and the number and bytes of all files in it.

    It changes whenever a file is added, removed or written with another size.
    """
    fs, jpath = _fs(spark, path)
    summary = fs.getContentSummary(jpath)
    return (fs.getFileStatus(jpath).getModificationTime(), summary.getFileCount(), summary.getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept below the checkpoint root, which is set if need be."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker folder (idempotent)."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly below ``folder``; empty if it does not exist."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder this library created earlier in the same job."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())
