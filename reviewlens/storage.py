"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that write tables (indexes, models, exports, stream sinks) put them under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting names
shared storage every executor can reach, so written tables survive the loss of
any executor and can cut long lineages.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster session must name one (``spark.checkpoint.dir``) on storage all
    executors share; a local session without one gets a folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        # A single-machine session has no shared storage to name; a folder of
        # its own on this machine serves every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return found.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/reviewlens/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the same file system, making parents."""
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target}")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the files directly inside ``folder`` that end in ``suffix``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isFile() and status.getPath().getName().endswith(suffix)
    )


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this run made itself (never one passed in by a caller)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
