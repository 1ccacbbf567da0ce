"""Publishing results as new versions in the cluster's shared folder.

Parquet tables cannot be updated in place, so every job writes the next state of a table
to a new folder and readers switch to it. Output goes under the shared folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MODES = ("errorifexists", "overwrite", "replace_partitions", "append")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the context's checkpoint dir."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def new_run_id(prefix: str = "run") -> str:
    return f"{prefix}-{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder of one run of ``job`` in the shared folder; a new one unless ``run_id`` is given."""
    return f"{shared_dir(spark)}/caseledger/{job}/{run_id or new_run_id()}"


def new_attempt(spark: SparkSession, folder: str) -> str:
    """A new folder for another try at the run in ``folder``. Earlier tries stay as they are, so
    readers keep the last published one until this one is marked, too."""
    return f"{folder}/attempts/{len(_attempts(spark, folder)) + 1:06d}-{uuid.uuid4().hex[:8]}"


def published_attempt(spark: SparkSession, folder: str) -> str:
    """The newest complete try of the run in ``folder``."""
    complete = [path for path in _attempts(spark, folder) if run_is_published(spark, path)]
    if not complete:
        raise FileNotFoundError(f"No published run in {folder}")
    return complete[-1]


def _attempts(spark: SparkSession, folder: str) -> list[str]:
    hpath, fs = _filesystem(spark, f"{folder}/attempts")
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def publish_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as Parquet.

    ``errorifexists`` refuses to replace an existing table (backups, snapshots);
    ``overwrite`` replaces it; ``replace_partitions`` replaces only the partitions present
    in ``df`` (one billing month of the ledger); ``append`` adds files.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "replace_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def mark_published(spark: SparkSession, folder: str, note: str) -> None:
    """Commit marker of a multi-table run, written after all its tables: one small file
    created through the cluster file system, readable by any later run."""
    hpath, fs = _filesystem(spark, f"{folder.rstrip('/')}/_published")
    stream = fs.create(hpath, True)
    stream.write(bytearray(note.encode("utf-8")))
    stream.close()


def run_is_published(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/_published")
