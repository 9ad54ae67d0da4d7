"""Layer storage: where jobs write their tables and intermediate checkpoints.

Tables live under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor can read what another wrote and lineage can be cut with reliable
checkpoints. Only a local-mode session without that setting gets a fresh private
folder, made once per session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, read from the session.

    Raises on a cluster without ``spark.checkpoint.dir``: a machine-local folder would
    not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir() adds a per-context subfolder; its parent is the shared folder.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="layercake-")
    root = _LOCAL_ROOTS[app]
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    The result keeps the partitions and row order it had, and survives the loss of
    the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, *parts: str) -> str:
    """A stable table folder under the shared root, e.g. workspace(spark, key, "silver")."""
    return "/".join([shared_root(spark), "layercake", *parts])


def data_key(data_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the shared root."""
    return workspace(spark, *parts, uuid.uuid4().hex)


@contextmanager
def scratch_folder(spark: SparkSession, *parts: str) -> Iterator[str]:
    """A new folder for tables that only the ``with`` block reads; it goes, with what was written there, at the end."""
    folder = fresh_folder(spark, *parts)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def table_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where none has been written yet; other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # A write that was stopped early leaves a folder without any file.
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table as Parquet, replacing any earlier content, and read it back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
