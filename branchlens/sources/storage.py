"""Shared storage helpers: the session checkpoint folder, job-owned state
folders, listing, and persisting shared tables by checkpoint."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file, replacing it if it exists."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made the context's checkpoint
    directory so that ``DataFrame.checkpoint`` writes there.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Only a local-mode session with neither set gets a
    folder of its own; on a cluster the setting is required, since state must
    live on storage every executor and a restarted driver can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        base = tempfile.mkdtemp(prefix="branchlens-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_base(spark)
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def persist_shared(df):
    """Persist a table that many later steps read by writing it to the shared
    checkpoint folder: later plans start from a plain scan instead of its
    lineage, and the data survives the loss of an executor."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)
