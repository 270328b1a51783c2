"""Typed scans and versioned writes of the stored tables.

A table lives at ``<root>/<name>.parquet``. New versions of a table are written to a
fresh folder ``<root>/<name>/v=<version>`` and published by a small manifest written
last, so a reader never sees a half-written version and a version that is being read is
never overwritten.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, stream checkpoints and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``. A session on one machine without that
    setting uses its warehouse folder; a session on a cluster must name a folder, because
    its executors share no local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def _fs_write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through Hadoop's file system so any shared store works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _fs_read_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                  version: str | None = None, replace_same_version: bool = False) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``; return its path.

    The data goes to a folder no reader knows yet; the ``_current`` manifest is replaced
    only after the write has committed. With ``replace_same_version`` a retried write of
    the same named version (a stream batch run again after a failure) replaces the
    partial output of the failed attempt instead of failing. Runs that change several
    tables publish them together instead (``sources.releases``).
    """
    spark = df.sparkSession
    version = version or uuid.uuid4().hex
    path = f"{root.rstrip('/')}/{name}/v={version}"
    writer = df.write.mode("overwrite" if replace_same_version else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    manifest = f"{root.rstrip('/')}/{name}/_current"
    before = _fs_read_text(spark, manifest)
    previous = None
    if before:
        info = json.loads(before)
        previous = info.get("previous") if info["version"] == version else info["path"]
    writer.parquet(path)
    _fs_write_text(spark, manifest, json.dumps({"version": version, "path": path, "previous": previous}))
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the published version of ``name``, or None when none was written."""
    text = _fs_read_text(spark, f"{root.rstrip('/')}/{name}/_current")
    return json.loads(text)["path"] if text else None


def version_before(spark: SparkSession, root: str, name: str, version: str) -> str | None:
    """Path of the version that ``version`` replaces (the published one, unless that is
    ``version`` itself, as when a failed batch is run again)."""
    text = _fs_read_text(spark, f"{root.rstrip('/')}/{name}/_current")
    if not text:
        return None
    info = json.loads(text)
    return info.get("previous") if info["version"] == version else info["path"]


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = current_version(spark, root, name)
    return spark.read.parquet(path) if path else None


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return os.path.join(work_root(spark), purpose, uuid.uuid4().hex)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """A reliably stored copy of ``df``: a checkpoint, else a table in the shared work folder.

    Used to cut lineage where several outputs must read the very same rows, or where a
    small intermediate result feeds many report sections.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        # A checkpoint writes in a second pass; caching first keeps it to one evaluation.
        cached = df.persist()
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
