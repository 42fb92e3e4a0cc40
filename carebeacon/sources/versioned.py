"""Restart-safe replacement of a Parquet table by numbered versions.

Plain Parquet folders cannot be replaced atomically: an overwrite deletes the
old files before the new ones are complete, and a plan may not overwrite a
table it reads.  A table that is upserted therefore lives as numbered version
folders ``<path>/version=<n>``; a write goes to the next number and becomes
current only once Spark has committed it (``_SUCCESS`` is present).  A write
stopped half-way leaves an uncommitted folder that readers and later writes
ignore, so a restart gives the same table.  Nothing is ever overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _folders(spark: SparkSession, path: str, prefix: str) -> dict[str, bool]:
    """The ``<prefix>...`` sub-folders of ``path``, and whether each is committed."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return {}
    return {status.getPath().getName(): fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            for status in fs.listStatus(jpath)
            if status.isDirectory() and status.getPath().getName().startswith(prefix)}


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n[len(_PREFIX):]) for n, done in _folders(spark, path, _PREFIX).items() if done)


def current_path(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return f"{path.rstrip('/')}/{_PREFIX}{versions[-1]:06d}" if versions else None


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The latest committed version, or ``None`` when the table has none yet."""
    cur = current_path(spark, path)
    if cur is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(cur)


def write_next_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path`` and return its folder."""
    taken = [int(n[len(_PREFIX):]) for n in _folders(df.sparkSession, path, _PREFIX)]
    target = f"{path.rstrip('/')}/{_PREFIX}{max(taken, default=0) + 1:06d}"
    df.write.parquet(target)
    return target


def committed_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the committed ``<prefix>...`` sub-folders of ``path``, sorted."""
    return sorted(n for n, done in _folders(spark, path, prefix).items() if done)


def write_once(df: DataFrame, path: str, name: str) -> str:
    """Write ``df`` as the sub-folder ``name`` of ``path`` unless an earlier run has done so.

    Every attempt has a folder of its own, so one that was stopped does no harm.
    Returns the committed folder.
    """
    done = committed_folders(df.sparkSession, path, f"{name}~")
    if not done:
        done = [f"{name}~{uuid.uuid4().hex[:8]}"]
        df.write.parquet(f"{path.rstrip('/')}/{done[0]}")
    return f"{path.rstrip('/')}/{done[0]}"


# Append-only tables keep each committed batch in its own ``part=`` folder.  A part that ends in
# ``_BASE`` holds the rows of all parts before it that are still wanted.
_PART = "part="
_BASE = "-base"


def committed_parts(spark: SparkSession, path: str) -> list[str]:
    """Folders of the committed batches of an append-only table, oldest first."""
    names = committed_folders(spark, path, _PART)
    base = max((i for i, name in enumerate(names) if name.endswith(_BASE)), default=0)
    return [f"{path.rstrip('/')}/{n}" for n in names[base:]]


def write_new_part(df: DataFrame, path: str, replaces: bool = False) -> str:
    """Append ``df`` as a new committed batch folder of the table at ``path``.

    With ``replaces`` it takes the place of all batches so far; nothing else may write to the
    table meanwhile.
    """
    name = f"{_PART}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{_BASE if replaces else ''}"
    target = f"{path.rstrip('/')}/{name}"
    df.write.parquet(target)
    return target
