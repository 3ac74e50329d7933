"""Versioned table folders on the cluster's shared file system.

An upsert cannot overwrite the folder it reads from, so each successful
write goes to ``<base>/v=<n>`` and readers take the highest version that
carries Spark's ``_SUCCESS`` marker.  Rewriting a version (a replayed
micro-batch) is idempotent.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def versions(spark: SparkSession, base: str) -> list[int]:
    """Committed versions under ``base``, ascending."""
    hpath, fs = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if exists(spark, os.path.join(base, name, "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(base: str, version: int) -> str:
    return os.path.join(base, f"v={version}")


def latest(spark: SparkSession, base: str, below: int | None = None) -> str | None:
    """Path of the newest committed version (strictly below ``below`` if given)."""
    vs = [v for v in versions(spark, base) if below is None or v < below]
    return version_path(base, vs[-1]) if vs else None


def read_stream(spark: SparkSession, schema, path: str, files_per_batch: int | None = None):
    """Parquet file stream of a table that is a folder or a single file.

    A micro-batch takes ``files_per_batch`` files, or else as many as make up a
    gigabyte, since each one has costs of its own whatever its size.

    File streams watch folders, so a single-file table is read as its
    folder filtered to that file name.
    """
    hpath, fs = _fs(spark, path)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", 1 << 30)
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of an input table: its files, sizes and modification times."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime").orderBy("path").collect())
    h = hashlib.sha1()
    for f in files:
        h.update(f"{f['path']}|{f['length']}|{f['modificationTime']}".encode())
    return h.hexdigest()[:16]
