"""File-system helpers through Hadoop's FileSystem API, so paths on any cluster store work."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job has made itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def file_signature(spark: SparkSession, path: str) -> list[str]:
    """Names, sizes and modification times of the files below ``path`` (recursive), sorted."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return sorted(out)


def canonical(path: str) -> str:
    """A stable text form of a path: URIs unchanged, local paths made absolute."""
    return path if "://" in path else os.path.abspath(path)
