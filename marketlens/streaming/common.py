"""Shared pieces of the streaming jobs: file stream sources and progress folders."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.catalog import Tables, as_tables
from marketlens.sources.fs import canonical, child_dirs, exists, file_signature, is_dir
from marketlens.sources.schemas import SCHEMAS


def read_table_stream(spark: SparkSession, source, name: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A table read as a file stream with its fixed schema, oldest files first.

    A table stored as a folder of files streams that folder; a table stored as a single file
    streams its parent folder restricted to that file name. Files are read whatever their age:
    by default Spark would skip those a week older than the newest it has read."""
    t: Tables = as_tables(spark, source)
    path = t.path(name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", "36500d")
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def job_folder(spark: SparkSession, job: str, source, layout: int = 1) -> str:
    """Stable folder of a streaming job for one source: progress and results live here, so a
    rerun resumes from the saved progress instead of starting over. ``layout`` names the
    version of the job's state and result layout; a new layout starts a new folder instead of
    resuming from state it cannot read."""
    from marketlens.session import work_path

    t = as_tables(spark, source)
    key = hashlib.sha1(canonical(t.folder or "frames").encode()).hexdigest()[:16]
    return work_path(spark, "streams", f"{job}-v{layout}-{key}")


def current_run(spark: SparkSession, folder: str, path: str) -> str:
    """The folder below ``folder`` with the progress and results that are valid for the files of ``path``.

    Each run records name, size and time of the files it reads. New files continue the latest run; once a
    recorded file has been replaced, its old rows are part of the totals, so a new run starts over."""
    files = {s.rsplit(":", 2)[0]: s for s in file_signature(spark, path)}
    number = max((int(d[4:]) for d in child_dirs(spark, folder) if d.startswith("run-")), default=0)
    records = os.path.join(folder, f"run-{number}", "files")
    written = [d for d in child_dirs(spark, records) if exists(spark, os.path.join(records, d, "_SUCCESS"))]
    seen = {r["file"].rsplit(":", 2)[0]: r["file"] for d in written
            for r in spark.read.schema("file string").parquet(os.path.join(records, d)).collect()}
    if any(files.get(name, old) != old for name, old in seen.items()):
        number, seen = number + 1, {}
        records = os.path.join(folder, f"run-{number}", "files")
    if new := [(s,) for name, s in files.items() if name not in seen]:
        spark.createDataFrame(new, "file string").coalesce(1).write.parquet(os.path.join(records, uuid.uuid4().hex))
    return os.path.join(folder, f"run-{number}")
