"""Shared folders, small model files and bounded Arrow batches for the operators of this package."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root


_written: ContextVar[list[str] | None] = ContextVar("tables written in the open block", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own below the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later jobs start from the files,
    so a lost executor costs no recomputation of what came before."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It keeps them until the driver collects its garbage, which a driver with little to do puts off for half an hour.
    Spark's event queues hold on to the query that ended last, so a query without shuffles has to follow it first."""
    gc.collect()  # of Python first: its unused DataFrames hold on to those of the driver's JVM
    spark.range(1).collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def last_table_only(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Of the tables that ``stored`` writes in this block only the last stays; after an error none does.

    The others are deleted at the end of the block, or earlier, whenever the function that it gives is called.
    For blocks whose last table holds all that is read later."""
    written, outer = [], _written.get()
    before = _written.set(written)

    def tidy(left: int = 1) -> None:
        for path in written[:len(written) - left]:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            written.remove(path)
        release_shuffles(spark)

    try:
        yield tidy
    except BaseException:
        tidy(0)
        raise
    finally:
        tidy()
        _written.reset(before)
        if outer is not None:
            outer.extend(written)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text as a string; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder given as a URI or a local path; local files are memory-mapped."""
    if folder.startswith("file:"):
        folder = unquote(urlparse(folder).path)
    return FileSystem.from_uri(folder) if "://" in folder else (LocalFileSystem(use_mmap=True), folder)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A batch from rows in the order of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one piece take at most ``max_bytes`` (or one row)."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
