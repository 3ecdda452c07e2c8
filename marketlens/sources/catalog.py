"""Access to the source tables of one data folder (or to in-memory frames in tests)."""

from __future__ import annotations

import functools
import inspect
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a data folder: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema. A column that the table lacks fails, instead of reading as null."""
    found, schema = spark.read.parquet(path), SCHEMAS.get(name)
    if schema is None:
        return found
    if missing := [c for c in schema.fieldNames() if c not in found.columns]:
        raise ValueError(f"table {name}: missing column {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessor for the named source tables.

    ``Tables(spark, folder)`` reads ``<folder>/<name>.parquet``; ``Tables(spark, frames=...)``
    serves given DataFrames (used by tests and by jobs that chain stored results).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})
        self.results: dict[str, DataFrame] = {}  # analyses already stored by the running job

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} is not available")
            self._frames[name] = read_table(self.spark, table_path(self.folder, name), name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"table {name!r} has no stored location")
        return table_path(self.folder, name)


def as_tables(spark: SparkSession, source) -> Tables:
    """Accept a data folder, a ``Tables`` object or a mapping of DataFrames."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(spark, frames=source)
    return Tables(spark, folder=str(source))


def reusable(name: str) -> Callable:
    """Mark an analysis whose stored result may stand in for computing it again.

    A job that stores analyses one after the other puts them into ``Tables.results``; later
    analyses then read those. A call with other than the default parameters always computes."""

    def mark(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        signature = inspect.signature(compute)
        defaults = {k: p.default for k, p in signature.parameters.items() if p.default is not p.empty}

        @functools.wraps(compute)
        def served(spark: SparkSession, source, *args, **kw) -> DataFrame:
            t = as_tables(spark, source)
            given = signature.bind(spark, t, *args, **kw).arguments
            if name in t.results and all(given.get(k, d) == d for k, d in defaults.items()):
                return t.results[name]
            return compute(spark, t, *args, **kw)

        return served

    return mark
