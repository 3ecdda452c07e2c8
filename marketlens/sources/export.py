"""CSV export of analysis results: one folder per result, header first, replaced on rerun.

Quotes inside a text are doubled, as spreadsheets and other CSV readers expect. CSV cannot hold
arrays or structs, so string arrays are written as ', '-joined text and other nested values as
JSON text. Each result is written by the executors in parallel; the
reported row count is read back from what was written.
"""

from __future__ import annotations

import copy
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.catalog import as_tables


def csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType):
            cols.append(F.array_join(F.col(f.name), ", ").alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# Quotes are doubled, and blanks at the ends of texts stay: they can tell two products apart.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(spark: SparkSession, df: DataFrame, folder: str) -> int:
    """Write ``df`` as CSV with a header into ``folder`` (replacing it); return the rows written."""
    data = csv_ready(df)
    data.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return spark.read.schema(data.schema).options(multiLine=True, **CSV_OPTIONS).csv(folder).count()


def export_results_csv(spark: SparkSession, source, output: str | None = None, names=None) -> DataFrame:
    """Write each named analysis result to ``output/<name>`` as CSV and report rows written.

    A result whose rows a later one summarises is kept until the end, so that its tables are joined once."""
    from marketlens.plans.analyses import DEFAULT_EXPORTS, ROWS_FROM, analysis
    from marketlens.session import cached, work_path

    output = output or work_path(spark, "exports")
    names = list(names or DEFAULT_EXPORTS)
    tables = copy.copy(as_tables(spark, source))
    tables.results = dict(tables.results)
    report, kept = [], []
    try:
        for at, name in enumerate(names):
            result = analysis(name)(spark, tables)
            if name not in tables.results and name in map(ROWS_FROM.get, names[at + 1:]):
                result = tables.results[name] = cached(result)
                kept.append(result)
            report.append((name, write_csv(spark, result, os.path.join(output, name))))
    finally:
        for result in kept:
            result.unpersist()
    return spark.createDataFrame(report, "result_name string, rows_written bigint")
