"""Incremental upsert of price-index responses into the stored monthly series.

Each micro-batch of responses is parsed with the ingest rules; per series key the entry of
the latest fetch wins (tie: larger response id, then position). The stored state keeps the
winning *raw* entry per key, including unparsable ones, so a later unparsable entry removes
the key from the published series exactly as a full ingest would, and the result does not
depend on how responses are split into batches.

Every batch writes a new state version ``state/batch=<id>`` from the previous complete
version, and records the response ids it merged under ``processed/batch=<id>``. A replayed
batch id recomputes the same version from the same predecessor, and responses already
merged by earlier batches are skipped, so replays and restarts change nothing. Of the versions
that one run writes, the last two stay: the current one, and the one it can be made from again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.price_index import index_entries, series_rows
from marketlens.sources import stat_payloads as sp
from marketlens.sources.catalog import as_tables
from marketlens.sources.fs import child_dirs, delete, exists
from marketlens.streaming.common import current_run, job_folder, read_table_stream

KEY = ["item_code", "area", "tab", "year", "month"]
KEPT = ["raw_value", "response_id", "fetched_at", "pos"]
ORDER = ["fetched_at", "response_id", "pos"]


def _versions(spark: SparkSession, folder: str) -> list[int]:
    out = []
    for name in child_dirs(spark, folder):
        if name.startswith("batch=") and exists(spark, os.path.join(folder, name, "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> None:
    state_dir, processed_dir = os.path.join(folder, "state"), os.path.join(folder, "processed")
    earlier = [v for v in _versions(spark, state_dir) if v < batch_id]
    seen = [v for v in _versions(spark, processed_dir) if v < batch_id]
    cached = batch.where(F.col("stats_data_id") == sp.PRICE_INDEX).persist()
    responses = cached
    if seen:
        done = spark.read.parquet(*[os.path.join(processed_dir, f"batch={v}") for v in seen])
        responses = responses.join(done, "response_id", "left_anti")
    entries = index_entries(responses).select(*KEY, *KEPT)
    if earlier:
        entries = entries.unionByName(spark.read.parquet(os.path.join(state_dir, f"batch={earlier[-1]}")))
    merged = sp.latest_by(entries, KEY, KEPT, ORDER)
    merged.write.mode("overwrite").parquet(os.path.join(state_dir, f"batch={batch_id}"))
    responses.select("response_id").distinct().write.mode("overwrite").parquet(
        os.path.join(processed_dir, f"batch={batch_id}"))
    cached.unpersist()


def current_series(spark: SparkSession, folder: str) -> DataFrame:
    """The published series: the latest complete state version, unparsable winners left out."""
    versions = _versions(spark, os.path.join(folder, "state"))
    if not versions:
        return spark.createDataFrame([], "item_code string, area string, tab string, date date, year int, "
                                         "month int, value double, source_response_id bigint")
    state = spark.read.parquet(os.path.join(folder, "state", f"batch={versions[-1]}"))
    return series_rows(state)


def index_series_upsert(spark: SparkSession, source, folder: str | None = None,
                        max_files_per_trigger: int = 100) -> DataFrame:
    """Merge streamed price-index responses into the stored series and return the series."""
    t = as_tables(spark, source)
    folder = current_run(spark, folder or job_folder(spark, "index-upsert", t), t.path("stat_payloads"))
    payloads = read_table_stream(spark, t, "stat_payloads", max_files_per_trigger)
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, folder)
        written.append(batch_id)
        if len(written) > 2:
            delete(spark, os.path.join(folder, "state", f"batch={written.pop(0)}"))

    query = (payloads.writeStream.foreachBatch(merge)
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_series(spark, folder)


INDEX_SERIES_UPSERT_SQL = """
WITH p AS (SELECT response_id, fetched_at, json_extract(body, '$.GET_STATS_DATA.STATISTICAL_DATA.DATA_INF.VALUE') AS v
           FROM stat_payloads WHERE stats_data_id = '0009901001'),
e AS (SELECT response_id, fetched_at,
             unnest(CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]') WHEN v IS NULL THEN [] ELSE [v] END) AS x
      FROM p),
f AS (SELECT response_id, fetched_at, x->>'@cat01' AS item_code, x->>'@area' AS area, x->>'@tab' AS tab,
             TRY_CAST(substr(x->>'@time', 1, 4) AS INT) AS year, TRY_CAST(substr(x->>'@time', 7, 2) AS INT) AS month,
             x->>'$."$"' AS raw FROM e),
l AS (SELECT item_code, area, tab, year, month, arg_max(raw, (fetched_at, response_id)) AS raw,
             arg_max(response_id, (fetched_at, response_id)) AS source_response_id
      FROM f WHERE month BETWEEN 1 AND 12 GROUP BY ALL)
SELECT item_code, area, tab, make_date(year, month, 1) AS date, year, month, TRY_CAST(trim(raw) AS DOUBLE) AS value,
       source_response_id
FROM l WHERE regexp_matches(raw, '^\\s*[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*$')
"""
