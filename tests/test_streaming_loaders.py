import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from marketlens.plans import  price_index
from marketlens.sources import export
from marketlens.sources.catalog import table_path
from marketlens.streaming import index_upsert, marketplace


def split_table(src_folder: str, dst_folder: str, name: str, parts: int, only: int | None = None):
    """Copy a table as a folder of ``parts`` files in row order (optionally only the first ``only``)."""
    table = pq.read_table(table_path(src_folder, name))
    out = table_path(dst_folder, name)
    os.makedirs(out, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if only is None else only):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(out, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="marketlens-stream-")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_delivery_stream_daily_counts(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    split_table(sf001, data, "market_orders", 3)
    got = {r.delivery_day: r for r in marketplace.delivery_stream_daily(spark, data, folder=os.path.join(scratch, "j")).collect()}
    import duckdb

    rows = duckdb.sql(f"""
        SELECT order_delivered_customer_date::DATE d, count(*) n,
               count(*) FILTER (WHERE order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE) o
        FROM read_parquet('{table_path(sf001, "market_orders")}')
        WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
          AND order_estimated_delivery_date IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(rows)
    for d, n, o in rows:
        assert (got[d].delivered_orders, got[d].on_time_orders) == (n, o)


def test_index_upsert_equals_ingest_in_any_split(spark, sf001, scratch):
    want = price_index.index_series_ingest(spark, sf001)
    cols = want.columns
    for parts in (1, 5):
        data = os.path.join(scratch, f"data{parts}")
        split_table(sf001, data, "stat_payloads", parts)
        job = os.path.join(scratch, f"job{parts}")
        got = index_upsert.index_series_upsert(spark, data, folder=job)
        assert got.count() == want.count()
        assert got.select(*cols).exceptAll(want).count() == 0
        replay = index_upsert.index_series_upsert(spark, data, folder=job)
        assert replay.exceptAll(got).count() == 0


def test_index_upsert_keeps_two_versions(spark, sf0001, scratch):
    data, job = os.path.join(scratch, "data"), os.path.join(scratch, "job")
    split_table(sf0001, data, "stat_payloads", 4)
    got = index_upsert.index_series_upsert(spark, data, folder=job, max_files_per_trigger=1)
    assert len(os.listdir(os.path.join(job, "run-0", "state"))) == 2
    want = price_index.index_series_ingest(spark, sf0001)
    assert got.select(*want.columns).exceptAll(want).isEmpty() and got.count() == want.count()


@pytest.mark.parametrize("job", [marketplace.orders_stream_revenue_monthly, marketplace.delivery_stream_daily])
def test_streams_read_old_and_replaced_files(spark, sf0001, scratch, job):
    data, whole = os.path.join(scratch, "data"), os.path.join(scratch, "whole")
    for folder in (data, whole):
        os.makedirs(folder)
        shutil.copy(table_path(sf0001, "order_payments"), folder)
    split_table(sf0001, data, "market_orders", 2, only=1)
    split_table(sf0001, whole, "market_orders", 1)
    state = os.path.join(scratch, "job")
    job(spark, data, folder=state).collect()
    split_table(sf0001, data, "market_orders", 2)
    late = os.path.join(table_path(data, "market_orders"), "part-001.parquet")
    os.utime(late, (1_000_000 - 864_000, 1_000_000 - 864_000))  # ten days before the first file
    want = sorted(map(tuple, job(spark, whole, folder=os.path.join(scratch, "other")).collect()))
    assert sorted(map(tuple, job(spark, data, folder=state).collect())) == want
    pq.write_table(pq.read_table(late).slice(0, 10), late)
    shorter = sorted(map(tuple, job(spark, data, folder=state).collect()))
    assert shorter != want
    assert shorter == sorted(map(tuple, job(spark, data, folder=os.path.join(scratch, "fresh")).collect()))


# Rows made up for the test.
ITEMS = "order_id,order_item_id,{0},shipping_limit_date,price,freight_value\no1,1,{1},2022-01-01 00:00:00,{2},0.50\n"


def test_exported_text_comes_back_through_another_reader(spark, scratch):
    import csv
    import glob

    texts = ['LAMP 12" RED, TALL', "two\nlines", 'a "quoted" word', "plain, with comma"]
    export.write_csv(spark, spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), scratch + "/out")
    with open(glob.glob(scratch + "/out/*.csv")[0], newline="") as file:
        assert sorted(r[0] for r in list(csv.reader(file))[1:]) == sorted(texts)
