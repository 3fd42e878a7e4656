"""Restartable loading, incremental refresh and drop streams after stops."""

import datetime
import os
import tempfile

import pandas as pd

from saleslens import jobs
from saleslens.sources import tables
from saleslens.streaming import drops

from .conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _brute_stream(loaded: pd.DataFrame, late_days):
    loaded = loaded.sort_values(["received_at", "file_name", "line_no"])
    accepted, m, late = {}, None, 0
    for _, g in loaded.groupby(["received_at", "file_name"], sort=True):
        w = None if (m is None or late_days is None) else m - datetime.timedelta(days=late_days)
        new_m = m
        for r in g.itertuples():
            if r.Transaction_ID in accepted:
                continue
            if w is not None and r.Order_Date < w:
                late += 1
                continue
            accepted[r.Transaction_ID] = (r.file_name, r.line_no)
            new_m = r.Order_Date if new_m is None else max(new_m, r.Order_Date)
        m = new_m
    return accepted, late


def test_drop_stream_matches_sequential_processing_after_restart(spark):
    d = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="saleslens-test-stream-")
    landing = os.path.join(work, "landing")
    order_files = tables.read_order_files(spark, d)
    (order_files.repartitionByRange(6, "received_at", "file_name").write.parquet(landing))
    parts = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    for i, f in enumerate(parts):
        os.utime(os.path.join(landing, f), (1_600_000_000 + 60 * i,) * 2)
    job = drops.DropStream(spark, os.path.join(work, "state"), late_days=30)
    checkpoint = os.path.join(work, "checkpoint")
    # first run takes two micro-batches, then the query is stopped
    q = (drops.drop_source(spark, landing, 2).writeStream.foreachBatch(job.process_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    job.run(drops.drop_source(spark, landing, 2), checkpoint)
    loaded = jobs.ingest_order_files(spark, d).select(
        "file_name", "line_no", "received_at", "Transaction_ID", "Order_Date").toPandas()
    want_accepted, want_late = _brute_stream(loaded, 30)
    got = {r.Transaction_ID: (r.file_name, r.line_no) for r in job.accepted_lines().collect()}
    assert got == want_accepted
    assert job.late_lines().count() == want_late


def test_watermark_settles_over_a_chain_of_dependent_files(spark, tmp_path):
    """Made-up lines: each odd file repeats the ID before it with a later date, which must not count."""
    day = datetime.date(2024, 1, 1)
    start = datetime.datetime(2024, 1, 1)
    rows = [(f"T{i // 2}", day + datetime.timedelta(days=50 * i + 50 * (i % 2) - 50 * (i > 1) * (1 - i % 2)),
             start + datetime.timedelta(hours=i), f"f{i:02}", 2) for i in range(22)]
    lines = spark.createDataFrame(rows, "Transaction_ID string, Order_Date date, received_at timestamp_ntz, "
                                        "file_name string, line_no int")
    got = drops.DropStream(spark, str(tmp_path), late_days=30)._classify_lines(lines, None)
    assert {r.file_name: r._status for r in got.collect()} == {
        f"f{i:02}": "ignored" if i % 2 else "accepted" for i in range(22)}
