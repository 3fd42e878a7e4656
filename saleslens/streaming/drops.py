"""Structured Streaming over arriving CSV drops.

The source is a stream of drop lines (``file_name``, ``line_no``, ``line``,
``received_at``), for example ``readStream.parquet`` over a landing folder
with ``maxFilesPerTrigger``.  Each micro-batch is handled by
``foreachBatch`` with set-wise Spark logic, and its effects are committed
to tables under ``work_dir``:

* ``accepted/batch=N`` - first arrivals accepted in batch N (the state of
  seen transaction IDs is the union of committed batches);
* ``files/batch=N``    - files seen in batch N with their arrival;
* ``late/batch=N``     - lines dropped as too late (watermarked jobs only);
* ``progress``         - one record per committed batch with the running
  maximum accepted sale date, which sets the next file's watermark.

A batch's folders are overwritten when it is redone after a stop and only
batches with a progress record are read, so a restart from the streaming
checkpoint resumes from the last committed batch with the same result.

Arrival order is ``received_at``, then ``file_name``, then ``line_no``.
Within a batch the per-file watermark (latest accepted sale date from
strictly earlier files, minus the allowed lateness) is computed with a
window over the batch's files; a line is accepted when its ID was not
accepted before and it is not late, so per ID the first non-late arrival
is accepted, earlier late arrivals are counted late and later ones are
ignored.  The watermark assumption (a file's latest accepted date equals
its latest non-late non-repeated date) is verified after each batch and
refined until it holds, so the result equals one-file-at-a-time processing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import money
from ..schema import ORDER_FILE_SCHEMA, ORDER_LINE_COLUMNS
from ..session import checkpoint_dir
from ..sources import csv_drops, tables

ID = "Transaction_ID"
ARRIVAL = ("received_at", "file_name", "line_no")

PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("max_accepted_date", T.DateType()),
    T.StructField("accepted", T.LongType()),
])


class DropStream:
    """Deduplicating (and optionally lateness-checking) stream of drop lines."""

    def __init__(self, spark: SparkSession, work_dir: str, late_days: int | None = None):
        self.spark = spark
        self.work_dir = work_dir
        self.late_days = late_days

    def path(self, part: str, batch: int | None = None) -> str:
        base = os.path.join(self.work_dir, part)
        return base if batch is None else os.path.join(base, f"batch={batch}")

    # -- committed state ------------------------------------------------------------------
    def progress(self) -> DataFrame:
        return tables.read_if_present(self.spark, self.path("progress"), PROGRESS_SCHEMA)

    def committed(self, part: str) -> DataFrame | None:
        p = self.path(part)
        if not tables.path_exists(self.spark, p):
            return None
        done = self.progress().select("batch").distinct()
        return self.spark.read.parquet(p).join(F.broadcast(done), "batch", "left_semi")

    # -- one micro-batch ---------------------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        progress = self.progress()
        if progress.filter(F.col("batch") == batch_id).limit(1).count() > 0:
            return
        prior_max = progress.filter(F.col("batch") < batch_id).agg(F.max("max_accepted_date")).first()[0]

        classified = csv_drops.classify(batch)
        loaded = csv_drops.loaded_lines(classified).persist()
        files = (batch.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
                 .withColumn("arrival_date", F.to_date("received_at")))

        seen = self.committed("accepted")
        fresh = loaded if seen is None else loaded.join(seen.select(ID), ID, "left_anti")

        status = self._classify_lines(fresh, prior_max)
        accepted = status.filter(F.col("_status") == "accepted").drop("_status")
        late = status.filter(F.col("_status") == "late").drop("_status")

        accepted.write.mode("overwrite").parquet(self.path("accepted", batch_id))
        files.write.mode("overwrite").parquet(self.path("files", batch_id))
        if self.late_days is not None:
            late.write.mode("overwrite").parquet(self.path("late", batch_id))
        written = spark.read.parquet(self.path("accepted", batch_id))
        summary = written.agg(F.max("Order_Date").alias("_m"), F.count(F.lit(1)).alias("_n")).first()
        new_max = max([d for d in (prior_max, summary["_m"]) if d is not None], default=None)
        record = spark.createDataFrame([(batch_id, new_max, summary["_n"])], PROGRESS_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.path("progress"))
        loaded.unpersist()

    def _classify_lines(self, fresh: DataFrame, prior_max) -> DataFrame:
        """Status of each not-yet-accepted line: accepted, late or ignored."""
        order = [F.col(c) for c in ARRIVAL]
        if self.late_days is None:
            first = F.row_number().over(Window.partitionBy(ID).orderBy(*order)) == 1
            return fresh.withColumn("_status", F.when(first, "accepted").otherwise("ignored"))

        # Files of this batch in arrival order (one row per file).
        file_order = Window.orderBy("received_at", "file_name")
        prior = F.lit(prior_max).cast("date")

        def statuses(lines: DataFrame, file_max: DataFrame) -> DataFrame:
            # watermark of a file: latest accepted date of strictly earlier files - lateness
            wm = file_max.withColumn("_prev_max", F.max("_fmax").over(
                file_order.rowsBetween(Window.unboundedPreceding, -1)))
            wm = wm.withColumn("_watermark", F.date_sub(
                F.greatest(prior, F.col("_prev_max")), self.late_days))
            x = lines.join(wm.select("file_name", "_watermark"), "file_name", "left")
            is_late = F.coalesce(F.col("Order_Date") < F.col("_watermark"), F.lit(False))
            x = x.withColumn("_late", is_late)
            w = Window.partitionBy(ID).orderBy(*order)
            first_ok = F.min(F.when(~F.col("_late"), F.struct(*order))).over(
                w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            here = F.struct(*order)
            return x.withColumn("_status", F.when(first_ok.isNull() | (here < first_ok), "late")
                                .when(here == first_ok, "accepted").otherwise("ignored")
                                ).drop("_late", "_watermark")

        files = fresh.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        guess = fresh.groupBy("file_name").agg(F.max("Order_Date").alias("_fmax"))
        guess = files.join(guess, "file_name")
        # A file's status depends on earlier files alone, so each round settles at least one more.
        keys = fresh.select(ID, "Order_Date", *ARRIVAL)
        checkpoint_dir(self.spark)
        while True:
            actual = (statuses(keys, guess).filter(F.col("_status") == "accepted").groupBy("file_name")
                      .agg(F.max("Order_Date").alias("_fmax")))
            actual = files.join(actual, "file_name", "left").checkpoint()
            g = guess.select("file_name", "received_at", F.col("_fmax").alias("_g"))
            a = actual.select("file_name", F.col("_fmax").alias("_a"))
            moved = (g.join(a, "file_name", "left")
                     .withColumn("_pg", F.max("_g").over(file_order))
                     .withColumn("_pa", F.max("_a").over(file_order))
                     .filter(~F.col("_pg").eqNullSafe(F.col("_pa"))))
            if moved.isEmpty():
                return statuses(fresh, guess)
            guess = actual

    # -- running the stream -------------------------------------------------------------------------
    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process every available micro-batch of ``source`` and stop."""
        q = (source.writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    # -- results ------------------------------------------------------------------------------------
    def accepted_lines(self) -> DataFrame:
        df = self.committed("accepted")
        return df.drop("batch") if df is not None else None

    def late_lines(self) -> DataFrame | None:
        df = self.committed("late")
        return df.drop("batch") if df is not None else None

    def files_seen(self) -> DataFrame | None:
        df = self.committed("files")
        return df.drop("batch") if df is not None else None


def drop_source(spark: SparkSession, landing: str, files_per_batch: int | None = 8) -> DataFrame:
    """Stream of drop lines from a landing folder of Parquet files, oldest first; all new ones at once with ``None``."""
    source = spark.readStream.schema(ORDER_FILE_SCHEMA)
    if files_per_batch is not None:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    return source.parquet(landing)


def monthly_revenue(accepted: DataFrame, late: DataFrame | None) -> DataFrame:
    """Revenue and accepted and late line counts per sale month."""
    ym = F.concat(F.year("Order_Date").cast("string"), F.lit("-"),
                  F.lpad(F.month("Order_Date").cast("string"), 2, "0"))
    a = accepted.select(ym.alias("Year_Month"), "Sales_Amount", F.lit(1).alias("_a"), F.lit(0).alias("_l"))
    parts = a
    if late is not None:
        parts = parts.unionByName(late.select(ym.alias("Year_Month"), F.lit(None).cast("decimal(18,2)")
                                              .alias("Sales_Amount"), F.lit(0).alias("_a"), F.lit(1).alias("_l")))
    return (parts.groupBy("Year_Month").agg(
        money(F.coalesce(F.sum("Sales_Amount"), F.lit(0))).alias("revenue"),
        F.sum("_a").cast("long").alias("accepted_lines"), F.sum("_l").cast("long").alias("late_lines"))
        .orderBy("Year_Month"))


def daily_arrivals(accepted: DataFrame, files: DataFrame) -> DataFrame:
    """Files, first arrivals and revenue per arrival day, with the running revenue total."""
    per_day_files = files.groupBy("arrival_date").agg(F.countDistinct("file_name").alias("files"))
    per_day_lines = (accepted.withColumn("arrival_date", F.to_date("received_at"))
                     .groupBy("arrival_date").agg(F.count(F.lit(1)).alias("new_lines"),
                                                  F.sum("Sales_Amount").alias("_rev")))
    days = per_day_files.join(per_day_lines, "arrival_date", "left")
    running = F.sum("_rev0").over(Window.orderBy("arrival_date")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    return (days.withColumn("_rev0", F.coalesce(F.col("_rev"), F.lit(0)))
            .select("arrival_date", "files",
                    F.coalesce("new_lines", F.lit(0)).cast("long").alias("new_lines"),
                    money("_rev0").alias("revenue"), money(running).alias("cumulative_revenue"))
            .orderBy("arrival_date"))


def stream_dedup(spark: SparkSession, source: DataFrame, work_dir: str) -> DataFrame:
    """Run the deduplicating stream; each transaction kept once, at its first arrival."""
    job = DropStream(spark, os.path.join(work_dir, "state"))
    job.run(source, os.path.join(work_dir, "checkpoint"))
    return job.accepted_lines().select(*ORDER_LINE_COLUMNS, "file_name", "line_no", "received_at")


def stream_monthly(spark: SparkSession, source: DataFrame, work_dir: str,
                   late_days: int = 30) -> DataFrame:
    """Run the watermarked stream; revenue with accepted and late lines per sale month."""
    job = DropStream(spark, os.path.join(work_dir, "state"), late_days=late_days)
    job.run(source, os.path.join(work_dir, "checkpoint"))
    return monthly_revenue(job.accepted_lines(), job.late_lines())


def stream_arrivals(spark: SparkSession, source: DataFrame, work_dir: str) -> DataFrame:
    """Run the deduplicating stream; files, new lines and revenue per arrival day."""
    job = DropStream(spark, os.path.join(work_dir, "state"))
    job.run(source, os.path.join(work_dir, "checkpoint"))
    return daily_arrivals(job.accepted_lines(), job.files_seen())
