"""Reading CSV drop files straight from storage.

Files are read as text lines, a large one by many tasks.  A line's number is
its place in its split plus the lines of the file's earlier splits, which are
counted first.  So every line keeps its file name, line number and the file's
arrival time (its modification time), and the result has the shape of the
stored drop table.  It goes through the same header-matched parser
(:mod:`.csv_drops`), so files with different column orders, byte-order
marks, quoted commas and bad lines are handled identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import ORDER_LINE_COLUMNS
from . import csv_drops


def read_drop_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path``: file_name, line_no, line, received_at.

    The files must not change while they are read.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.monotonically_increasing_id().alias("_place"), F.col("value").alias("line"))
    # A task reads the lines of a split one after another, so their places have no gaps.
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_name", "_split").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines"))
    number = (F.col("_before") + F.col("_place") - F.col("_first") + 1).cast("int")
    return (lines.join(splits, ["file_name", "_split"])
            .select("file_name", number.alias("line_no"), "line", "received_at"))


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed sales lines from CSV files, fields matched by header name; bad lines are left out.

    Use :func:`csv_drops.quarantine` on ``csv_drops.classify(read_drop_files(...))``
    to see the lines left out and why.
    """
    return csv_drops.ingest(read_drop_files(spark, path)).select(*ORDER_LINE_COLUMNS)
