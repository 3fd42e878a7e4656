"""Split documents into contiguous shards of nearly equal size.

Documents are put in id order by range partitioning, which leaves every
partition a contiguous run.  The partitions' total bytes give each one its
place in the whole, a running sum inside the partition gives each document
its own, and equal targets cut that line into shards.  Only ids and sizes are
moved, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.llm.tables import read_table, stored


def balanced_shards(sizes: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to ``sizes``.

    ``sizes`` has ``doc_id`` and a positive ``size``. A document goes where
    its middle byte lies, so a shard misses its target by at most half a
    document at each end. Ids that repeat or are null keep a fixed order by
    the remaining columns. With fewer documents than shards some stay empty.
    """
    order = ["doc_id", "size", *[c for c in sizes.columns if c not in ("doc_id", "size")]]
    rows = stored(sizes.repartitionByRange("doc_id").withColumn("block", F.spark_partition_id()), "sizes")

    # One row per partition, so this window is small however many documents there are.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (rows.groupBy("block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(whole).alias("total")))
    inside = Window.partitionBy("block").orderBy(*order)
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = (rows.join(blocks, "block")
              .withColumn("row", F.col("rows_before") + F.row_number().over(inside))
              .withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")))
    heads = placed.groupBy("shard").agg(F.min("row").alias("head"))
    return (placed.join(F.broadcast(heads), "shard")  # at most one row per shard
            .withColumn("slot", F.col("row") - F.col("head"))
            .select(*sizes.columns, "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """The shard of every document, balanced by bytes of text and one more for each row."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (balanced_shards(sizes, shards)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
