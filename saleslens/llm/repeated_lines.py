"""Drop lines that several documents share, keeping each in one document.

Lines are compared by a hash of their trimmed, lower-cased text.  The hashes
are range-partitioned and sorted by document and position, so the first row
of a hash is the occurrence to keep.  Each hash is first cut into slices of
documents, whose first rows are then compared with each other: a line that
stands in a third of all documents is read by many tasks.

The result is a bitmap per document instead of its text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.llm.tables import read_table, stored

SLICES = 64
_WHITE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    keys = F.transform(_lines(F.col("text")),
                       lambda line: F.translate(F.btrim(line, F.lit(_WHITE)), string.ascii_uppercase, string.ascii_lowercase))
    return (docs.where("doc_id is not null").select("doc_id", F.posexplode(keys).alias("line", "key"))
            .where(F.char_length("key") >= min_chars)
            .select("doc_id", "line", F.xxhash64("key").alias("hash"), F.hash("key").alias("check")))


def kept_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines of each document stay: ``doc_id, keep`` for the documents that lose some.

    A line of at least ``min_chars`` characters found in ``min_docs``
    documents or more stays only in the document with the largest id.
    ``keep`` maps a block of 64 lines to its bits, set for lines that stay;
    blocks that lose no line are left out. Rows without an id or text lose
    nothing, and rows that share an id count as one document.
    """
    lines = stored(_line_hashes(docs, min_chars), "lines")
    sliced = lines.withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(SLICES)))
    newest = Window.partitionBy("hash", "check", "slice").orderBy(F.desc("doc_id"), "line")
    firsts = (sliced.repartitionByRange("hash", "check", "slice")
              .withColumn("opens", F.coalesce(F.lag("doc_id").over(newest) != F.col("doc_id"), F.lit(True)))
              .where("opens"))
    owners = (firsts.groupBy("hash", "check").agg(F.max("doc_id").alias("owner"), F.count("*").alias("docs"))
              .where(F.col("docs") >= min_docs).drop("docs"))
    return (lines.join(owners, ["hash", "check"]).where("doc_id != owner")
            .groupBy("doc_id", F.expr("line div 64").cast("int").alias("block"))
            .agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, line % 64)"))).alias("bits"))
            .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep")))


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply ``kept_line_bitmaps``: ``text`` loses its lines, ``n_lines`` and ``n_dropped`` are added."""
    def stays(_: Column, i: Column) -> Column:
        bits = F.try_element_at("keep", F.floor(i / 64).cast("int"))
        return bits.isNull() | (F.getbit(bits, i % 64) == 1)

    lines = _lines(F.col("text"))
    return (docs.drop("n_lines", "n_dropped", "keep").join(bitmaps, "doc_id", "left")
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("kept", F.when(F.col("keep").isNotNull(), F.filter(lines, stays)))
            .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")))
            .drop("keep", "kept"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the lines it shares, with its digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (drop_lines(docs, kept_line_bitmaps(docs))
            .select("doc_id", "n_lines", "n_dropped",
                    F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")))
