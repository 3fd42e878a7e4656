"""Keeping the merged line table current from a stream of file drops.

The table holds the latest version of every ``Transaction_ID``: the loaded
file line with the latest arrival, then the greatest file name and line
number, or the sales-line row if no file has the ID.  It is stored as a base
and the versions that micro-batches have brought since.  A batch adds one
small folder of versions, so its cost follows the batch, not the table.
Readers compare versions, not batches, hence the order in which files are read
makes no difference and an old version read late changes nothing.  After
``compact_every`` batches, and at the end of a run, the versions are merged
into a new base.

Each step ends with one record in the log, which names the folders that make
up the table.  Folders without a record are never read.  After a stop, Spark
hands over the last batch again; it is skipped if its record exists and redone
otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import repeats
from ..plans import merge
from ..schema import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA
from ..sources import csv_drops, tables

ID = "Transaction_ID"
ARRIVAL = ("_received_at", "source_file", "_line_no")
VERSIONS = T.StructType([
    *ORDER_LINE_SCHEMA.fields,
    T.StructField("source_file", T.StringType()),
    T.StructField("_received_at", T.TimestampNTZType()),
    T.StructField("_line_no", T.IntegerType()),
])
LOG = "step long, batch long, base string, changes array<string>"


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each ID; a null ID counts as one ID, a row without arrival as the oldest."""
    newest = versions.groupBy(ID).agg(F.max(F.struct(*ARRIVAL, F.struct(*ORDER_LINE_COLUMNS).alias("row"))).alias("v"))
    return newest.select(*[F.col(f"v.row.{c}").alias(c) for c in ORDER_LINE_COLUMNS], *[f"v.{c}" for c in ARRIVAL]
                         ).select(*VERSIONS.names)


def replace_older(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``base``, which has one version per ID, with those of ``changes`` that are later.

    Only IDs and arrivals of ``base`` are compared; its rows are then filtered
    by ID, so the table is neither sorted nor aggregated.
    """
    held = base.select(F.col(ID).alias("_held_id"), F.struct(*ARRIVAL).alias("_held"))
    same = F.col(ID).eqNullSafe(F.col("_held_id"))
    later = F.col("_held").isNull() | (F.struct(*ARRIVAL) > F.col("_held"))
    new = latest_versions(changes).join(held, same, "left").filter(later).select(*VERSIONS.names)
    return repeats.without_ids(base, new.select(ID), ID).unionByName(new)


class MergedLines:
    """The merged line table under ``work_dir``, kept current by ``process_batch``."""

    def __init__(self, spark: SparkSession, work_dir: str, compact_every: int = 50):
        self.spark = spark
        self.work_dir = work_dir
        self.compact_every = compact_every

    def _current(self) -> Row | None:
        log = tables.read_if_present(self.spark, os.path.join(self.work_dir, "log"), LOG)
        return log.orderBy(F.col("step").desc()).first()

    def _record(self, before: Row | None, batch: int, base: str, changes: list[str]) -> None:
        row = ((before.step if before else 0) + 1, batch, base, changes)
        # A single file, which appears in the log whole or not at all.
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(
            os.path.join(self.work_dir, "log"))

    def _written(self, rows: DataFrame, kind: str) -> str:
        path = os.path.join(self.work_dir, f"{kind}-{uuid.uuid4().hex}")
        rows.select(*VERSIONS.names).write.parquet(path)
        return path

    def start(self, lines: DataFrame) -> None:
        """Begin with the sales lines, unless the table exists already."""
        if self._current() is None:
            base = merge.table_versions(lines).select("_old.*").withColumns({
                f.name: F.lit(None).cast(f.dataType) for f in VERSIONS.fields[len(ORDER_LINE_COLUMNS):]})
            self._record(None, -1, self._written(base, "base"), [])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the loaded lines of a micro-batch; a drop file's lines come in one batch."""
        now = self._current()
        if batch_id <= now.batch:
            return
        loaded = csv_drops.ingest(batch).withColumnsRenamed(
            {"file_name": "source_file", "received_at": "_received_at", "line_no": "_line_no"})
        changes = [*now.changes, self._written(latest_versions(loaded), "changes")]
        self._record(now, batch_id, now.base, changes)
        if len(changes) >= self.compact_every:
            self.compact()

    def versions(self) -> DataFrame:
        """The latest version of every ID, with the arrival that decides it."""
        now = self._current()
        base = self.spark.read.schema(VERSIONS).parquet(now.base)
        if not now.changes:
            return base
        return replace_older(base, self.spark.read.schema(VERSIONS).parquet(*now.changes))

    def lines(self) -> DataFrame:
        """The merged line table: the 36 sales columns and ``source_file``."""
        return self.versions().select(*ORDER_LINE_COLUMNS, "source_file")

    def compact(self) -> None:
        """Merge all changes into a new base, so that readers scan one plain table."""
        now = self._current()
        if now.changes:
            self._record(now, now.batch, self._written(self.versions(), "base"), [])

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process every available micro-batch of ``source``, then compact."""
        query = (source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        self.compact()


def stream_upsert(spark: SparkSession, lines: DataFrame, source: DataFrame, work_dir: str) -> DataFrame:
    """Bring the merged table of ``work_dir`` up to date with a stream of drop lines and return it."""
    merged = MergedLines(spark, os.path.join(work_dir, "merged"))
    merged.start(lines)
    merged.run(source, os.path.join(work_dir, "checkpoint"))
    return merged.lines()
