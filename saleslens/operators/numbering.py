"""Dense 1-based numbering of rows in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order keys (Spark samples the
keys to balance the ranges) and sorted inside each partition; each row's
position inside its partition comes from ``monotonically_increasing_id``
(partition id in the upper bits, position in the lower ones), and each
partition's offset is the number of rows in earlier partitions, a table of
one row per partition that is safe to broadcast.  The sorted rows are
checkpointed first: ranges come from samples, so sorting them once for the
sizes and again for the result could cut them at different places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_ROW_BITS = 33


def number_rows(df: DataFrame, order_cols, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1..n following ``order_cols`` (which should be a total order)."""
    cols = list(order_cols)
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    ids = ordered.withColumn("__mid", F.monotonically_increasing_id()).checkpoint()
    ids = ids.withColumns({"__part": F.shiftright("__mid", _ROW_BITS),
                           "__pos": F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))})
    sizes = ids.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    out = ids.join(F.broadcast(offsets), "__part")
    return out.withColumn(out_col, (F.col("__offset") + F.col("__pos") + 1).cast("long")).drop(
        "__mid", "__part", "__pos", "__offset")
