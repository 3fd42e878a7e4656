"""Running totals inside groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, group: str, block: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    ``block`` cuts the rows into parts that follow each other in the wanted
    order; inside a part, ``order`` decides. Only the parts' totals, one row
    for each part and group, are summed in one place. ``group`` is never null.
    """
    # One key of both columns: with two, Spark may deal the rows out by group alone.
    part = rows.withColumn("_part", F.struct(group, block))
    earlier = Window.partitionBy(f"_part.{group}").orderBy(f"_part.{block}").rowsBetween(Window.unboundedPreceding, -1)
    parts = (part.groupBy("_part").agg(F.sum(value).alias("_total"))
             .select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_parts_before")))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (part.join(parts, "_part")
            .withColumn(name, F.col("_parts_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_part", "_parts_before"))
