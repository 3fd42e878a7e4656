"""Approximate aggregates for fast trend charts and heavy-hitter lists.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, far inside a 10% error budget;
* order-value quantiles: exact per-order sums, then ``percentile_approx``
  (Greenwald-Khanna) with rank error 1/10000 of the count;
* frequent products: a mergeable Misra-Gries summary per partition
  (``mapInPandas``), summed across partitions.  Each estimate undercounts
  by at most n / (k + 1), so with k = 2000 counters every product above
  1% of lines is reported, none below 0.5%, each within 0.05% of n.  Only
  the summaries (at most k rows per partition) are shuffled, so a product
  holding a third of all lines costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..functions.shipping import ship_by_value

ship_by_value(__name__)


def approx_monthly_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    ym = lines.withColumn("Year_Month", year_month())
    return (ym.groupBy("Year_Month")
            .agg(F.approx_count_distinct("Customer_ID", rsd).cast("long").alias("customers_approx"),
                 F.count(F.lit(1)).alias("lines"))
            .orderBy(F.col("Year_Month").asc_nulls_first()))


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    orders = (lines.groupBy("Sales_Channel", "Order_ID")
              .agg(F.sum("Sales_Amount").cast("double").alias("_value")))
    q = F.percentile_approx("_value", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("Sales_Channel")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("Sales_Channel", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
            .orderBy(F.col("Sales_Channel").asc_nulls_first()))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce a value -> count summary to at most ``k`` counters (Misra-Gries merge step)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def frequent_item_summaries(df: DataFrame, col: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``col`` plus each partition's row count.

    Rows with ``_item_present`` false carry only a partition's line total.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            total += len(b)
            batch_counts = b[col].fillna("\x00null").value_counts()
            summary = _misra_gries(summary.add(batch_counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index.astype(object), "est": summary.values.astype("int64")})
        out["item"] = out["item"].where(out["item"] != "\x00null", None)
        out["item_present"] = True
        out["partition_lines"] = 0
        yield out
        yield pd.DataFrame({"item": [None], "est": [0], "item_present": [False],
                            "partition_lines": [total]})

    schema = "item string, est long, item_present boolean, partition_lines long"
    return df.select(col).mapInPandas(summarise, schema)


def approx_top_products(lines: DataFrame, k: int = 2000, report_share: float = 0.0075) -> DataFrame:
    """Products whose estimated share of lines reaches ``report_share``, with estimated counts."""
    s = frequent_item_summaries(lines, "Product_ID", k)
    n = s.agg(F.sum("partition_lines").alias("_n"))
    items = (s.filter("item_present").groupBy("item").agg(F.sum("est").alias("est_lines")))
    return (items.crossJoin(F.broadcast(n))
            .filter(F.col("est_lines") >= F.col("_n") * report_share)
            .select(F.col("item").alias("Product_ID"), F.col("est_lines").cast("long"))
            .orderBy(F.col("est_lines").desc(), "Product_ID"))
