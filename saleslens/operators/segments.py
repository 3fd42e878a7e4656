"""Which segment each customer belonged to, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money

BLOCK_LINES = 1 << 13


def customer_segment_history(lines: DataFrame) -> DataFrame:
    """Periods in which a customer's lines keep one segment, in purchase order.

    ``lines`` are numbered per customer. They are cut into blocks of
    ``BLOCK_LINES``, which know the last segment and the last change before
    them, so a customer with a large share of all lines is spread over many
    tasks. Only periods are then put in order by customer.
    """
    numbered = lines.select(
        F.struct("Customer_ID", F.expr(f"(Customer_Order_Sequence - 1) div {BLOCK_LINES}").alias("n")).alias("block"),
        F.col("Customer_Order_Sequence").alias("place"), "Customer_Segment", "Order_Date", "Sales_Amount")
    inside = Window.partitionBy("block").orderBy("place")
    blocks = Window.partitionBy("block.Customer_ID").orderBy("block.n")

    last = numbered.groupBy("block").agg(F.max_by(F.struct("Customer_Segment"), "place").alias("last"))
    before = last.select("block", F.lag("last").over(blocks).alias("before"))
    previous = F.coalesce(F.lag(F.struct("Customer_Segment")).over(inside), F.col("before"))
    opens = previous.isNull() | ~previous["Customer_Segment"].eqNullSafe(F.col("Customer_Segment"))
    marked = (numbered.join(before, "block").withColumn("opens", opens)
              .withColumn("start", F.when(F.col("opens"), F.col("place"))))

    latest = marked.groupBy("block").agg(F.max("start").alias("latest"))
    carried = latest.select("block", F.max("latest").over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    start = F.coalesce(F.max("start").over(inside.rowsBetween(Window.unboundedPreceding, 0)), F.col("carried"))
    periods = (marked.drop("before").join(carried, "block")
               .select(F.col("block.Customer_ID").alias("Customer_ID"), start.alias("start"), "Customer_Segment",
                       "Order_Date", "Sales_Amount")
               .groupBy("Customer_ID", "start", "Customer_Segment")
               .agg(F.min("Order_Date").alias("valid_from"), F.count("*").alias("lines"), F.sum("Sales_Amount").alias("sales")))
    own = Window.partitionBy("Customer_ID").orderBy("start")
    return periods.select(
        "Customer_ID", F.row_number().over(own).alias("period"), "Customer_Segment", "valid_from",
        F.lead("valid_from").over(own).alias("valid_to"), "lines", money(F.coalesce("sales", F.lit(0))).alias("revenue"))
