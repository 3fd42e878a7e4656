"""Lines that contradict each other, and returns that deliveries don't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reports import join_null_safe

ID = "Transaction_ID"


def audit_sales_lines(lines: DataFrame) -> DataFrame:
    """Rules that lines break, with the number of such lines for each rule and ``Transaction_ID``.

    Amounts are compared as exact decimals. Repeated ids and orders of several
    customers are found from grouped ids, so only those are compared with the
    lines. ``lines`` are deduplicated.
    """
    kept = F.coalesce(F.col("Return_Flag") == "Yes", F.lit(False))
    paid_share = (100 - F.col("Discount_Percentage").cast("decimal(9,4)")).cast("decimal(9,4)")
    expected = (F.col("Unit_Price") * F.col("Quantity").cast("decimal(10,0)")).cast("decimal(28,2)") * paid_share
    rules = {
        "amount": F.abs(F.col("Sales_Amount").cast("decimal(28,2)") * 100 - expected) > 1,
        "profit": F.col("Profit") != F.col("Sales_Amount") - F.col("Cost_Amount"),
        "year": F.col("Order_Year") != F.year("Order_Date"),
        "return_reason": F.col("Return_Reason").isNotNull() & ~kept,
        "return_status": (F.lower(F.trim("Order_Status")) == "returned") & ~kept,
    }
    broken = F.explode(F.array_compact(F.array(*[F.when(test, name) for name, test in rules.items()])))
    single = lines.select(broken.alias("rule"), ID)

    repeated = lines.groupBy(ID).agg(F.count("*").alias("lines")).where("lines > 1").select(
        F.lit("repeated_id").alias("rule"), ID, "lines")
    mixed = (lines.groupBy("Order_ID").agg(F.min("Customer_ID").alias("a"), F.max("Customer_ID").alias("b"))
             .where("a != b").select("Order_ID"))
    orders = lines.select(F.lit("order_customer").alias("rule"), ID, "Order_ID").join(mixed, "Order_ID", "left_semi")
    return (single.unionByName(orders.select("rule", ID)).groupBy("rule", ID).agg(F.count("*").alias("lines"))
            .unionByName(repeated))


def unexplained_returns(lines: DataFrame) -> DataFrame:
    """Returns of each category, product and store next to those its deliveries would lead to expect.

    A line's chance of a return is the share returned among lines with the same
    delivery speed and shipping method. ``lines`` are clean lines with delivery
    days filled; they are counted in small groups before chances are applied.
    """
    delivery = ["Delivery_Speed_Category", "Shipping_Method"]
    dimensions = ["Product_Category", "Product_ID", "Store_ID"]
    cells = lines.groupBy(*delivery, *dimensions).agg(
        F.count("*").alias("lines"), F.sum("Is_Returned").cast("long").alias("returned_lines"))
    chances = cells.groupBy(*delivery).agg((F.sum("returned_lines") / F.sum("lines")).alias("p"))
    value = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]))
    n, p = F.col("lines"), F.col("p")
    return (join_null_safe(cells, chances, delivery).select("lines", "returned_lines", "p", value.alias("v"))
            .groupBy("v.dimension", "v.value")
            .agg(F.sum("lines").alias("lines"), F.sum("returned_lines").alias("returned_lines"),
                 F.sum(n * p).alias("expected_returns"), F.sqrt(F.sum(n * p * (1 - p))).alias("standard_deviation")))
