"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that some order holds, with its orders and lift.

    Orders are reduced to their sets of products, and equal sets are counted
    once with their number of orders, so common small baskets cost one row.
    Pairs are formed from these sets; a very large order yields each of its
    pairs once, which is also what the result holds. Lines without an order or
    a product are left out.
    """
    held = lines.select("Order_ID", "Product_ID").na.drop().distinct()
    baskets = (held.groupBy("Order_ID").agg(F.sort_array(F.collect_set("Product_ID")).alias("products"))
               .groupBy("products").agg(F.count("*").alias("orders")))
    firsts = (baskets.where(F.size("products") > 1)
              .select("orders", "products", F.posexplode("products").alias("place", "product_a")))
    pairs = (firsts.select("orders", "product_a", F.explode(F.slice(
                 "products", F.col("place") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together")))

    single = held.groupBy("Product_ID").agg(F.count("*").alias("orders"))
    total = baskets.agg(F.sum("orders").alias("all_orders"))
    lift = (F.col("orders_together").cast("double") * F.col("all_orders")
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return (pairs.join(single.select(F.col("Product_ID").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(single.select(F.col("Product_ID").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_a", "orders_b", "orders_together", lift.alias("lift")))
