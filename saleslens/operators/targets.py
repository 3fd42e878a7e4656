"""The business's five watched metrics against their targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import pct, ratio

# Metric -> target and the comparison that meets it.
TARGETS = {
    "profit_margin_pct": (19.0, ">"),
    "return_rate_pct": (8.0, "<"),
    "b2b_revenue_share_pct": (30.0, ">"),
    "average_rating": (4.1, ">="),
    "discount_frequency_pct": (50.0, "<"),
}


def watch_metrics(lines: DataFrame) -> DataFrame:
    """Each month's metrics, rounded, with their target and whether the rounded value meets it.

    ``lines`` are clean lines with ratings filled.
    """
    b2b = F.when(F.col("Sales_Channel") == "B2B Portal", F.col("Sales_Amount"))
    months = lines.groupBy("Year_Month").agg(
        F.count("*").alias("lines"), F.sum("Sales_Amount").alias("revenue"), F.sum("Profit").alias("profit"),
        F.sum(b2b).alias("b2b"), F.count_if(F.col("Return_Flag") == "Yes").alias("returned"),
        F.count_if(F.col("Discount_Percentage") > 0).alias("discounted"),
        F.sum(F.col("Customer_Rating").cast("decimal(28,4)")).alias("ratings"),
        F.count("Customer_Rating").alias("rated"))
    values = {
        "profit_margin_pct": pct("profit", "revenue"),
        "return_rate_pct": pct("returned", "lines"),
        "b2b_revenue_share_pct": pct(F.coalesce("b2b", F.lit(0)), "revenue"),
        "average_rating": ratio("ratings", "rated"),
        "discount_frequency_pct": pct("discounted", "lines"),
    }
    rows = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value"), F.lit(TARGETS[m][0]).alias("target"),
                                       F.lit(TARGETS[m][1]).alias("comparison")) for m, v in values.items()]))
    met = F.expr("CASE comparison WHEN '>' THEN value > target WHEN '<' THEN value < target ELSE value >= target END")
    return (months.select("Year_Month", rows).select("Year_Month", "metric", "value", "target", met.alias("met"))
            .orderBy("Year_Month", "metric"))
