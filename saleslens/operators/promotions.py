"""What promotion campaigns brought beyond sales without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import money

# Lines are compared within the first of these groups that has enough lines without a promotion.
COMPARABLE = (("Product_ID", "Sales_Channel"), ("Product_ID",), ("Product_Category",), ())
ENOUGH_LINES = 20


def _baseline(plain: DataFrame, keys: tuple[str, ...], level: int) -> DataFrame:
    """Mean value and profit of a line without a promotion, in groups of at least ``ENOUGH_LINES``."""
    sales = F.col("Sales_Amount").cast("double")
    stats = F.struct(F.avg(sales).alias("revenue"), F.avg(F.col("Profit").cast("double")).alias("profit"),
                     (F.var_samp(sales) / F.count("*")).alias("doubt"))
    found = plain.groupBy(*keys).agg(F.count("*").alias("_n"), stats.alias(f"_base{level}"))
    return (found.where(F.col("_n") >= ENOUGH_LINES) if keys else found).drop("_n")


def promotion_attribution(lines: DataFrame) -> DataFrame:
    """Revenue and profit of each campaign next to what its lines would have brought without it.

    The baseline of a line is the mean of comparable lines without a code:
    the same product in the same channel, or wider groups where those are few.
    It is taken that a customer would have bought the line anyway, so the
    result says what a campaign changed about the lines, not how many more it
    brought. ``extra_revenue_error`` is the standard error of
    ``extra_revenue``: an effect of less than twice that may be chance.

    Codes that differ only in case or outer spaces are one campaign. Lines and
    baselines meet as sums by group, never line by line. If every line has a
    code, there is nothing to compare with, and expectations are null.
    ``lines`` are deduplicated.
    """
    code = F.upper(F.trim("Promotion_Code"))
    coded = lines.withColumn("code", F.when(code != "", code))
    keys = COMPARABLE[0] + ("Product_Category",)
    sales = F.col("Sales_Amount").cast("double")
    discount = F.greatest(F.col("Unit_Price") * F.col("Quantity") - F.col("Sales_Amount"), F.lit(0))
    cells = coded.where("code IS NOT NULL").groupBy("code", *keys).agg(
        F.count("*").alias("lines"), F.sum("Sales_Amount").alias("revenue"), F.sum("Profit").alias("profit"),
        F.sum(discount).alias("discounts"), F.coalesce(F.var_samp(sales), F.lit(0.0)).alias("spread"))
    plain = coded.where("code IS NULL")
    for level, group in enumerate(COMPARABLE):
        base = _baseline(plain, group, level)
        cells = cells.join(base, list(group), "left") if group else cells.crossJoin(F.broadcast(base))  # one row
    cells = cells.withColumn("base", F.coalesce(*[f"_base{i}" for i in range(len(COMPARABLE))]))

    n = F.col("lines")
    found = cells.groupBy("code").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.sum("discounts").alias("discounts"), F.sum(n * F.col("base.revenue")).alias("expected_revenue"),
        F.sum(n * F.col("base.profit")).alias("expected_profit"),
        F.sqrt(F.sum(n * F.col("spread") + n * n * F.coalesce("base.doubt", F.lit(0.0)))).alias("error"))
    extra = {m: F.col(m).cast("double") - F.col(f"expected_{m}") for m in ("revenue", "profit")}
    return found.select(
        F.col("code").alias("Promotion_Code"), "lines", money("revenue").alias("revenue"),
        F.round("expected_revenue", 2).alias("expected_revenue"), F.round(extra["revenue"], 2).alias("extra_revenue"),
        F.round("error", 2).alias("extra_revenue_error"), money("profit").alias("profit"),
        F.round(extra["profit"], 2).alias("extra_profit"), money("discounts").alias("discounts"),
        F.round(F.try_divide(extra["profit"], F.col("discounts").cast("double")), 4).alias("return_on_discounts"),
    ).orderBy("Promotion_Code")
