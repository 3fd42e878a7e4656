"""Dashboard reports over clean lines.

Every report takes the clean line table (see ``plans.prepare``) and an
optional ``by`` list of extra grouping keys.  With ``by`` empty a report is
the plain dashboard table; with ``by=["Order_Year"]`` the same code yields
one table per year.  Each report is a :class:`~.measures.ReportSpec`: the
raw sums, counts and distinct counts it needs plus a finishing step, so the
request server can compute it for many filtered views at once from
pre-aggregated cells (``plans.views``).

Sums stay exact decimals until the last step; distinct counts are exact.
Distinct counts never add up across groups (an order can span months,
regions or channels), so reports always aggregate lines, never other
reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money, pct, ratio
from .measures import ReportSpec, count_of, distinct, lines, total


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as equal to null (grouping keys may be null)."""
    keys = list(keys)
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def _desc_then_keys(measure: str, keys):
    return [F.col(measure).desc(), *[F.col(k).asc_nulls_last() for k in keys]]


def _total_window(by) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy()


def _margin(profit: Column, revenue: Column) -> Column:
    return pct(profit, revenue)


REV = total("_rev", "Sales_Amount")
PROF = total("_prof", "Profit")
UNITS = total("_units", "Quantity", "long")
RATING_SUM = total("_rating_sum", "Customer_Rating", "decimal(28,4)")
RATING_N = count_of("_rating_n", "Customer_Rating")
DAYS_SUM = total("_days_sum", "Delivery_Days", "long")
DAYS_N = count_of("_days_n", "Delivery_Days")
LINES = lines("_lines")
RETURNED = lines("_returned", lambda: F.col("Is_Returned") == 1)
ORDERS = distinct("_orders", "Order_ID")
CUSTOMERS = distinct("_customers", "Customer_ID")
TRANSACTIONS = distinct("_transactions", "Transaction_ID")


def _units() -> Column:
    return F.coalesce(F.col("_units"), F.lit(0)).cast("long")


# -- KPI summary ------------------------------------------------------------------------

def _finish_kpis(agg: DataFrame, by) -> DataFrame:
    rev = F.coalesce(F.col("_rev"), F.lit(0))
    prof = F.coalesce(F.col("_prof"), F.lit(0))
    return agg.select(
        *by,
        money(rev).alias("total_revenue"),
        money(prof).alias("total_profit"),
        money(F.coalesce(F.col("_cost"), F.lit(0))).alias("total_cost"),
        F.col("_orders").cast("long").alias("total_orders"),
        F.col("_transactions").cast("long").alias("total_transactions"),
        F.col("_customers").cast("long").alias("total_customers"),
        _units().alias("total_units_sold"),
        ratio("_rating_sum", "_rating_n").alias("average_rating"),
        ratio("_days_sum", "_days_n").alias("average_delivery_days"),
        pct("_returned", "_lines").alias("return_rate_pct"),
        pct("_discounted", "_lines").alias("discount_frequency_pct"),
        pct("_profitable", "_lines").alias("profitable_orders_pct"),
        _margin(prof, rev).alias("overall_profit_margin_pct"),
        ratio(rev, "_orders").alias("average_order_value"),
        ratio(rev, "_customers").alias("average_customer_spend"),
    )


KPI_SUMMARY = ReportSpec(
    keys=(),
    measures=(REV, PROF, total("_cost", "Cost_Amount"), ORDERS, TRANSACTIONS, CUSTOMERS, UNITS,
              RATING_SUM, RATING_N, DAYS_SUM, DAYS_N, LINES, RETURNED,
              lines("_discounted", lambda: F.col("Has_Discount") == 1),
              lines("_profitable", lambda: F.col("Is_Profitable") == 1)),
    finish=_finish_kpis)


def _finish_totals(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by,
        money(F.coalesce(F.col("_rev"), F.lit(0))).alias("total_revenue"),
        money(F.coalesce(F.col("_prof"), F.lit(0))).alias("total_profit"),
        F.col("_orders").cast("long").alias("total_orders"),
        F.col("_customers").cast("long").alias("total_customers"))


# The totals that windows are compared by. Counting transactions too would take as long as the rest together.
KPI_TOTALS = ReportSpec(keys=(), measures=(REV, PROF, ORDERS, CUSTOMERS), finish=_finish_totals)


def kpi_summary(df: DataFrame, by=()) -> DataFrame:
    """Headline figures; one row per ``by`` group (one row of zeros for no lines)."""
    return KPI_SUMMARY.run(df, by)


# -- monthly trend ------------------------------------------------------------------------

MONTH_KEYS = ("Order_Year", "Order_Month", "Year_Month")


def _finish_monthly(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by, *MONTH_KEYS,
        money("_rev").alias("revenue"), money("_prof").alias("profit"),
        F.col("_orders").cast("long").alias("orders_count"),
        F.col("_customers").cast("long").alias("customers_count"),
        _units().alias("units_sold"),
        ratio("_rating_sum", "_rating_n").alias("avg_rating"),
        _margin(F.col("_prof"), F.col("_rev")).alias("profit_margin_pct"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in list(by) + ["Order_Year", "Order_Month"]])


MONTHLY_TREND = ReportSpec(MONTH_KEYS, (REV, PROF, ORDERS, CUSTOMERS, UNITS, RATING_SUM, RATING_N),
                           _finish_monthly)


def monthly_trend(df: DataFrame, by=()) -> DataFrame:
    return MONTHLY_TREND.run(df, by)


# -- categories ------------------------------------------------------------------------------

def _finish_categories(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by, "Product_Category",
        money("_rev").alias("revenue"), money("_prof").alias("profit"),
        _units().alias("units_sold"), F.col("_orders").cast("long").alias("orders_count"),
        pct("_returned", "_lines").alias("return_rate_pct"),
        _margin(F.col("_prof"), F.col("_rev")).alias("profit_margin_pct"),
        F.col("_rev"),
    ).orderBy(*by, *_desc_then_keys("_rev", ["Product_Category"])).drop("_rev")


CATEGORY_PERFORMANCE = ReportSpec(("Product_Category",), (REV, PROF, UNITS, ORDERS, RETURNED, LINES),
                                  _finish_categories)


def category_performance(df: DataFrame, by=()) -> DataFrame:
    return CATEGORY_PERFORMANCE.run(df, by)


def _finish_subcategories(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by, "Product_Category", "Product_Subcategory",
        money("_rev").alias("revenue"), money("_prof").alias("profit"),
        _units().alias("units_sold"),
        ratio("_price_sum", "_price_n").alias("avg_unit_price"),
        _margin(F.col("_prof"), F.col("_rev")).alias("profit_margin_pct"),
        F.col("_rev"),
    ).orderBy(*by, F.col("Product_Category").asc_nulls_last(), F.col("_rev").desc(),
              F.col("Product_Subcategory").asc_nulls_last()).drop("_rev")


SUBCATEGORY_PERFORMANCE = ReportSpec(
    ("Product_Category", "Product_Subcategory"),
    (REV, PROF, UNITS, total("_price_sum", "Unit_Price"), count_of("_price_n", "Unit_Price")),
    _finish_subcategories)


def subcategory_performance(df: DataFrame, by=()) -> DataFrame:
    return SUBCATEGORY_PERFORMANCE.run(df, by)


# -- regions, channels, segments, demographics -------------------------------------------

def _finish_regions(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by, "Country", "Region",
        money("_rev").alias("revenue"), money("_prof").alias("profit"),
        F.col("_orders").cast("long").alias("orders_count"),
        F.col("_customers").cast("long").alias("customers_count"),
        _margin(F.col("_prof"), F.col("_rev")).alias("profit_margin_pct"),
        ratio("_rev", "_orders").alias("aov"),
        F.col("_rev"),
    ).orderBy(*by, F.col("Country").asc_nulls_last(), F.col("_rev").desc(),
              F.col("Region").asc_nulls_last()).drop("_rev")


REGIONAL_PERFORMANCE = ReportSpec(("Country", "Region"), (REV, PROF, ORDERS, CUSTOMERS), _finish_regions)


def regional_performance(df: DataFrame, by=()) -> DataFrame:
    return REGIONAL_PERFORMANCE.run(df, by)


def _finish_channels(agg: DataFrame, by) -> DataFrame:
    """The revenue share's denominator is a window sum over the few grouped rows of a group."""
    share_total = F.sum("_rev").over(_total_window(by))
    return agg.select(
        *by, "Sales_Channel",
        money("_rev").alias("revenue"), money("_prof").alias("profit"),
        F.col("_orders").cast("long").alias("orders_count"),
        ratio("_days_sum", "_days_n").alias("avg_delivery_days"),
        _margin(F.col("_prof"), F.col("_rev")).alias("profit_margin_pct"),
        pct(F.col("_rev"), share_total).alias("pct_of_total_revenue"),
        F.col("_rev"),
    ).orderBy(*by, *_desc_then_keys("_rev", ["Sales_Channel"])).drop("_rev")


CHANNEL_DISTRIBUTION = ReportSpec(("Sales_Channel",), (REV, PROF, ORDERS, DAYS_SUM, DAYS_N),
                                  _finish_channels)


def channel_distribution(df: DataFrame, by=()) -> DataFrame:
    """Per channel; the revenue share is taken over the ``by`` group's lines."""
    return CHANNEL_DISTRIBUTION.run(df, by)


def _finish_segments(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by, "Customer_Segment",
        F.col("_customers").cast("long").alias("customer_count"),
        F.col("_orders").cast("long").alias("orders_count"),
        money("_rev").alias("revenue"), money("_prof").alias("profit"),
        _margin(F.col("_prof"), F.col("_rev")).alias("profit_margin_pct"),
        ratio("_rev", "_orders").alias("aov"),
        F.col("_rev"),
    ).orderBy(*by, *_desc_then_keys("_rev", ["Customer_Segment"])).drop("_rev")


CUSTOMER_SEGMENTS = ReportSpec(("Customer_Segment",), (CUSTOMERS, ORDERS, REV, PROF), _finish_segments)


def customer_segments(df: DataFrame, by=()) -> DataFrame:
    return CUSTOMER_SEGMENTS.run(df, by)


def _finish_demographics(agg: DataFrame, by) -> DataFrame:
    keys = ["Age_Group", "Customer_Gender"]
    return agg.select(
        *by, *keys, F.col("_customers").cast("long").alias("customer_count"),
        money("_rev").alias("revenue"),
        ratio("_rating_sum", "_rating_n", zero=None).alias("avg_rating"),
    ).orderBy(*by, *[F.col(k).asc_nulls_last() for k in keys])


CUSTOMER_DEMOGRAPHICS = ReportSpec(("Age_Group", "Customer_Gender"),
                                   (CUSTOMERS, REV, RATING_SUM, RATING_N), _finish_demographics)


def customer_demographics(df: DataFrame, by=()) -> DataFrame:
    return CUSTOMER_DEMOGRAPHICS.run(df, by)


# -- payments and products --------------------------------------------------------------------

def _finish_payments(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by, "Payment_Method", F.col("_transactions").cast("long").alias("transaction_count"),
        money("_rev").alias("revenue"),
        pct("_transactions", "_all_transactions").alias("share_of_transactions_pct"),
        F.col("_rev"),
    ).orderBy(*by, *_desc_then_keys("_rev", ["Payment_Method"])).drop("_rev")


PAYMENT_METHODS = ReportSpec(("Payment_Method",), (TRANSACTIONS, REV), _finish_payments,
                             totals=(distinct("_all_transactions", "Transaction_ID"),))


def payment_methods(df: DataFrame, by=()) -> DataFrame:
    """Per payment label; the share divides by the distinct IDs of all the group's lines.

    An ID could carry two labels, so the denominator is its own distinct
    count (one row per group, joined back), not a sum of counts.
    """
    return PAYMENT_METHODS.run(df, by)


PRODUCT_KEYS = ("Product_ID", "Product_Name", "Product_Category")


def _finish_products(agg: DataFrame, by, n: int = 10) -> DataFrame:
    """Top ``n`` groups by exact revenue; without ``by`` this plans as a top-k.

    The output columns are computed first so that the limit sits directly on
    the sort, which Spark plans as ``TakeOrderedAndProject``: each task keeps
    its best ``n`` rows and nothing is fully sorted.  With ``by`` a rank
    window runs over the grouped rows.
    """
    order = _desc_then_keys("_rev", PRODUCT_KEYS)
    out = agg.select(
        *by, *PRODUCT_KEYS,
        money("_rev").alias("revenue"), money("_prof").alias("profit"),
        _units().alias("units_sold"),
        ratio("_rating_sum", "_rating_n", zero=None).alias("avg_rating"),
        _margin(F.col("_prof"), F.col("_rev")).alias("profit_margin_pct"),
        F.col("_rev"),
    )
    if by:
        out = out.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        return out.filter(F.col("_rank") <= n).orderBy(*by, "_rank").drop("_rank", "_rev")
    return out.orderBy(*order).limit(n).drop("_rev")


TOP_PRODUCTS = ReportSpec(PRODUCT_KEYS, (REV, PROF, UNITS, RATING_SUM, RATING_N), _finish_products)


def top_products(df: DataFrame, n: int = 10, by=()) -> DataFrame:
    """The ``n`` products with the highest exact revenue (ties by the keys, nulls last)."""
    spec = TOP_PRODUCTS if n == 10 else ReportSpec(
        PRODUCT_KEYS, TOP_PRODUCTS.measures, lambda agg, b: _finish_products(agg, b, n))
    return spec.run(df, by)


# -- fulfillment ------------------------------------------------------------------------------------

def _finish_returns(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by, "Return_Reason", F.col("_lines").cast("long").alias("return_count"),
        money("_rev").alias("returned_value"),
    ).orderBy(*by, F.col("return_count").desc(), F.col("Return_Reason").asc_nulls_last())


RETURN_REASONS = ReportSpec(("Return_Reason",), (LINES, REV), _finish_returns,
                            row_filter=lambda: F.col("Is_Returned") == 1)


def return_reasons(df: DataFrame, by=()) -> DataFrame:
    return RETURN_REASONS.run(df, by)


def _finish_speed(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by, "Delivery_Speed_Category", F.col("_lines").cast("long").alias("count"),
        ratio("_days_sum", "_days_n", zero=None).alias("avg_days"),
    ).orderBy(*by, F.col("Delivery_Speed_Category").asc_nulls_first())


DELIVERY_SPEED = ReportSpec(("Delivery_Speed_Category",), (LINES, DAYS_SUM, DAYS_N), _finish_speed)


def delivery_speed(df: DataFrame, by=()) -> DataFrame:
    return DELIVERY_SPEED.run(df, by)


def _finish_shipping(agg: DataFrame, by) -> DataFrame:
    return agg.select(
        *by, "Shipping_Method", F.col("_lines").cast("long").alias("count"),
        ratio("_days_sum", "_days_n", zero=None).alias("avg_days"),
        money("_rev").alias("revenue"),
    ).orderBy(*by, F.col("Shipping_Method").asc_nulls_first())


SHIPPING_METHODS = ReportSpec(("Shipping_Method",), (LINES, DAYS_SUM, DAYS_N, REV), _finish_shipping)


def shipping_methods(df: DataFrame, by=()) -> DataFrame:
    return SHIPPING_METHODS.run(df, by)


def bundle_parts(parts, by) -> DataFrame:
    """One record per ``by`` group holding each part's rows as a sorted list.

    Each part is already aggregated to a few rows per group, so the lists
    are bounded by the number of labels, not by lines.  A part without rows
    gives an empty list.
    """
    by = list(by)
    if not by:
        out = None
        for part, name in parts:
            one = part.agg(F.sort_array(F.collect_list(F.struct(*part.columns))).alias(name))
            out = one if out is None else out.crossJoin(one)
        return out
    groups = None
    for part, _ in parts:
        g = part.select(*by)
        groups = g if groups is None else groups.unionByName(g)
    out = groups.distinct()
    for part, name in parts:
        fields = [c for c in part.columns if c not in by]
        empty = F.array().cast(
            f"array<struct<{','.join(f'{f}:{t}' for f, t in part.select(*fields).dtypes)}>>")
        lists = part.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
        out = join_null_safe(out, lists, by, "left").withColumn(name, F.coalesce(F.col(name), empty))
    return out


FULFILLMENT_PARTS = (("return_reasons", RETURN_REASONS), ("delivery_speed", DELIVERY_SPEED),
                     ("shipping_methods", SHIPPING_METHODS))


def fulfillment_summary(df: DataFrame, by=()) -> DataFrame:
    """One record of three sorted lists: return reasons, delivery speed, shipping methods."""
    return bundle_parts([(spec.run(df, by), name) for name, spec in FULFILLMENT_PARTS], by)
