"""Month-over-month comparisons, series and filter helpers for the dashboard.

Everything here runs on monthly or otherwise grouped rows (one row per
month with sales, so at most a few hundred rows), never on lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money, pct, pct_change

def _all() -> Window:
    return Window.partitionBy()

_MEASURES = (("revenue", "revenue"), ("profit", "profit"),
             ("orders", "orders_count"), ("customers", "customers_count"))


def last_two_months(monthly: DataFrame, by=()) -> DataFrame:
    """Current and previous month rows of a monthly trend, one output row per ``by`` group.

    Rows with a null month are ignored; with fewer than two months every
    value is null.
    """
    by = list(by)
    m = monthly.filter(F.col("Year_Month").isNotNull())
    m = m.withColumn("_rn", F.row_number().over(
        (Window.partitionBy(*by) if by else _all()).orderBy(F.col("Year_Month").desc())))
    aggs = [F.count(F.lit(1)).alias("_months"),
            F.max(F.when(F.col("_rn") == 1, F.col("Year_Month"))).alias("current_month"),
            F.max(F.when(F.col("_rn") == 2, F.col("Year_Month"))).alias("previous_month")]
    for _, src in _MEASURES:
        aggs.append(F.max(F.when(F.col("_rn") == 1, F.col(src))).alias(f"_cur_{src}"))
        aggs.append(F.max(F.when(F.col("_rn") == 2, F.col(src))).alias(f"_prev_{src}"))
    return m.groupBy(*by).agg(*aggs)


def month_over_month(monthly: DataFrame) -> DataFrame:
    two = last_two_months(monthly)
    ok = F.col("_months") >= 2
    cols = [F.when(ok, F.col("current_month")).alias("current_month"),
            F.when(ok, F.col("previous_month")).alias("previous_month")]
    for name, src in _MEASURES:
        cols.append(F.when(ok, pct_change(f"_cur_{src}", f"_prev_{src}", 1))
                    .alias(f"{name}_change_pct"))
    return two.select(*cols)


def kpi_series(monthly: DataFrame) -> DataFrame:
    """Five month-ordered lists for the sparklines; months without sales are absent."""
    m = monthly.filter(F.col("Year_Month").isNotNull())
    rows = m.agg(F.sort_array(F.collect_list(F.struct(
        "Year_Month", "revenue", "profit", "orders_count", "customers_count"))).alias("_s"))
    s = F.col("_s")
    customers = F.transform(s, lambda r: r["customers_count"])
    return rows.select(
        F.transform(s, lambda r: r["Year_Month"]).alias("months"),
        F.transform(s, lambda r: F.coalesce(r["revenue"], F.lit(0.0))).alias("revenue"),
        F.transform(s, lambda r: F.coalesce(r["profit"], F.lit(0.0))).alias("profit"),
        F.transform(s, lambda r: F.coalesce(r["orders_count"], F.lit(0)).cast("long")).alias("orders"),
        F.when(F.exists(customers, lambda v: v.isNull()), F.array().cast("array<bigint>"))
        .otherwise(customers.cast("array<bigint>")).alias("customers"),
    )


def monthly_category_growth(df: DataFrame) -> DataFrame:
    """Category revenue per month and its change against the category's previous month with sales."""
    agg = (df.filter(F.col("Year_Month").isNotNull())
           .groupBy("Product_Category", "Year_Month").agg(F.sum("Sales_Amount").alias("_rev")))
    w = Window.partitionBy("Product_Category").orderBy("Year_Month")
    out = agg.withColumns({"prev_month": F.lag("Year_Month").over(w),
                           "_prev": F.lag("_rev").over(w)})
    return out.select("Product_Category", "Year_Month", money("_rev").alias("revenue"),
                      "prev_month", money("_prev").alias("prev_revenue"),
                      pct_change("_rev", "_prev", 1).alias("change_pct")
                      ).orderBy("Product_Category", "Year_Month")


def new_customers_monthly(df: DataFrame) -> DataFrame:
    """Active, new and returning customers per month from the purchase numbering."""
    first = F.col("Is_First_Purchase") == 1
    agg = df.groupBy("Year_Month").agg(
        F.countDistinct("Customer_ID").alias("active_customers"),
        F.count_if(first).alias("new_customers"),
        F.sum(F.when(first, F.col("Sales_Amount"))).alias("_first_rev"))
    return agg.select(
        "Year_Month", "active_customers", "new_customers",
        money(F.coalesce(F.col("_first_rev"), F.lit(0))).alias("first_purchase_revenue"),
        pct(F.col("active_customers") - F.col("new_customers"), F.col("active_customers"))
        .alias("returning_share_pct")).orderBy(F.col("Year_Month").asc_nulls_first())


def month_domain(df: DataFrame) -> DataFrame:
    """Distinct non-null ``Year_Month`` values of the lines."""
    return df.select("Year_Month").filter(F.col("Year_Month").isNotNull()).distinct()


def filter_domains(df: DataFrame) -> DataFrame:
    """Values offered by the dashboard filters, each numbered in code-point order."""
    columns = {"month": "Year_Month", "category": "Product_Category", "channel": "Sales_Channel"}
    offered = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in columns.items()]))
    values = df.select(*columns.values()).distinct().select(offered).filter(F.col("value").isNotNull()).distinct()
    return values.select("dimension", "value", F.row_number().over(
        Window.partitionBy("dimension").orderBy("value")).cast("int").alias("position")
    ).orderBy("dimension", "position")


def trailing_months(df: DataFrame, windows=(3, 6, 12)) -> DataFrame:
    """Month ranges of the last-n-months presets, counted over months with sales."""
    months = month_domain(df)
    ranked = months.withColumns({
        "_rn": F.row_number().over(_all().orderBy(F.col("Year_Month").desc())),
        "_all": F.count(F.lit(1)).over(_all())})
    sizes = ranked.sparkSession.createDataFrame([(n,) for n in windows], "window_months int")
    picked = ranked.join(F.broadcast(sizes), F.col("_rn") <= F.col("window_months"))
    return picked.groupBy("window_months").agg(
        F.min("Year_Month").alias("start_month"), F.max("Year_Month").alias("end_month"),
        F.count(F.lit(1)).cast("int").alias("month_count"),
        (F.count(F.lit(1)) == F.max("_all")).alias("full_range")).orderBy("window_months")


def customer_cohort_retention(df: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy again ``n`` months later.

    A customer's cohort is the first month with a line; for every later
    month offset the cohort's active customers are counted.  Work runs on
    distinct (customer, month) pairs, at most one row per month even for a
    customer holding a large share of the lines, and both sides of the join
    are grouped by customer already.
    """
    from ..functions.calendar import month_index
    months = (df.filter(F.col("Year_Month").isNotNull() & F.col("Customer_ID").isNotNull())
              .select("Customer_ID", "Year_Month").distinct())
    first = months.groupBy("Customer_ID").agg(F.min("Year_Month").alias("cohort_month"))
    active = months.join(first, "Customer_ID")
    offset = (month_index(F.col("Year_Month")) - month_index(F.col("cohort_month"))).cast("int")
    counts = active.groupBy("cohort_month", offset.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_customers", size)
            .withColumn("retention_pct", pct(F.col("active_customers"), F.col("cohort_customers")))
            .orderBy("cohort_month", "months_since_first"))
