"""Shares, rollups and breakdowns behind the dashboard's charts and findings.

All of these aggregate lines first and then work on the grouped rows, whose
count is bounded by the number of labels (channels, categories, bands), so
the windows over them are cheap single-partition steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..functions.numeric import decimal_mean, money, pct, pct_change, ratio

def _all() -> Window:
    return Window.partitionBy()


def annual_summary(df: DataFrame) -> DataFrame:
    """Revenue and orders per stored year, with growth over the previous year present."""
    agg = df.groupBy("Order_Year").agg(F.sum("Sales_Amount").alias("_rev"),
                                       F.countDistinct("Order_ID").alias("orders_count"))
    w = Window.partitionBy(F.col("Order_Year").isNull()).orderBy("Order_Year")
    known = F.col("Order_Year").isNotNull()
    prev = agg.withColumns({
        "prev_year": F.when(known, F.lag("Order_Year").over(w)),
        "_prev_rev": F.when(known, F.lag("_rev").over(w)),
    })
    return prev.select(
        "Order_Year", money("_rev").alias("revenue"), "orders_count", "prev_year",
        pct_change("_rev", "_prev_rev", 1).alias("revenue_growth_pct"),
    ).orderBy(F.col("Order_Year").asc_nulls_last())


def seasonal_profile(df: DataFrame) -> DataFrame:
    agg = df.groupBy(F.quarter("Order_Date").alias("Order_Quarter")).agg(
        F.sum("Sales_Amount").alias("_rev"),
        F.countDistinct("Transaction_ID").alias("transaction_count"),
        F.count(F.lit(1)).alias("lines"))
    return agg.select("Order_Quarter", money("_rev").alias("revenue"),
                      "transaction_count", "lines").orderBy(F.col("Order_Quarter").asc_nulls_last())


def share_of_total(df: DataFrame, keys, measure: str = "Sales_Amount") -> DataFrame:
    """Sum of ``measure`` per key and its share of the grand total, both rounded."""
    agg = df.groupBy(*keys).agg(F.sum(measure).alias("_v"))
    return agg.select(*keys, money("_v").alias("revenue"),
                      pct(F.col("_v"), F.sum("_v").over(_all())).alias("share_pct"),
                      "_v").orderBy(F.col("_v").desc(), *keys).drop("_v")


def category_share(df: DataFrame) -> DataFrame:
    return share_of_total(df, ["Product_Category"])


def subcategory_share(df: DataFrame) -> DataFrame:
    """Revenue per category and subcategory and its share of the category's, both rounded."""
    agg = df.groupBy("Product_Category", "Product_Subcategory").agg(F.sum("Sales_Amount").alias("_v"))
    within = F.sum("_v").over(Window.partitionBy("Product_Category"))
    return agg.select("Product_Category", "Product_Subcategory", money("_v").alias("revenue"),
                      pct(F.col("_v"), within).alias("share_pct")
                      ).orderBy("Product_Category", "Product_Subcategory")


def country_rollup(df: DataFrame) -> DataFrame:
    """Region, country and grand-total revenue, each with its share; no lines give a total of 0.

    Sums add up, so the upper levels come from the few region rows.
    """
    regions = df.groupBy("Country", "Region").agg(F.sum("Sales_Amount").alias("_rev"))
    nothing = F.lit(None).cast("string")
    agg = (regions.withColumn("_gid", F.lit(0))
           .unionByName(regions.groupBy("Country").agg(F.sum("_rev").alias("_rev"))
                        .withColumns({"Region": nothing, "_gid": F.lit(1)}))
           .unionByName(regions.agg(F.sum("_rev").alias("_rev"))
                        .withColumns({"Country": nothing, "Region": nothing, "_gid": F.lit(3)})))
    level = F.when(F.col("_gid") == 0, "region").when(F.col("_gid") == 1, "country").otherwise("total")
    total = F.max(F.when(F.col("_gid") == 3, F.col("_rev"))).over(_all())
    return agg.select(level.alias("level"), "Country", "Region",
                      money(F.coalesce(F.col("_rev"), F.lit(0))).alias("revenue"),
                      pct(F.coalesce(F.col("_rev"), F.lit(0)), total).alias("share_pct"),
                      "_gid").orderBy(F.col("_gid").desc(), F.col("Country").asc_nulls_last(),
                                      F.col("Region").asc_nulls_last()).drop("_gid")


def segment_share(df: DataFrame) -> DataFrame:
    """Segment revenue share and share of all distinct customers.

    The customer denominator is a separate one-row distinct count: segment
    customer counts overlap and cannot be summed.
    """
    agg = df.groupBy("Customer_Segment").agg(F.sum("Sales_Amount").alias("_rev"),
                                             F.countDistinct("Customer_ID").alias("customer_count"))
    total = df.agg(F.countDistinct("Customer_ID").alias("_all_customers"))
    return agg.crossJoin(F.broadcast(total)).select(
        "Customer_Segment", money("_rev").alias("revenue"),
        pct(F.col("_rev"), F.sum("_rev").over(_all())).alias("revenue_share_pct"),
        "customer_count", pct("customer_count", "_all_customers").alias("customer_share_pct"),
        "_rev").orderBy(F.col("_rev").desc(), "Customer_Segment").drop("_rev")


def age_cohort_share(df: DataFrame) -> DataFrame:
    agg = df.groupBy("Age_Group").agg(F.sum("Sales_Amount").alias("_rev"),
                                      F.countDistinct("Customer_ID").alias("customer_count"))
    return agg.select("Age_Group", money("_rev").alias("revenue"), "customer_count",
                      pct(F.col("_rev"), F.sum("_rev").over(_all())).alias("share_pct")
                      ).orderBy("Age_Group")


def order_economics(df: DataFrame) -> DataFrame:
    """Per channel and overall: orders, lines, revenue, AOV, order share, lines per order."""
    measures = (F.countDistinct("Order_ID").alias("orders_count"), F.count(F.lit(1)).alias("lines"),
                F.sum("Sales_Amount").alias("_rev"))
    overall = df.agg(*measures).withColumns({"Sales_Channel": F.lit(None).cast("string"), "_gid": F.lit(1)})
    agg = df.groupBy("Sales_Channel").agg(*measures).withColumn("_gid", F.lit(0)).unionByName(overall)
    all_orders = F.max(F.when(F.col("_gid") == 1, F.col("orders_count"))).over(_all())
    rev = F.coalesce(F.col("_rev"), F.lit(0))
    return agg.select(
        F.when(F.col("_gid") == 0, "channel").otherwise("all").alias("level"),
        "Sales_Channel", "orders_count", "lines", money(rev).alias("revenue"),
        ratio(rev, "orders_count").alias("aov"),
        pct("orders_count", all_orders).alias("order_share_pct"),
        ratio("lines", "orders_count").alias("lines_per_order"),
        "_gid").orderBy(F.col("_gid").desc(), F.col("Sales_Channel").asc_nulls_last()).drop("_gid")


def delivery_speed_share(df: DataFrame) -> DataFrame:
    agg = df.groupBy("Delivery_Speed_Category").agg(F.count(F.lit(1)).alias("lines"))
    return agg.select("Delivery_Speed_Category", "lines",
                      pct(F.col("lines"), F.sum("lines").over(_all())).alias("share_pct")
                      ).orderBy("Delivery_Speed_Category")


def _label_value(col: str):
    """The cleaned value a label group is matched against."""
    if col == "Payment_Method":
        return text.report_payment(col)
    if col == "Return_Reason":
        return F.coalesce(F.col(col), F.lit("Not Stated"))
    if col == "Product_Name":
        return F.coalesce(F.col(col), F.lit("Unlabeled Item"))
    if col == "Product_Category":
        return text.title_case(col)
    if col == "Region":
        return text.standard_region(col)
    return F.col(col).cast("string")


def label_group_totals(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Lines, revenue and revenue share of named label groups.

    ``lines`` are deduplicated raw lines. ``groups`` is configuration, a few
    labels for each group, so it is read into the plan: each column that a group
    names gets a lookup from label to groups. A line looks up its own labels,
    counts once for every group found, and once for the total.
    """
    rows = groups.select("group_name", "column_name", "label").distinct().collect()
    names = sorted({r.group_name for r in rows})
    lookups: dict[str, dict[str, list[int]]] = {}
    for r in rows:
        if r.column_name in lines.columns:
            lookups.setdefault(r.column_name, {}).setdefault(r.label, []).append(names.index(r.group_name))
    everything = F.array(F.lit(-1))
    found = [everything]
    for column, labels in lookups.items():
        groups_of = F.create_map(*[x for label, own in labels.items()
                                   for x in (F.lit(label), F.array(*map(F.lit, own)))])
        found.append(F.coalesce(F.try_element_at(groups_of, _label_value(column)), F.array().cast("array<int>")))
    totals = (lines.select("Sales_Amount", F.explode(F.array_distinct(F.concat(*found))).alias("_group"))
              .groupBy("_group").agg(F.count("*").alias("_lines"), F.sum("Sales_Amount").alias("_rev")))
    revenue = totals.where("_group = -1").agg(F.sum("_rev").alias("_total"))  # one row, also without lines
    listed = lines.sparkSession.createDataFrame(list(enumerate(names)), "_group int, group_name string")
    rev = F.coalesce(F.col("_rev"), F.lit(0))
    return listed.join(totals, "_group", "left").crossJoin(F.broadcast(revenue)).select(
        "group_name", F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines"),
        money(rev).alias("revenue"), pct(rev, F.col("_total")).alias("share_of_revenue_pct"),
    ).orderBy("group_name")


def top_regions(regional: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` country/region pairs by revenue, labelled ``Country — Region``."""
    order = [F.col("revenue").desc(), F.col("Country").asc_nulls_last(), F.col("Region").asc_nulls_last()]
    top = regional.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.concat(F.col("Country"), F.lit(" — "), F.col("Region")).alias("label"),
        "Country", "Region", "revenue").orderBy("rank")


# Display order of the age bands; other bands sort after them.
AGE_ORDER = ("<25", "25-34", "35-49", "50+")


def demographic_matrix(demographics: DataFrame) -> DataFrame:
    """Revenue for every age band x gender pair present, zero-filled.

    Both sides of the pairing are label domains (a handful of bands and
    genders), derived from the grouped demographics rows, never from lines.
    """
    ages = demographics.select("Age_Group").distinct()
    genders = demographics.select("Customer_Gender").distinct()
    grid = ages.crossJoin(genders)
    cells = demographics.select("Age_Group", "Customer_Gender", "revenue")
    out = grid.join(cells, ["Age_Group", "Customer_Gender"], "left")
    pos = F.array_position(F.array(*[F.lit(a) for a in AGE_ORDER]), F.col("Age_Group"))
    age_order = F.when(pos > 0, pos).otherwise(len(AGE_ORDER) + 1).cast("int")
    return out.select("Age_Group", "Customer_Gender", age_order.alias("age_order"),
                      F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
                      ).orderBy("age_order", "Age_Group", "Customer_Gender")


def revenue_shares(channels: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """Pie-chart shares of channel revenue, payment transactions and return counts."""
    parts = [
        channels.select(F.lit("channel_revenue").alias("chart"), F.col("Sales_Channel").alias("label"),
                        F.col("revenue").cast("double").alias("value")),
        payments.select(F.lit("payment_transactions").alias("chart"), F.col("Payment_Method").alias("label"),
                        F.col("transaction_count").cast("double").alias("value")),
        returns.select(F.lit("returns").alias("chart"), F.col("Return_Reason").alias("label"),
                       F.col("return_count").cast("double").alias("value")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    total = F.sum("value").over(Window.partitionBy("chart"))
    return u.select("chart", "label", "value",
                    F.when(total == 0, F.lit(0.0)).otherwise(F.col("value") / total * 100).alias("share_pct")
                    ).orderBy("chart", F.col("value").desc(), "label")


def weekday_daypart_revenue(df: DataFrame) -> DataFrame:
    agg = df.groupBy("Day_Name", "Day_Part").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("Order_ID").alias("orders_count"),
        F.sum("Sales_Amount").alias("_rev"))
    return agg.select("Day_Name", "Day_Part", "lines", "orders_count",
                      money("_rev").alias("revenue"),
                      ratio("_rev", "lines").alias("avg_line_value")).orderBy("Day_Name", "Day_Part")


def stock_status_summary(df: DataFrame) -> DataFrame:
    agg = df.groupBy("Product_Category", "Stock_Status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("long").alias("units_sold"),
        F.sum("Sales_Amount").alias("_rev"))
    return agg.select("Product_Category", "Stock_Status", "lines", "units_sold",
                      money("_rev").alias("revenue")).orderBy("Product_Category", "Stock_Status")


def rating_class_by_category(df: DataFrame) -> DataFrame:
    agg = df.groupBy("Product_Category", "Rating_Class").agg(F.count(F.lit(1)).alias("lines"))
    within = F.sum("lines").over(Window.partitionBy("Product_Category"))
    return agg.select("Product_Category", "Rating_Class", "lines",
                      pct(F.col("lines"), within).alias("share_pct")
                      ).orderBy("Product_Category", "Rating_Class")


def discount_effect(df: DataFrame) -> DataFrame:
    agg = df.groupBy("Product_Category", "Has_Discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Sales_Amount").alias("_rev"),
        F.sum("Profit").alias("_prof"),
        decimal_mean("Discount_Percentage").alias("avg_discount_pct"))
    return agg.select("Product_Category", "Has_Discount", "lines",
                      money("_rev").alias("revenue"), money("_prof").alias("profit"),
                      pct(F.col("_prof"), F.col("_rev")).alias("profit_margin_pct"),
                      "avg_discount_pct").orderBy("Product_Category", "Has_Discount")


def promotion_code_usage(df: DataFrame) -> DataFrame:
    agg = df.groupBy("Promotion_Code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("Order_ID").alias("orders_count"),
        F.sum("Sales_Amount").alias("_rev"),
        F.sum("Profit").alias("_prof"),
        F.sum("Has_Discount").cast("long").alias("discounted_lines"))
    return agg.select("Promotion_Code", "lines", "orders_count", money("_rev").alias("revenue"),
                      pct(F.col("_prof"), F.col("_rev")).alias("profit_margin_pct"),
                      "discounted_lines", "_rev").orderBy(F.col("_rev").desc(), "Promotion_Code").drop("_rev")


def delivery_return_link(df: DataFrame) -> DataFrame:
    returned = F.col("Is_Returned") == 1
    agg = df.groupBy("Delivery_Speed_Category", "Shipping_Method").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(returned).alias("returned_lines"),
        F.count_if(returned & (F.col("Return_Reason") == "Late Delivery")).alias("late_delivery_returns"))
    return agg.select("Delivery_Speed_Category", "Shipping_Method", "lines", "returned_lines",
                      pct("returned_lines", "lines").alias("return_rate_pct"),
                      "late_delivery_returns").orderBy("Delivery_Speed_Category", "Shipping_Method")


def late_arrival_profile(loaded: DataFrame) -> DataFrame:
    """Lines per feed and lateness band (arrival date minus sale date), with the worst lateness.

    ``loaded`` are parsed file lines; the feed is the ``feedNN`` prefix of
    the file's last path segment.
    """
    feed = F.regexp_extract(F.col("file_name"), r"(?:^|/)(feed[0-9]{2})[^/]*$", 1)
    late = F.datediff(F.to_date(F.col("received_at")), F.col("Order_Date"))
    band = (F.when(late < 0, "early").when(late <= 1, "on_time")
            .when(late <= 9, "late").when(late >= 10, "very_late"))
    x = loaded.select(feed.alias("feed"), late.alias("_late"), band.alias("band"))
    return (x.filter(F.col("band").isNotNull())
            .groupBy("feed", "band").agg(F.count(F.lit(1)).alias("line_count"),
                                         F.max("_late").cast("int").alias("max_lateness_days"))
            .orderBy("feed", "band"))
