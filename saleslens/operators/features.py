"""Derived per-line columns.

Each feature is a column expression added with ``withColumns``; Catalyst
collapses the projections into one, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.numeric import round_ratio

MONEY = "decimal(18,2)"

# Age bands (inclusive lower bounds) and their labels.
AGE_BANDS = ("<25", "25-34", "35-49", "50+")


def profit_margin_pct(profit="Profit", sales="Sales_Amount") -> Column:
    return round_ratio(profit, sales, 2, 100).cast(MONEY)


def unit_cost(cost="Cost_Amount", quantity="Quantity") -> Column:
    q = F.col(quantity)
    return F.when(q > 0, round_ratio(cost, q, 2).cast(MONEY))


def discount_amount(price="Unit_Price", quantity="Quantity", sales="Sales_Amount") -> Column:
    return (F.col(price) * F.col(quantity) - F.col(sales)).cast(MONEY)


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (null counts as not holding)."""
    return F.when(condition, 1).otherwise(0)


def age_group(age="Customer_Age") -> Column:
    a = F.col(age)
    return (F.when(a < 25, "<25").when(a.between(25, 34), "25-34")
            .when(a.between(35, 49), "35-49").when(a >= 50, "50+").otherwise("Unknown"))


def delivery_speed(days="Delivery_Days") -> Column:
    d = F.col(days)
    return (F.when(d <= 1, "Next Day / Express").when(d.between(2, 4), "Standard")
            .when(d >= 5, "Delayed").otherwise("Unknown"))


def stock_status(level="Inventory_Level") -> Column:
    return F.when(F.col(level) < 30, "Low Stock").otherwise("Adequate")


def rating_class(rating="Customer_Rating") -> Column:
    r = F.col(rating)
    return (F.when(r >= 4, "Positive").when(r == 3, "Neutral")
            .when(r <= 2, "Negative").otherwise("No Review"))


def is_returned(flag_col="Return_Flag") -> Column:
    return flag(F.col(flag_col) == "Yes")


def financial_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "Profit_Margin_Pct": profit_margin_pct(),
        "Unit_Cost": unit_cost(),
        "Discount_Amount": discount_amount(),
        "Has_Discount": flag(F.col("Discount_Percentage") > 0),
        "Is_Profitable": flag(F.col("Profit") > 0),
    })


def calendar_features(df: DataFrame) -> DataFrame:
    out = df.withColumns({
        "Order_Month": F.month("Order_Date"),
        "Order_Quarter": F.quarter("Order_Date"),
        "Day_Name": cal.day_name(),
        "Is_Weekend": cal.is_weekend(),
        "Order_Hour": cal.order_hour(),
    })
    return out.withColumns({
        "Day_Part": cal.day_part("Order_Hour"),
        "Year_Month": cal.year_month(),
    })


def profile_features(df: DataFrame) -> DataFrame:
    """Bands and classes; expects median-filled age, days, rating and inventory."""
    return df.withColumns({
        "Age_Group": age_group(),
        "Is_Returned": is_returned(),
        "Delivery_Speed_Category": delivery_speed(),
        "Stock_Status": stock_status(),
        "Is_Rated": flag(F.col("Customer_Rating").isNotNull()),
        "Rating_Class": rating_class(),
    })
