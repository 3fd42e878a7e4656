"""Hand-built rows at every band edge, rounding edge and label variant."""

import datetime
import decimal

from pyspark.sql import functions as F

from saleslens.functions import calendar as cal
from saleslens.functions import numeric, text
from saleslens.operators import clean, features, reports

D = decimal.Decimal


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_title_case_only_spaces_start_words(spark):
    df = one_col(spark, [" north-EAST ", "a\tb c", "ÎLE-de-france", None, "  x  y "], "string")
    got = [r[0] for r in df.select(text.title_case("v")).collect()]
    assert got == ["North-east", "A\tb C", "Île-de-france", None, "X  Y"]


def test_region_aliases_then_title_case(spark):
    df = one_col(spark, ["NRW", "north east", "North Rhine-Westphalia", " hesse"], "string")
    got = [r[0] for r in df.select(text.standard_region("v")).collect()]
    assert got == ["North Rhine-westphalia", "Northeast", "North Rhine-westphalia", "Hesse"]


def test_gender_and_payment_labels(spark):
    g = one_col(spark, ["FEMALE", " male ", "non binary", "NON-BINARY", None], "string")
    assert [r[0] for r in g.select(text.standard_gender("v")).collect()] == [
        "Female", "Male", "Non-binary", "Non-binary", None]
    nbsp = "gift\u00a0card"  # a no-break space does not start a word
    p = one_col(spark, ["DebitCard", "bank  transfer", " CASH ", "upi", nbsp, None], "string")
    assert [r[0] for r in p.select(text.standard_payment("v")).collect()] == [
        "Debit Card", "Bank  Transfer", "Cash", "Upi", "Gift card", None]
    assert [r[0] for r in p.select(text.report_payment("v")).collect()] == [
        "Debit Card", "Bank Transfer", "Cash", "UPI", "Gift card", "Other"]


def test_round_half_away_from_zero(spark):
    rows = [(D("0.125"), D("1")), (D("2.675"), D("1")), (D("-1.005"), D("1")), (D("1"), D("3")),
            (D("5"), D("0")), (None, D("1"))]
    df = spark.createDataFrame(rows, "n decimal(18,3), d decimal(18,2)")
    got = [r[0] for r in df.select(numeric.round_ratio("n", "d", 2).cast("double")).collect()]
    assert got == [0.13, 2.68, -1.01, 0.33, None, None]
    pc = spark.createDataFrame([(D("110"), D("100")), (D("90"), D("-100")), (D("1"), D("0"))],
                               "c decimal(18,2), p decimal(18,2)")
    assert [r[0] for r in pc.select(numeric.pct_change("c", "p")).collect()] == [10.0, 190.0, None]


def test_band_edges(spark):
    ages = one_col(spark, [24, 25, 34, 35, 49, 50, None], "int").withColumnRenamed("v", "Customer_Age")
    assert [r[0] for r in ages.select(features.age_group()).collect()] == [
        "<25", "25-34", "25-34", "35-49", "35-49", "50+", "Unknown"]
    days = one_col(spark, [-1, 1, 2, 4, 5, None], "int").withColumnRenamed("v", "Delivery_Days")
    assert [r[0] for r in days.select(features.delivery_speed()).collect()] == [
        "Next Day / Express", "Next Day / Express", "Standard", "Standard", "Delayed", "Unknown"]
    stock = one_col(spark, [29, 30, None], "int").withColumnRenamed("v", "Inventory_Level")
    assert [r[0] for r in stock.select(features.stock_status()).collect()] == ["Low Stock", "Adequate", "Adequate"]
    ratings = one_col(spark, [4.0, 3.0, 3.5, 2.0, None], "double").withColumnRenamed("v", "Customer_Rating")
    assert [r[0] for r in ratings.select(features.rating_class()).collect()] == [
        "Positive", "Neutral", "No Review", "Negative", "No Review"]


def test_time_of_day_and_day_part(spark):
    times = one_col(spark, ["05:59:59", "06:00:00", "11:59:59", "12:00:00", "16:59:59", "17:00:00",
                            "21:59:59", "22:00:00", "7:05", "31:4:00", "24:00:00", None], "string")
    out = times.select(cal.order_hour("v").alias("h")).select("h", cal.day_part("h").alias("p")).collect()
    assert [r.h for r in out] == [5, 6, 11, 12, 16, 17, 21, 22, None, None, None, None]
    assert [r.p for r in out] == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening",
                                  "Evening", "Night", "Night", "Night", "Night", "Night"]


def test_weekend_and_year_month(spark):
    df = spark.createDataFrame([(datetime.date(2024, 3, 2), 2024), (datetime.date(2024, 3, 4), 2024),
                                (None, 2024), (datetime.date(2024, 3, 3), None)],
                               "Order_Date date, Order_Year int")
    got = df.select(cal.is_weekend().alias("w"), cal.year_month().alias("ym")).collect()
    assert [(r.w, r.ym) for r in got] == [(1, "2024-03"), (0, "2024-03"), (0, None), (1, None)]


def test_median_fill_truncates_and_keeps_all_null_columns(spark):
    rows = [(39, None), (40, None), (None, None)]
    df = spark.createDataFrame(rows, "Customer_Age int, Inventory_Level int")
    out = clean.fill_medians(df, ("Customer_Age", "Inventory_Level")).collect()
    assert [r.Customer_Age for r in out] == [39, 40, 39]
    assert [r.Inventory_Level for r in out] == [None, None, None]


def test_margin_is_null_on_zero_sales_and_reports_give_zero(spark):
    rows = [("T1", "O1", "C1", D("0.00"), D("5.00"), D("1.00"), 1, "Electronics", "No")]
    df = spark.createDataFrame(rows, "Transaction_ID string, Order_ID string, Customer_ID string, "
                                     "Sales_Amount decimal(18,2), Profit decimal(18,2), "
                                     "Cost_Amount decimal(18,2), Quantity int, Product_Category string, "
                                     "Return_Flag string")
    assert df.select(features.profit_margin_pct()).first()[0] is None
    lines = df.withColumns({"Is_Returned": F.lit(0)})
    r = reports.category_performance(lines).first()
    assert r.profit_margin_pct == 0.0 and r.return_rate_pct == 0.0
