"""Approximate aggregates stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from saleslens import jobs
from saleslens.functions.calendar import year_month

from .conftest import data_dir


def test_monthly_customers_within_ten_percent(spark):
    d = data_dir("sf0.01")
    got = {r.Year_Month: (r.customers_approx, r.lines) for r in jobs.approx_monthly_customers(spark, d).collect()}
    exact = (jobs.dedup_lines(spark, d).withColumn("Year_Month", year_month()).groupBy("Year_Month")
             .agg(F.countDistinct("Customer_ID").alias("c"), F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        est, lines = got[r.Year_Month]
        assert lines == r.n
        assert abs(est - r.c) <= 0.1 * r.c
        assert (est == 0) == (r.c == 0)


def test_order_value_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    values = (jobs.dedup_lines(spark, d).groupBy("Sales_Channel", "Order_ID")
              .agg(F.sum("Sales_Amount").cast("double").alias("v")).toPandas())
    for r in jobs.approx_order_value_quantiles(spark, d).collect():
        vs = sorted(values[values.Sales_Channel == r.Sales_Channel].v) if r.Sales_Channel else []
        n = len(vs)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= 0.005 * n + 1


def test_top_products_bounds(spark):
    d = data_dir("sf0.01")
    lines = jobs.dedup_lines(spark, d)
    n = lines.count()
    exact = {r.Product_ID: r["count"] for r in lines.groupBy("Product_ID").count().collect()}
    got = {r.Product_ID: r.est_lines for r in jobs.approx_top_products(spark, d).collect()}
    for p, f in exact.items():
        if f > 0.01 * n:
            assert p in got
        if f < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
