"""Request validation, previous windows and per-request reports against direct filtering."""

import json

import pytest
from pyspark.sql import functions as F

from saleslens import jobs
from saleslens.operators import reports
from .conftest import data_dir

AGE, DAYS, RATING, STOCK = ("Customer_Age", "Delivery_Days", "Customer_Rating", "Inventory_Level")


def _months(ym):
    y, m = ym.split("-")
    return int(y) * 12 + int(m) - 1


def _label(i):
    return f"{i // 12:04d}-{i % 12 + 1:02d}"


def _direct_filter(lines, r, use_category=True, use_channel=True):
    out = lines
    if r.start_month or r.end_month:
        out = out.filter(F.col("Year_Month").isNotNull())
    if r.start_month:
        out = out.filter(F.col("Year_Month") >= r.start_month)
    if r.end_month:
        out = out.filter(F.col("Year_Month") <= r.end_month)
    if use_category and r.category:
        out = out.filter(F.col("Product_Category") == r.category)
    if use_channel and r.channel:
        out = out.filter(F.col("Sales_Channel") == r.channel)
    return out


def test_kpi_trends_basis_follows_window(spark):
    d = data_dir("sf0.01")
    trends = {r.request_id: r for r in jobs.request_kpi_trends(spark, d).collect()}
    prev = {r.request_id: r for r in jobs.request_kpis_with_previous(spark, d).collect()}
    assert trends.keys() == prev.keys()
    for rid, p in prev.items():
        assert trends[rid].basis == ("previous_period" if p.prev_start else "last_month")


def test_served_kpis_hold_the_previous_window(spark):
    d = data_dir("sf0.01")
    served = {r.request_id: json.loads(r.payload) for r in jobs.serve_report_requests(spark, d)
              .where("dataset = 'kpis' and status = 'ok'").collect()}
    want = {r.request_id: r for r in jobs.request_kpis_with_previous(spark, d).collect()}
    assert served.keys() == want.keys() and any(r.prev_start for r in want.values())
    for i, r in want.items():
        (kpis,) = served[i]
        assert kpis["total_revenue"] == r.total_revenue and len(kpis) == 15 + bool(r.prev_start)
        if r.prev_start:
            assert kpis["previous"] == {
                "total_revenue": r.prev_total_revenue, "total_profit": r.prev_total_profit,
                "total_orders": r.prev_total_orders, "total_customers": r.prev_total_customers,
                "range": [r.prev_start, r.prev_end]}
