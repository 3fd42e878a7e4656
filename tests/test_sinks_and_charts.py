"""Report export round trip, and chart helpers against their source reports."""

import os
import tempfile

import pytest

from saleslens import jobs
from saleslens.operators import insights, reports, trends
from .conftest import data_dir

ALL = ("Customer_Age", "Delivery_Days", "Customer_Rating", "Inventory_Level")


def test_kpi_series_follows_monthly_trend(spark):
    d = data_dir("sf0.01")
    monthly = [r for r in jobs.monthly_trend(spark, d).collect() if r.Year_Month is not None]
    monthly.sort(key=lambda r: r.Year_Month)
    s = jobs.kpi_series(spark, d).first()
    assert s.months == [r.Year_Month for r in monthly]
    assert s.revenue == [r.revenue or 0.0 for r in monthly]
    assert s.orders == [r.orders_count for r in monthly]
    assert s.customers == [r.customers_count for r in monthly]


def test_revenue_shares_add_up_per_chart(spark):
    rows = jobs.revenue_shares(spark, data_dir("odd")).collect()
    for chart in ("channel_revenue", "payment_transactions", "returns"):
        shares = [r.share_pct for r in rows if r.chart == chart]
        assert shares and abs(sum(shares) - 100.0) < 1e-6


def test_fulfillment_bundle_holds_the_three_tables(spark):
    d = data_dir("sf0.01")
    lines = jobs.lines(spark, d, "Delivery_Days")
    bundle = reports.fulfillment_summary(lines).first()
    for field, report in (("return_reasons", reports.return_reasons),
                          ("delivery_speed", reports.delivery_speed),
                          ("shipping_methods", reports.shipping_methods)):
        table = sorted(tuple(r) for r in report(lines).collect())
        listed = [tuple(r) for r in bundle[field]]
        assert listed == sorted(listed, key=lambda t: (t[0] is not None, t[0] or ""))
        assert sorted(listed) == table


def test_late_arrival_bands_brute_force(spark):
    d = data_dir("sf0.01")
    loaded = jobs.ingest_order_files(spark, d).select("file_name", "received_at", "Order_Date").collect()
    want = {}
    for r in loaded:
        feed = r.file_name.rsplit("/", 1)[-1][:6]
        late = (r.received_at.date() - r.Order_Date).days
        band = "early" if late < 0 else "on_time" if late <= 1 else "late" if late <= 9 else "very_late"
        n, worst = want.get((feed, band), (0, None))
        want[(feed, band)] = (n + 1, late if worst is None else max(worst, late))
    got = {(r.feed, r.band): (r.line_count, r.max_lateness_days)
           for r in jobs.late_arrival_profile(spark, d).collect()}
    assert got == want


def test_top_regions_and_matrix_follow_their_reports(spark):
    d = data_dir("sf0.01")
    lines = jobs.lines(spark, d, "Customer_Age")
    regional = reports.regional_performance(lines)
    top = insights.top_regions(regional).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(r.label == f"{r.Country} — {r.Region}" for r in top)
    demo = reports.customer_demographics(lines)
    matrix = insights.demographic_matrix(demo).collect()
    ages = {r.Age_Group for r in demo.collect()}
    genders = {r.Customer_Gender for r in demo.collect()}
    assert len(matrix) == len(ages) * len(genders)
    assert trends.month_domain(lines).count() > 0
