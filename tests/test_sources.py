"""CSV files read from storage, single filters, report column pruning."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from saleslens import jobs
from saleslens.plans import filters, prepare
from saleslens.sources import csv_files, tables

from .compare import rows_of_spark, same_rows
from .conftest import data_dir


def test_filter_validation():
    with pytest.raises(ValueError):
        filters.ReportFilter(start="2024-13")
    with pytest.raises(ValueError):
        filters.ReportFilter(start="2024-05", end="2024-02")
    f = filters.ReportFilter(start="", end="2024-02", category="  ", channel=" Online ")
    assert (f.start, f.end, f.category, f.channel) == (None, "2024-02", None, "Online")


def test_filtered_report_pushes_year_bounds_and_matches_views(spark):
    d = data_dir("sf0.01")
    path = tempfile.mkdtemp(prefix="saleslens-test-clean-")
    clean = prepare.write_clean_lines(spark, jobs.raw_lines(spark, d), os.path.join(path, "clean"))
    lines = tables.read_report_columns(spark, os.path.join(path, "clean"))
    from saleslens.operators.clean import normalize_labels
    lines = normalize_labels(lines)
    flt = filters.ReportFilter(start="2023-03", end="2024-02", category="Electronics")
    df = filters.filtered_report(lines, "channels", flt)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Order_Year" in plan or "Order_Year#" in plan.split("PartitionFilters:")[1]
    direct = jobs.lines(spark, d, "Customer_Age", "Delivery_Days", "Customer_Rating", "Inventory_Level").filter(
        (F.col("Year_Month") >= "2023-03") & (F.col("Year_Month") <= "2024-02")
        & (F.col("Product_Category") == "Electronics"))
    from saleslens.operators import reports
    assert same_rows(rows_of_spark(df), rows_of_spark(reports.channel_distribution(direct)))
    assert clean.count() > 0


def test_single_filter_period_comparison(spark):
    d = data_dir("sf0.01")
    lines = jobs.lines(spark, d)
    flt = filters.ReportFilter(start="2024-04", end="2024-06", channel="Online")
    w = filters.previous_window(lines, flt).first()
    assert (w.prev_start, w.prev_end) == ("2024-01", "2024-03")
    k = filters.kpis_with_previous(lines, flt).first()
    prev = lines.filter((F.col("Year_Month") >= "2024-01") & (F.col("Year_Month") <= "2024-03")
                        & (F.col("Sales_Channel") == "Online"))
    from saleslens.operators import reports
    direct = reports.kpi_summary(prev).first()
    assert (k.prev_total_revenue, k.prev_total_orders) == (direct.total_revenue, direct.total_orders)
    assert filters.kpi_trends(lines, flt).first().basis == "previous_period"


def test_one_file_is_numbered_across_many_splits(spark, tmp_path):
    lines = [["", "x" * (i % 90), f'{i},"é",\r'][i % 3] for i in range(5000)]
    (tmp_path / "large.csv").write_bytes(("\n".join(lines) + "\n").encode())
    (tmp_path / "small.csv").write_bytes("only\n\nthree".encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        read = csv_files.read_drop_files(spark, str(tmp_path))
        rows = read.collect()
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {name: [r.line for r in sorted(rows, key=lambda r: r.line_no) if r.file_name.endswith(name)]
           for name in ("large.csv", "small.csv")}
    assert got == {"large.csv": lines, "small.csv": ["only", "", "three"]}
    assert sorted(r.line_no for r in rows if r.file_name.endswith("large.csv")) == list(range(1, 5001))
