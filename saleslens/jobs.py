"""Named jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the source tables as
``<name>.parquet``.  Every job reads the raw tables and does all of its own
work lazily, returning a DataFrame; nothing is collected.  Each job asks the
preparation only for the median fills it needs, so unneeded aggregates are
never planned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import calendar as cal
from .operators import (approx, baskets, clean, features, forecast, insights, labels, model, profile, promotions, quality,
                        reports, segments, sequence, targets, trends)
from .plans import dashboard, export, file_load, merge, prepare, refresh, restated
from .plans import requests as requests_plan
from .schema import ORDER_LINE_COLUMNS
from .session import checkpoint_dir
from .sources import csv_drops, report_store, tables

ID = "Transaction_ID"
AGE, DAYS, RATING, STOCK = clean.MEDIAN_COLUMNS


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales lines as stored."""
    return tables.read_order_lines(spark, data_dir)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines with exact repeats kept once."""
    return clean.drop_duplicate_rows(raw_lines(spark, data_dir))


def lines(spark: SparkSession, data_dir: str, *medians: str) -> DataFrame:
    """Clean report lines with only the given median fills."""
    return prepare.report_lines(raw_lines(spark, data_dir), medians)


def sequenced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated lines with their month label and per-customer purchase numbering."""
    raw = raw_lines(spark, data_dir)
    deduped = sequence.deduplicate_by_customer_time(raw)
    return sequence.customer_order_sequence(deduped.withColumn("Year_Month", cal.year_month()))


# -- cleaning -----------------------------------------------------------------

def drop_duplicate_rows(spark, data_dir):
    """Raw lines with exact repeats kept once (the first cleaning step)."""
    return dedup_lines(spark, data_dir)


def fill_constants(spark, data_dir):
    """Text gaps replaced by visible placeholders, so reports keep those lines under a label."""
    return clean.fill_constants(dedup_lines(spark, data_dir)).select(ID, *clean.FILL_CONSTANTS)


def column_medians(spark, data_dir):
    """Exact medians of age, delivery days, rating and inventory over deduplicated lines."""
    return clean.column_medians(dedup_lines(spark, data_dir))


def fill_medians(spark, data_dir):
    """Numeric gaps filled with each column's own median (integers truncated)."""
    return clean.fill_medians(dedup_lines(spark, data_dir)).select(ID, *clean.MEDIAN_COLUMNS)


def title_case_labels(spark, data_dir):
    """City, category and status trimmed and title-cased so case variants merge."""
    return clean.title_case_labels(dedup_lines(spark, data_dir)).select(ID, *clean.TITLE_CASE_COLUMNS)


def standardize_gender(spark, data_dir):
    """Gender labels reduced to one spelling per gender."""
    return clean.standardize_gender(dedup_lines(spark, data_dir)).select(ID, "Customer_Gender")


def standardize_region(spark, data_dir):
    """Region labels title-cased with known abbreviations expanded."""
    return clean.standardize_region(dedup_lines(spark, data_dir)).select(ID, "Region")


def standardize_payment(spark, data_dir):
    """Payment labels mapped to canonical names as the preparation stores them."""
    return clean.standardize_payment(dedup_lines(spark, data_dir)).select(ID, "Payment_Method")


def normalize_labels(spark, data_dir):
    """The payment label every report groups by: placeholder, collapsed spaces, brand casing."""
    return clean.normalize_labels(dedup_lines(spark, data_dir)).select(ID, "Payment_Method")


# -- derived columns -------------------------------------------------------------

def financial_features(spark, data_dir):
    """Per-line margin, unit cost, discount amount and discount/profit flags."""
    return features.financial_features(dedup_lines(spark, data_dir)).select(
        ID, "Profit_Margin_Pct", "Unit_Cost", "Discount_Amount", "Has_Discount", "Is_Profitable")


def calendar_features(spark, data_dir):
    """Per-line month, quarter, weekday, weekend flag, hour, part of day and month label."""
    return features.calendar_features(dedup_lines(spark, data_dir)).select(
        ID, "Order_Month", "Order_Quarter", "Day_Name", "Is_Weekend", "Order_Hour", "Day_Part",
        "Year_Month")


def customer_order_sequence(spark, data_dir):
    """Each customer's lines numbered in purchase order, first purchase flagged."""
    return sequenced_lines(spark, data_dir).select(
        ID, "Customer_ID", "Customer_Order_Sequence", "Is_First_Purchase")


def profile_features(spark, data_dir):
    """Per-line age band, return flag, delivery speed, stock status and rating class."""
    filled = clean.fill_medians(dedup_lines(spark, data_dir))
    return features.profile_features(filled).select(
        ID, "Age_Group", "Is_Returned", "Delivery_Speed_Category", "Stock_Status", "Is_Rated",
        "Rating_Class")


def prepare_clean_lines(spark, data_dir):
    """The full clean line table: deduplicated, filled, standardised, 19 features."""
    raw = raw_lines(spark, data_dir)
    written = prepare.write_clean_lines(spark, raw, _work_dir(spark, "clean-lines"))
    return written.select(*prepare.prepare_clean_lines(raw).columns)


# -- profiling --------------------------------------------------------------------

def schema_profile(spark, data_dir):
    """Position, name and type of every raw column."""
    return profile.schema_profile(spark, raw_lines(spark, data_dir))


def preview_lines(spark, data_dir):
    """The first ten raw lines in a stable order, for a quick look."""
    return profile.preview(raw_lines(spark, data_dir), 10)


def row_count(spark, data_dir):
    """Number of raw lines as loaded, repeats included."""
    return profile.row_count(raw_lines(spark, data_dir))


def null_counts(spark, data_dir):
    """Missing values per raw column before cleaning."""
    return profile.null_counts(raw_lines(spark, data_dir))


def null_percentages(spark, data_dir):
    """Missing-value shares after deduplication and after gap filling."""
    return profile.stage_null_percentages(raw_lines(spark, data_dir))


def duplicate_count(spark, data_dir):
    """How many raw rows repeat another row exactly."""
    return profile.duplicate_count(raw_lines(spark, data_dir))


def value_counts(spark, data_dir):
    """Frequency of each raw gender and payment label, to expose spelling variants."""
    return profile.value_counts(raw_lines(spark, data_dir), ("Customer_Gender", "Payment_Method"))


def numeric_summary(spark, data_dir):
    """Count, mean, spread, extremes and quartiles of customer age."""
    return profile.numeric_summary(raw_lines(spark, data_dir), "Customer_Age")


def distribution_shape(spark, data_dir):
    """Skewness and excess kurtosis of customer age (is a median fill sensible?)."""
    return profile.distribution_shape(raw_lines(spark, data_dir), "Customer_Age")


# -- dashboard reports --------------------------------------------------------------

def kpi_summary(spark, data_dir):
    """Headline business figures: revenue, profit, orders, customers, rates and averages."""
    return reports.kpi_summary(lines(spark, data_dir, RATING, DAYS))


def monthly_trend(spark, data_dir):
    """Revenue, profit, orders, customers, units, rating and margin per month with sales."""
    return reports.monthly_trend(lines(spark, data_dir, RATING))


def category_performance(spark, data_dir):
    """Revenue, profit, units, orders, return rate and margin per category."""
    return reports.category_performance(lines(spark, data_dir))


def subcategory_performance(spark, data_dir):
    """Revenue, profit, units, mean unit price and margin per subcategory."""
    return reports.subcategory_performance(lines(spark, data_dir))


def regional_performance(spark, data_dir):
    """Revenue, profit, orders, customers, margin and order value per region."""
    return reports.regional_performance(lines(spark, data_dir))


def channel_distribution(spark, data_dir):
    """Revenue, profit, orders, delivery time, margin and revenue share per channel."""
    return reports.channel_distribution(lines(spark, data_dir, DAYS))


def customer_segments(spark, data_dir):
    """Customers, orders, revenue, profit, margin and order value per segment."""
    return reports.customer_segments(lines(spark, data_dir))


def customer_demographics(spark, data_dir):
    """Customers, revenue and rating per age band and gender."""
    return reports.customer_demographics(lines(spark, data_dir, AGE, RATING))


def payment_methods(spark, data_dir):
    """Transactions, revenue and transaction share per payment method."""
    return reports.payment_methods(lines(spark, data_dir))


def top_products(spark, data_dir):
    """The ten highest-revenue products with profit, units, rating and margin."""
    return reports.top_products(lines(spark, data_dir, RATING), 10)


def return_reasons(spark, data_dir):
    """Returned lines and their sales value per return reason."""
    return reports.return_reasons(lines(spark, data_dir))


def delivery_speed(spark, data_dir):
    """Lines and mean delivery days per delivery speed class."""
    return reports.delivery_speed(lines(spark, data_dir, DAYS))


def shipping_methods(spark, data_dir):
    """Lines, mean delivery days and revenue per shipping method."""
    return reports.shipping_methods(lines(spark, data_dir, DAYS))


def fulfillment_summary(spark, data_dir):
    """Return reasons, delivery speed and shipping tables bundled in one record."""
    return reports.fulfillment_summary(lines(spark, data_dir, DAYS))


# -- insights ---------------------------------------------------------------------------

def new_customers_monthly(spark, data_dir):
    """New versus returning customers per month, from first purchases."""
    return trends.new_customers_monthly(sequenced_lines(spark, data_dir))


def weekday_daypart_revenue(spark, data_dir):
    """Revenue and orders by weekday and part of day."""
    return insights.weekday_daypart_revenue(lines(spark, data_dir))


def stock_status_summary(spark, data_dir):
    """Sales volume by category and stock status at the time of sale."""
    return insights.stock_status_summary(lines(spark, data_dir, STOCK))


def rating_class_by_category(spark, data_dir):
    """Share of positive, neutral, negative and unreviewed lines per category."""
    return insights.rating_class_by_category(lines(spark, data_dir, RATING))


def discount_effect(spark, data_dir):
    """Discounted versus full-price lines per category: revenue, profit, margin."""
    return insights.discount_effect(lines(spark, data_dir))


def promotion_code_usage(spark, data_dir):
    """Use, revenue and margin of each promotion code."""
    return insights.promotion_code_usage(lines(spark, data_dir))


def annual_summary(spark, data_dir):
    """Revenue and orders per year with year-over-year growth."""
    return insights.annual_summary(lines(spark, data_dir))


def seasonal_profile(spark, data_dir):
    """Revenue and transactions per quarter, pooled across years."""
    return insights.seasonal_profile(lines(spark, data_dir))


def category_share(spark, data_dir):
    """Each category's share of total revenue."""
    return insights.category_share(lines(spark, data_dir))


def subcategory_share(spark, data_dir):
    """Each subcategory's share of its category's revenue."""
    return insights.subcategory_share(lines(spark, data_dir))


def country_rollup(spark, data_dir):
    """Revenue and share per region, per country and overall in one rollup."""
    return insights.country_rollup(lines(spark, data_dir))


def segment_share(spark, data_dir):
    """Each segment's share of revenue and of all customers."""
    return insights.segment_share(lines(spark, data_dir))


def age_cohort_share(spark, data_dir):
    """Revenue, customers and revenue share per age band."""
    return insights.age_cohort_share(lines(spark, data_dir, AGE))


def order_economics(spark, data_dir):
    """Order value, order share and lines per order per channel and overall."""
    return insights.order_economics(lines(spark, data_dir))


def delivery_speed_share(spark, data_dir):
    """Share of lines in each delivery speed class."""
    return insights.delivery_speed_share(lines(spark, data_dir, DAYS))


def delivery_return_link(spark, data_dir):
    """Return rates and late-delivery returns by speed class and shipping method."""
    return insights.delivery_return_link(lines(spark, data_dir, DAYS))


def label_group_totals(spark, data_dir):
    """Lines, revenue and revenue share of named label groups."""
    return insights.label_group_totals(dedup_lines(spark, data_dir),
                                       tables.read_label_groups(spark, data_dir))


def monthly_category_growth(spark, data_dir):
    """Category revenue per month with the change against its previous month."""
    return trends.monthly_category_growth(lines(spark, data_dir))


def month_over_month(spark, data_dir):
    """Change of revenue, profit, orders and customers between the last two months."""
    return trends.month_over_month(reports.monthly_trend(lines(spark, data_dir, RATING)))


def kpi_series(spark, data_dir):
    """Month-ordered revenue, profit, order and customer series for sparklines."""
    return trends.kpi_series(reports.monthly_trend(lines(spark, data_dir, RATING)))


def top_regions(spark, data_dir):
    """The ten highest-revenue country/region pairs, labelled for a bar chart."""
    return insights.top_regions(reports.regional_performance(lines(spark, data_dir)), 10)


def demographic_matrix(spark, data_dir):
    """Revenue for every age band and gender pair, zero-filled, in display order."""
    return insights.demographic_matrix(reports.customer_demographics(lines(spark, data_dir, AGE)))


def customer_cohort_retention(spark, data_dir):
    """Share of each first-purchase month's customers buying again 1, 2, ... months later."""
    return trends.customer_cohort_retention(lines(spark, data_dir))


def filter_domains(spark, data_dir):
    """The months, categories and channels the dashboard filters offer."""
    raw = raw_lines(spark, data_dir).withColumn("Year_Month", cal.year_month())  # repeated lines offer nothing new
    return trends.filter_domains(clean.title_case_labels(raw))


def trailing_months(spark, data_dir):
    """Month ranges behind the last 3, 6 and 12 months presets."""
    return trends.trailing_months(lines(spark, data_dir))


def revenue_shares(spark, data_dir):
    """Pie-chart shares of channel revenue, payment transactions and returns."""
    ls = lines(spark, data_dir)
    return insights.revenue_shares(reports.channel_distribution(ls), reports.payment_methods(ls),
                                   reports.return_reasons(ls))


def products_bought_together(spark, data_dir):
    """Every pair of products held by one order, with its orders and lift."""
    return baskets.products_bought_together(raw_lines(spark, data_dir))


def label_variants(spark, data_dir):
    """Different spellings of one label in each label column, with the one to keep."""
    return labels.label_variants(dedup_lines(spark, data_dir))


def revenue_forecast(spark, data_dir):
    """Monthly revenue per category: the last year against its forecast, and the coming year."""
    return forecast.revenue_forecast(lines(spark, data_dir))


def watch_metrics(spark, data_dir):
    """Five watched metrics per month against their targets."""
    return targets.watch_metrics(lines(spark, data_dir, RATING))


def promotion_attribution(spark, data_dir):
    """What each promotion's lines brought beyond comparable lines without one."""
    return promotions.promotion_attribution(dedup_lines(spark, data_dir))


def audit_sales_lines(spark, data_dir):
    """Sales lines that contradict themselves or each other, by rule and transaction."""
    return quality.audit_sales_lines(dedup_lines(spark, data_dir))


def unexplained_returns(spark, data_dir):
    """Returns of each category, product and store next to what its deliveries explain."""
    return quality.unexplained_returns(lines(spark, data_dir, DAYS))


def customer_segment_history(spark, data_dir):
    """The periods that each customer spent in a segment."""
    return segments.customer_segment_history(sequenced_lines(spark, data_dir))


# -- dashboard requests -----------------------------------------------------------------

def _requests(spark, data_dir):
    """The dashboard requests as stored."""
    return tables.read_report_requests(spark, data_dir)


def validate_report_requests(spark, data_dir):
    """Each dashboard request's status and its cleaned bounds and filters."""
    return requests_plan.validate_requests(_requests(spark, data_dir)).orderBy("request_id")


def request_kpis(spark, data_dir):
    """Headline figures for every valid KPI request under its filters."""
    return requests_plan.request_kpis(lines(spark, data_dir, RATING, DAYS), _requests(spark, data_dir))


def request_category_report(spark, data_dir):
    """Category table per valid request, ignoring its own category filter."""
    return requests_plan.request_category_report(lines(spark, data_dir), _requests(spark, data_dir))


def request_channel_report(spark, data_dir):
    """Channel table per valid request, ignoring its own channel filter."""
    return requests_plan.request_channel_report(lines(spark, data_dir, DAYS), _requests(spark, data_dir))


def request_previous_window(spark, data_dir):
    """The equally long month range before each request's selection."""
    return requests_plan.request_previous_window(lines(spark, data_dir), _requests(spark, data_dir))


def materialized_lines(spark, data_dir: str, *medians: str) -> DataFrame:
    """Clean report lines written once to the checkpoint folder.

    Jobs that read the lines in many branches (one per dataset or measure)
    use this so that the deduplication and median fill run once.  They are
    written as a table, of which each branch reads only its own columns.
    """
    found = lines(spark, data_dir, *medians)
    return _written(spark, found.select(*[c for c in tables.REPORT_COLUMNS if c in found.columns]), "report-lines")


def request_kpis_with_previous(spark, data_dir):
    """Current and previous-window totals for every valid KPI request."""
    return requests_plan.request_kpis_with_previous(materialized_lines(spark, data_dir),
                                                    _requests(spark, data_dir))


def request_kpi_trends(spark, data_dir):
    """Trend arrows per KPI request: against the previous window or last month."""
    return requests_plan.request_kpi_trends(materialized_lines(spark, data_dir, RATING),
                                            _requests(spark, data_dir))


def serve_report_requests(spark, data_dir):
    """Every request answered: status plus its dataset as a JSON array."""
    return requests_plan.serve_report_requests(materialized_lines(spark, data_dir, AGE, DAYS, RATING),
                                               _requests(spark, data_dir))


# -- file drops --------------------------------------------------------------------------

def _classified(spark, data_dir):
    """Every non-blank drop line with its header, fields and rejection reason."""
    return csv_drops.classify(tables.read_order_files(spark, data_dir))


def _loaded(spark, data_dir):
    """Drop lines that parse fully, typed as sales lines."""
    return csv_drops.loaded_lines(_classified(spark, data_dir))


def _written(spark, df, name: str):
    """Write a job's table under the checkpoint folder and return what was written."""
    path = _work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ingest_order_files(spark, data_dir):
    """Typed sales lines parsed from the CSV drops, fields matched by header, written as a table."""
    return _written(spark, _loaded(spark, data_dir), "loaded-lines")


def quarantine_order_files(spark, data_dir):
    """Drop lines that cannot be loaded, with the reason, written as a table."""
    return _written(spark, csv_drops.quarantine(_classified(spark, data_dir)), "quarantine")


def upsert_order_files(spark, data_dir):
    """The line table with file corrections merged, one row per transaction, written as a table."""
    return _written(spark, merge.upsert(raw_lines(spark, data_dir), ingest_order_files(spark, data_dir)), "merged-lines")


def correction_audit(spark, data_dir):
    """Status, return and rating values that file corrections changed."""
    return merge.correction_audit(raw_lines(spark, data_dir), _loaded(spark, data_dir))


def restated_months(spark, data_dir):
    """Each month's figures as known in that month and in every later one."""
    loaded = _loaded(spark, data_dir).select(ID, "received_at", "file_name", "line_no", *restated.SOLD)
    return restated.restated_months(raw_lines(spark, data_dir), _written(spark, loaded, "loaded-versions"),
                                    tables.read_order_files(spark, data_dir))


def late_arrival_profile(spark, data_dir):
    """How late each feed's lines arrive, by lateness band."""
    return insights.late_arrival_profile(_loaded(spark, data_dir))


# -- approximate aggregates -------------------------------------------------------------

def approx_monthly_customers(spark, data_dir):
    """Approximate distinct customers per month (HyperLogLog)."""
    return approx.approx_monthly_customers(dedup_lines(spark, data_dir))


def approx_order_value_quantiles(spark, data_dir):
    """Approximate median, 90th and 99th percentile order value per channel."""
    return approx.approx_order_value_quantiles(dedup_lines(spark, data_dir))


def approx_top_products(spark, data_dir):
    """Frequent products with estimated line counts, from mergeable summaries."""
    return approx.approx_top_products(dedup_lines(spark, data_dir))


# -- loading, refresh, export and scoring ------------------------------------------------

def _work_dir(spark, name: str) -> str:
    """A fresh folder for a job's tables under the session's checkpoint folder."""
    import uuid
    return os.path.join(checkpoint_dir(spark), "saleslens", f"{name}-{uuid.uuid4().hex}")


def restartable_file_load(spark, data_dir):
    """Load the drops commit by commit in arrival order; returns the commit log per file."""
    work = _work_dir(spark, "file-load")
    order_files = tables.read_order_files(spark, data_dir)
    file_load.load_files(spark, order_files, work, files_per_commit=500)
    return file_load.load_report(spark, work)


def incremental_clean_refresh(spark, data_dir, increments: int = 2):
    """Build the clean table from the sales lines, then merge the drops in arrival order.

    The drops are merged in ``increments`` slices of the arrival sequence;
    each refresh rebuilds only the customer buckets it touches.
    """
    refresher = refresh.CleanTableRefresher(spark, _work_dir(spark, "refresh"), buckets=16)
    refresher.build(raw_lines(spark, data_dir))
    order_files = tables.read_order_files(spark, data_dir)
    inventory = file_load.file_inventory(order_files)
    total = inventory.count()
    for i in range(1, increments + 1):
        arrived = inventory.filter(F.col("load_seq") * increments <= i * total)
        refresher.refresh_files(order_files.join(arrived.select("file_name"), "file_name", "left_semi"))
    return refresher.clean().drop("_bucket")


def repair_quarantined_lines(spark, data_dir):
    """Load the drops, then recover rejected lines whose values can be read in only one way."""
    work = _work_dir(spark, "file-load")
    order_files = tables.read_order_files(spark, data_dir)
    file_load.load_files(spark, order_files, work, files_per_commit=5000)
    file_load.repair_quarantine(spark, order_files, work)
    return file_load.repaired_table(spark, work).select("file_name", "line_no", "received_at", *ORDER_LINE_COLUMNS)


def refresh_dashboard(spark, data_dir, buckets: int = 16):
    """Merge the drops into the stored line tables and publish every report computed from them.

    ``buckets`` should grow with the lines, so that a bucket stays a few hundred megabytes.
    """
    refresher = refresh.CleanTableRefresher(spark, _work_dir(spark, "dashboard"), buckets)
    refresher.build(raw_lines(spark, data_dir), store_clean=False)
    board = dashboard.Dashboard(refresher)
    board.refresh(tables.read_order_files(spark, data_dir))
    return board.measures()


def export_dashboard_reports(spark, data_dir):
    """Write the eleven dashboard datasets as JSON; returns each dataset's path and record count."""
    out = _work_dir(spark, "dashboard")
    return export.export_dashboard(spark, lines(spark, data_dir, AGE, DAYS, RATING), out)


def load_stored_report(spark, data_dir, name: str = "category_performance"):
    """Export a dashboard dataset, then read it back by name with its declared schema."""
    out = _work_dir(spark, "dashboard")
    ls = lines(spark, data_dir, AGE, DAYS, RATING)
    export.export_dashboard(spark, ls, out, [name])
    return report_store.read_report(spark, out, name, export.report_schema(spark, ls, name))


def return_risk_model(spark, data_dir):
    """Train the return-risk model on most lines and score every line (held-out flag included)."""
    frame = model.model_frame(lines(spark, data_dir, DAYS, RATING)).persist()
    fitted = model.train(frame)
    return model.score(fitted, frame)
