"""Physical plans: built-in expressions only, pruned scans, top-k without a full sort."""

from saleslens import jobs

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_udfs(spark):
    d = data_dir("sf0.01")
    for name in ("kpi_summary", "monthly_trend", "regional_performance", "payment_methods",
                 "customer_order_sequence", "ingest_order_files", "request_kpis"):
        p = plan(getattr(jobs, name)(spark, d))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_top_products_is_a_top_k(spark):
    p = plan(jobs.top_products(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in p


def test_validation_reads_only_request_columns(spark):
    p = plan(jobs.validate_report_requests(spark, data_dir("sf0.01")))
    assert "requested_at" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_sequence_has_no_customer_wide_window(spark):
    p = plan(jobs.customer_order_sequence(spark, data_dir("sf0.01")))
    # every window over lines is partitioned by customer and finer keys
    for line in p.splitlines():
        if "Window [row_number()" in line:
            assert "Order_Date" in line and "__time_key" in line
