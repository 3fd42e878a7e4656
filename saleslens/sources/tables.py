"""Readers for the stored sales tables.

Tables are Parquet; readers only declare the scan, so Catalyst prunes the
columns and pushes filters that later operators need into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table that may not have been written yet; then it has no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines as exported: 36 columns, repeats included."""
    return read_table(spark, data_dir, "order_lines")


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV drops, one row per line of a landed file."""
    return read_table(spark, data_dir, "order_files")


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


def read_label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_groups")


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Write a table as Parquet, optionally partitioned (for example by ``Order_Year``)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored clean line table back."""
    return spark.read.parquet(path)


# Columns the dashboard reports read; a report scan needs no other column.
REPORT_COLUMNS = (
    "Transaction_ID", "Order_ID", "Order_Date", "Order_Year", "Customer_ID", "Customer_Age",
    "Customer_Gender", "Customer_Segment", "Country", "Region", "Sales_Channel", "Product_ID",
    "Product_Name", "Product_Category", "Product_Subcategory", "Quantity", "Unit_Price",
    "Discount_Percentage", "Sales_Amount", "Cost_Amount", "Profit", "Payment_Method",
    "Shipping_Method", "Delivery_Days", "Return_Flag", "Return_Reason", "Customer_Rating",
    "Is_Returned", "Has_Discount", "Is_Profitable", "Order_Month", "Age_Group",
    "Delivery_Speed_Category", "Year_Month",
)


def read_report_columns(spark: SparkSession, path: str) -> DataFrame:
    """A stored clean table with only the report columns (the Parquet scan reads no others)."""
    df = spark.read.parquet(path)
    return df.select(*[c for c in REPORT_COLUMNS if c in df.columns])
