"""Rejected values that can be read in one way only, and their way from quarantine to the line table."""

import datetime

import pytest
from pyspark.sql import functions as F
from saleslens.sources import csv_repair

# Made-up faulty values: column, text, what it is read as (None: unclear).
VALUES = [
    ("Order_Date", " 2024-01-31 ", "2024-01-31"), ("Order_Date", "2024/01/31", "2024-01-31"),
    ("Order_Date", "31.01.2024", "2024-01-31"), ("Order_Date", "01/31/2024", "2024-01-31"),
    ("Order_Date", "05/05/2024", "2024-05-05"), ("Order_Date", "03/05/2024", None),
    ("Order_Date", "31/31/2024", None), ("Order_Date", "31/01.2024", None), ("Order_Date", "unknown", None),
    ("Quantity", "3 pcs", "3"), ("Quantity", "41.0", "41"), ("Quantity", "41.5", "41.5"), ("Quantity", "N/A", None),
    ("Customer_Age", "n/a", ""), ("Customer_Age", " - ", ""), ("Customer_Age", "  ", ""), ("Customer_Age", "-4.00", "-4"),
    ("Customer_Rating", "UNKNOWN", ""), ("Customer_Rating", " 4.5", "4.5"),
    ("Sales_Amount", "$1,234.50", "1234.50"), ("Sales_Amount", "$19.99", "19.99"), ("Sales_Amount", "1,23.50", "1,23.50"),
]


def test_values(spark):
    rows = spark.createDataFrame(VALUES, "name string, text string, want string")
    for r in rows.withColumn("got", csv_repair.reread(F.col("name"), F.col("text"))).collect():
        assert r.got == r.want, r
