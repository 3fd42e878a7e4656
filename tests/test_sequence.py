"""Purchase numbering against a brute-force sort, and its invariants."""

import re

import pandas as pd
import pytest

from saleslens import jobs

from .conftest import data_dir

VALID = re.compile(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequence_matches_sorted_numbering(spark, folder):
    d = data_dir(folder)
    got = jobs.customer_order_sequence(spark, d).toPandas()
    lines = jobs.dedup_lines(spark, d).select(
        "Transaction_ID", "Customer_ID", "Order_Date", "Order_Time").toPandas()
    lines["tk"] = lines["Order_Time"].map(lambda t: t if isinstance(t, str) and VALID.match(t) else "")
    lines = lines.sort_values(["Customer_ID", "Order_Date", "tk", "Transaction_ID"], kind="mergesort")
    lines["seq"] = lines.groupby("Customer_ID").cumcount() + 1
    want = sorted(zip(lines.Transaction_ID, lines.Customer_ID, lines.seq))
    have = sorted(zip(got.Transaction_ID, got.Customer_ID, got.Customer_Order_Sequence))
    assert have == want


def test_each_customer_has_one_first_purchase(spark):
    got = jobs.customer_order_sequence(spark, data_dir("sf0.01")).toPandas()
    per = got.groupby("Customer_ID").agg(first=("Is_First_Purchase", "sum"),
                                         n=("Customer_Order_Sequence", "size"),
                                         top=("Customer_Order_Sequence", "max"))
    assert (per["first"] == 1).all()
    assert (per["n"] == per["top"]).all()


def test_new_customers_add_up_to_distinct_customers(spark):
    d = data_dir("sf0.01")
    monthly = jobs.new_customers_monthly(spark, d).toPandas()
    customers = jobs.dedup_lines(spark, d).select("Customer_ID").distinct().count()
    assert monthly["new_customers"].sum() == customers
    assert isinstance(monthly, pd.DataFrame)
