"""Field splitting, filter values and purchase numbers at the edges of what input can hold."""

import datetime as dt
from saleslens.operators.sequence import customer_order_sequence


def test_lines_without_customer_or_date_are_numbered_too(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([("T1", "C", day, "10:00:00"), ("T2", None, day, None), ("T3", "C", None, "09:00:00")],
                                 "Transaction_ID string, Customer_ID string, Order_Date date, Order_Time string")
    assert customer_order_sequence(rows).count() == 3
