"""Per-customer purchase numbering that tolerates one huge customer.

A plain ``row_number()`` over ``partitionBy(Customer_ID)`` sends every line
of a customer to one task; a walk-in or catch-all customer can hold a large
share of all lines.  Here the lines are numbered hierarchically instead:

* lines are hash-partitioned by (customer, day, time key), so the finest
  groups are small;
* inside such a group ``row_number`` orders by ``Transaction_ID`` (then
  the other columns, so that copies of an ID are numbered deterministically);
* the offset of a group is the count of the customer's lines in earlier
  groups, computed from narrow count tables: per (customer, day) a running
  sum over days, per (customer, day, time) a running sum within the day.
  The largest window partition is one customer's days or one day's times.

The only full-width shuffle is the one that brings these groups together. Its
key is a struct, which is never null itself and whose null fields equal each
other, so the numbering and the join of the offsets both work on it as it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import repeats
from .reports import join_null_safe

from ..functions.calendar import time_sort_key

_TK = "__time_key"


def deduplicate_by_customer_time(df: DataFrame, customer="Customer_ID", date="Order_Date",
                                 time="Order_Time") -> DataFrame:
    """Exact-repeat removal, with the hidden time-key column used by :func:`customer_order_sequence`.

    Repeated lines meet by (customer, day, time key), which keeps every
    shuffle partition small even when one customer is very large.
    """
    return repeats.drop_repeated_rows(df.withColumn(_TK, time_sort_key(time)), customer, date, _TK)


def customer_order_sequence(df: DataFrame, customer="Customer_ID", date="Order_Date",
                            time="Order_Time", tiebreak="Transaction_ID",
                            seq_col="Customer_Order_Sequence",
                            first_col="Is_First_Purchase") -> DataFrame:
    """Number each customer's lines 1..n by date, valid time (invalid first), then ID."""
    if _TK not in df.columns:
        df = deduplicate_by_customer_time(df, customer, date, time)
    fine = [customer, date, _TK]
    # Lines still tied share the ID; the remaining columns, in table order,
    # make the numbering deterministic (it decides which copy is "first").
    rest = [c for c in df.columns if c not in (customer, date, _TK, tiebreak)]
    order = [F.col(c).asc_nulls_first() for c in [tiebreak, *rest]]
    local = (df.withColumn("__group", F.struct(*fine)).repartition("__group")
             .withColumn("__local_rank", F.row_number().over(Window.partitionBy("__group", *fine).orderBy(*order))))

    counts = df.groupBy(*fine).agg(F.count(F.lit(1)).alias("__n"))
    day_counts = counts.groupBy(customer, date).agg(F.sum("__n").alias("__day_n"))
    day_offsets = day_counts.withColumn(
        "__day_offset",
        F.coalesce(F.sum("__day_n").over(
            Window.partitionBy(customer).orderBy(date)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("__day_n")
    time_offsets = counts.withColumn(
        "__time_offset",
        F.coalesce(F.sum("__n").over(
            Window.partitionBy(customer, date).orderBy(_TK)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("__n")
    offsets = (join_null_safe(time_offsets, day_offsets, [customer, date])
               .select(F.struct(*fine).alias("__group"), (F.col("__day_offset") + F.col("__time_offset")).alias("__offset")))

    out = (local.join(offsets, "__group").drop("__group")
           .select(*fine, *[c for c in local.columns if c not in (*fine, "__group")], "__offset")
           .withColumn(seq_col, (F.col("__offset") + F.col("__local_rank")).cast("int"))
           .withColumn(first_col, F.when(F.col(seq_col) == 1, 1).otherwise(0))
           .drop("__offset", "__local_rank", _TK))
    return out
