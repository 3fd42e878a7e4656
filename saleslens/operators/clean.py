"""Cleaning operators: deduplication, gap filling and label standardisation.

Order matters and follows the preparation: exact repeats are removed first,
so rows that differ only in case or padding both survive; gaps are filled
next; labels are standardised last.  ``Country``, ``Sales_Channel``,
``Customer_Segment`` and ``Return_Flag`` are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text
from . import repeats

# Placeholders for missing text values.
FILL_CONSTANTS = {
    "Customer_Name": "Unknown",
    "Customer_Gender": "Unspecified",
    "Return_Reason": "Not Stated",
    "Promotion_Code": "No Promotion Code",
    "Payment_Method": "Other",
    "Product_Name": "Unlabeled Item",
}

# Numeric columns whose gaps take the column's own median.
MEDIAN_COLUMNS = ("Customer_Age", "Delivery_Days", "Customer_Rating", "Inventory_Level")

# Labels trimmed and title-cased by the preparation.
TITLE_CASE_COLUMNS = ("City", "Product_Category", "Order_Status")


# Keys that spread sales lines evenly, even when one customer is very large.
SPREAD_KEYS = ("Customer_ID", "Order_Date", "Order_Time")


def drop_duplicate_rows(df: DataFrame, spread_keys=SPREAD_KEYS) -> DataFrame:
    """Keep one row per group of rows equal in every column (null equals null).

    Only lines that share a hash of all columns are moved and compared (see
    ``repeats``).  Exact repeats agree on every column, so they agree on the
    spread keys: they are hash-partitioned on (customer, day, time) and
    deduplicated inside each partition.  A customer holding a large share of
    them is spread over its days and times, so no task receives it whole.
    """
    return repeats.drop_repeated_rows(df, *[k for k in spread_keys if k in df.columns])


def fill_constants(df: DataFrame, values: dict = FILL_CONSTANTS) -> DataFrame:
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present)


def column_medians(df: DataFrame, cols=MEDIAN_COLUMNS) -> DataFrame:
    """One row of exact interpolated medians (nulls ignored), one double column per input.

    ``median`` keeps a value -> count map per group, so memory grows with the
    number of distinct values (tens to hundreds here), not with rows.
    """
    return df.agg(*[F.median(F.col(c)).cast("double").alias(c) for c in cols])


def fill_medians(df: DataFrame, cols=MEDIAN_COLUMNS, medians: DataFrame | None = None) -> DataFrame:
    """Fill nulls with each column's own median; integer columns truncate toward zero.

    The medians are one row, so the cross join is a broadcast of one row and
    no shuffle of the lines.  An all-null column stays null.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    if medians is None:
        medians = column_medians(df, cols)
    m = medians.select(*[F.col(c).alias(f"__median_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(m))
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    filled = {c: F.coalesce(F.col(c), F.col(f"__median_{c}").cast(types[c])) for c in cols}
    return joined.withColumns(filled).drop(*[f"__median_{c}" for c in cols])


def title_case_labels(df: DataFrame, cols=TITLE_CASE_COLUMNS) -> DataFrame:
    return df.withColumns({c: text.title_case(c) for c in cols if c in df.columns})


def standardize_gender(df: DataFrame, col: str = "Customer_Gender") -> DataFrame:
    return df.withColumn(col, text.standard_gender(col))


def standardize_region(df: DataFrame, col: str = "Region") -> DataFrame:
    return df.withColumn(col, text.standard_region(col))


def standardize_payment(df: DataFrame, col: str = "Payment_Method") -> DataFrame:
    return df.withColumn(col, text.standard_payment(col))


def normalize_labels(df: DataFrame, cols=("Payment_Method",)) -> DataFrame:
    """Report labels: placeholder for gaps, collapsed white space, title case, brand overrides.

    Columns absent from ``df`` are skipped.
    """
    return df.withColumns({c: text.report_payment(c) for c in cols if c in df.columns})


def is_integral(dtype) -> bool:
    return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
