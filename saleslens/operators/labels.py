"""Different spellings of the same label."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value

ship_by_value(__name__)

LABEL_COLUMNS = (
    "Order_Status", "Customer_Gender", "Customer_Segment", "Country", "Region", "City", "Sales_Channel",
    "Product_Category", "Product_Subcategory", "Payment_Method", "Shipping_Method", "Return_Flag", "Return_Reason",
    "Promotion_Code",
)


def skeleton(label: str) -> str:
    """A label without case, accents, spaces and punctuation: the letters and digits that remain."""
    plain = unicodedata.normalize("NFD", label).lower()
    return "".join(c for c in plain if unicodedata.category(c)[0] == "L" or c.isdecimal())


def label_variants(lines: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Stored values with another spelling in their column, and the most frequent spelling as proposal.

    ``lines`` are deduplicated. Values are counted first, map-side, so only
    distinct labels reach Python and the windows.
    """
    found = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = (lines.select(found.alias("l")).select("l.*").where("value IS NOT NULL")
              .groupBy("column_name", "value").agg(F.count("*").alias("lines")))

    @F.pandas_udf("string")
    def key(labels: pd.Series) -> pd.Series:
        return labels.map(skeleton)

    label = Window.partitionBy("column_name", "key")
    proposed = F.first("value").over(label.orderBy(F.col("lines").desc(), "value")
                                     .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (counts.withColumn("key", key("value")).where("key != ''")
            .withColumns({"spellings": F.count("*").over(label), "proposed": proposed})
            .where("spellings > 1").select("column_name", "value", "lines", "proposed"))
