"""How a month's figures changed after it ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.numeric import money, pct
from ..schema import ORDER_LINE_COLUMNS
from . import merge

ID = "Transaction_ID"
SOLD = ("Order_Date", "Sales_Amount", "Return_Flag")
ALWAYS = 0  # month index from which the sales lines count


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def restated_months(lines: DataFrame, loaded: DataFrame, files: DataFrame) -> DataFrame:
    """Each sale month's lines, revenue and return rate as known in that month and in every later one.

    A version of a transaction counts from the month it arrives until the month
    of the next version. Versions are turned into what they add and take away,
    summed by sale month and month of change; running totals over these few
    rows give the figures of every month, so no line is repeated by month. Only
    versions of transactions that have several are moved to meet one another.
    ``loaded`` is read three times, so it should be stored if it is costly to parse.
    ``files`` has the ``received_at`` of all drops; the last one ends the months shown.
    """
    def since_when(df: DataFrame, since: Column) -> DataFrame:
        return df.select(ID, since.alias("since"), *SOLD)

    (table, table_again), (files_once, files_again) = merge.split_versions(lines, loaded)
    first = table_again.groupBy(ID).agg(F.min(F.struct(*ORDER_LINE_COLUMNS)).alias("v")).select("v.*")
    monthly = (files_again.groupBy(ID, _month("received_at").alias("since"))
               .agg(F.max(F.struct("received_at", "file_name", "line_no", *SOLD)).alias("v"))
               .select(ID, "since", *[f"v.{c}" for c in SOLD]))
    replaced = since_when(first, F.lit(ALWAYS)).unionByName(monthly).withColumn(
        "until", F.lead("since").over(Window.partitionBy(ID).orderBy("since")))
    versions = (since_when(table, F.lit(ALWAYS)).unionByName(since_when(files_once, _month("received_at")))
                .withColumn("until", F.lit(None).cast("int")).unionByName(replaced))

    def change(sign: int, at: str) -> Column:
        return F.struct(F.greatest(F.col(at), F.col("month")).alias("at"), F.lit(sign).alias("lines"),
                        (F.col("Sales_Amount") * sign).cast("decimal(19,2)").alias("sales"),
                        F.when(F.col("Return_Flag") == "Yes", sign).otherwise(0).alias("returned"))

    changes = (versions.withColumn("month", _month("Order_Date")).where("month IS NOT NULL")
               .select("month", F.explode(F.array(change(1, "since"), F.when(F.col("until").isNotNull(), change(-1, "until"))))
                       .alias("c")).where("c IS NOT NULL").select("month", "c.*")
               .groupBy("month", "at").agg(*[F.sum(c).alias(c) for c in ("lines", "sales", "returned")]))

    latest = files.agg(F.max(_month("received_at")).alias("latest"))  # one row
    months = (changes.select("month").distinct().crossJoin(F.broadcast(latest)).where("month <= latest")
              .select("month", F.explode(F.sequence("month", "latest")).alias("at")))
    known = Window.partitionBy("month").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(changes, ["month", "at"], "left")
            .select("month", "at", *[F.coalesce(F.sum(c).over(known), F.lit(0)).alias(c) for c in ("lines", "sales", "returned")])
            .where("lines > 0")
            .select(cal.month_label("month").alias("Year_Month"), cal.month_label("at").alias("as_of_month"), "lines",
                    money("sales").alias("revenue"), pct("returned", "lines").alias("return_rate_pct"))
            .orderBy("Year_Month", "as_of_month"))
