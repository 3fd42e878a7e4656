"""Profiling of the raw sales table: schema, preview, counts and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import clean


def schema_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, stored name, Spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows ordered by every column (nulls first), numbered from 1.

    Planned as a top-k: each task keeps its best ``n`` rows.
    """
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("row_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("row_rank", *df.columns)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column in one pass, unpivoted to (column_name, null_count)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return agg.unpivot([], list(df.columns), "column_name", "null_count")


def null_percentages(df: DataFrame, stage: str) -> DataFrame:
    """Null share per column in percent (unrounded), 0 for an empty table."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = agg.unpivot(["__rows"], list(df.columns), "column_name", "__nulls")
    return long.select(
        F.lit(stage).alias("stage"), "column_name",
        F.when(F.col("__rows") == 0, F.lit(0.0))
        .otherwise(F.col("__nulls") * 100.0 / F.col("__rows")).alias("null_pct"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """All rows, distinct rows and their difference, in one aggregation.

    Rows are spread on (customer, day, time), which repeats share, then
    grouped on every column inside each partition, and the per-group counts
    are summed: one shuffle and no second pass over the table.
    """
    keys = [k for k in clean.SPREAD_KEYS if k in df.columns]
    spread = df.repartition(*keys) if keys else df
    groups = spread.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    out = groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
                     F.count(F.lit(1)).alias("distinct_rows"))
    return out.select(F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
                      (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"))


def value_counts(df: DataFrame, cols=("Customer_Gender", "Payment_Method")) -> DataFrame:
    """Frequency of each stored value per column, the null value being one group."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("__kv")).select("__kv.*")
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("column_name", F.col("count").desc(), F.col("value").asc_nulls_first()))


def numeric_summary(df: DataFrame, col: str = "Customer_Age") -> DataFrame:
    """Count, mean, sample stddev, min, nearest-rank quartiles and max of one column."""
    c = F.col(col)
    agg = df.agg(
        F.count(c).alias("count"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).alias("min"),
        F.expr(f"percentile_disc(0.25) WITHIN GROUP (ORDER BY `{col}`)").alias("q1"),
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)").alias("median"),
        F.expr(f"percentile_disc(0.75) WITHIN GROUP (ORDER BY `{col}`)").alias("q3"),
        F.max(c).alias("max"),
    )
    t = df.schema[col].dataType.simpleString()
    return agg.select(
        F.col("count").cast("long"), "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        F.col("min").cast(t), F.col("q1").cast(t), F.col("median").cast(t),
        F.col("q3").cast(t), F.col("max").cast(t))


def distribution_shape(df: DataFrame, col: str = "Customer_Age") -> DataFrame:
    """Population skewness and excess kurtosis; null when there is no spread."""
    c = F.col(col).cast("double")
    agg = df.agg(F.skewness(c).alias("skewness"), F.kurtosis(c).alias("kurtosis"),
                 F.min(c).alias("__lo"), F.max(c).alias("__hi"))
    spread = F.col("__lo") < F.col("__hi")
    return agg.select(F.when(spread, F.col("skewness")).alias("skewness"),
                      F.when(spread, F.col("kurtosis")).alias("kurtosis"))


def stage_null_percentages(raw: DataFrame) -> DataFrame:
    """Null shares after deduplication and again after gap filling."""
    dedup = clean.drop_duplicate_rows(raw)
    filled = clean.fill_medians(clean.fill_constants(dedup))
    return null_percentages(dedup, "deduplicated").unionByName(null_percentages(filled, "filled"))
