"""The preparation: raw sales lines to the clean line table.

Steps, in order: remove exact repeats, fill text gaps with placeholders,
fill numeric gaps with medians, standardise labels, add the derived
columns.  ``clean_lines`` stays lazy, so a report that needs a few columns
only pays for those projections; ``prepare_clean_lines`` writes the full
table once so that repeated reporting reads Parquet instead of redoing the
deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean, features, sequence
from ..sources import tables


def clean_lines(raw: DataFrame, median_cols=clean.MEDIAN_COLUMNS,
                with_sequence: bool = False, medians: DataFrame | None = None) -> DataFrame:
    """Deduplicated, filled, standardised lines with all derived columns.

    ``median_cols`` limits the median fill to the columns a caller needs;
    the median aggregate is one row and is broadcast.  With
    ``with_sequence`` the deduplication is partitioned by customer, day and
    time so the purchase numbering reuses that shuffle.  ``medians`` (one
    row) replaces the medians computed from ``raw``, for example when only
    part of a table is rebuilt.
    """
    if with_sequence:
        lines = sequence.deduplicate_by_customer_time(raw)
    else:
        lines = clean.drop_duplicate_rows(raw)
    lines = clean.fill_constants(lines)
    lines = clean.fill_medians(lines, median_cols, medians)
    lines = clean.title_case_labels(lines)
    lines = clean.standardize_gender(lines)
    lines = clean.standardize_region(lines)
    lines = clean.standardize_payment(lines)
    if with_sequence:
        # Numbered first, so that the derived columns, which follow from the others, aren't shuffled.
        lines = sequence.customer_order_sequence(lines)
    lines = features.financial_features(lines)
    lines = features.calendar_features(lines)
    lines = features.profile_features(lines)
    if with_sequence:
        numbers = ("Customer_Order_Sequence", "Is_First_Purchase")
        lines = lines.select(*[c for c in lines.columns if c not in numbers], *numbers)
    return lines


def report_lines(raw: DataFrame, median_cols=clean.MEDIAN_COLUMNS) -> DataFrame:
    """Clean lines with report payment labels, the input of every dashboard report."""
    return clean.normalize_labels(clean_lines(raw, median_cols))


def prepare_clean_lines(raw: DataFrame) -> DataFrame:
    """The full clean table: 36 cleaned columns, 19 features and ``Year_Month``."""
    return clean_lines(raw, with_sequence=True)


def write_clean_lines(spark: SparkSession, raw: DataFrame, path: str,
                      partition_by=("Order_Year",)) -> DataFrame:
    """Write the clean table (partitioned by year for pruning) and return it read back."""
    tables.write_table(prepare_clean_lines(raw), path, partition_by=list(partition_by or []))
    return tables.read_clean(spark, path)
