"""One dashboard filter: month range, category and channel, as a Spark predicate.

``ReportFilter`` validates its bounds and yields a ``Column`` predicate for
the clean line table.  The month bounds are also turned into ``Order_Year``
bounds, which Parquet can use for row-group and partition pruning (a
formatted month string cannot be pushed down).  ``filtered_report`` runs one
named dataset under a filter; the category and channel tables ignore their
own dimension's filter so that every category or channel stays visible.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import reports

MONTH = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])")


def _blank_to_none(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


@dataclass(frozen=True)
class ReportFilter:
    start: str | None = None
    end: str | None = None
    category: str | None = None
    channel: str | None = None

    def __post_init__(self):
        for name in ("start", "end"):
            v = getattr(self, name)
            if v == "":
                object.__setattr__(self, name, None)
            elif v is not None and not MONTH.fullmatch(v):
                raise ValueError(f"{name} month must be YYYY-MM, got {v!r}")
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")
        object.__setattr__(self, "category", _blank_to_none(self.category))
        object.__setattr__(self, "channel", _blank_to_none(self.channel))

    def month_predicate(self) -> Column:
        cond = F.lit(True)
        if self.start or self.end:
            cond = F.col("Year_Month").isNotNull()
        if self.start:
            cond = cond & (F.col("Year_Month") >= self.start) & (F.col("Order_Year") >= int(self.start[:4]))
        if self.end:
            cond = cond & (F.col("Year_Month") <= self.end) & (F.col("Order_Year") <= int(self.end[:4]))
        return cond

    def predicate(self, use_category: bool = True, use_channel: bool = True) -> Column:
        cond = self.month_predicate()
        if use_category and self.category:
            cond = cond & (F.col("Product_Category") == self.category)
        if use_channel and self.channel:
            cond = cond & (F.col("Sales_Channel") == self.channel)
        return cond


_REPORTS = {
    "kpis": reports.kpi_summary, "monthly": reports.monthly_trend,
    "categories": reports.category_performance, "subcategories": reports.subcategory_performance,
    "regional": reports.regional_performance, "channels": reports.channel_distribution,
    "segments": reports.customer_segments, "demographics": reports.customer_demographics,
    "payments": reports.payment_methods, "products": reports.top_products,
    "fulfillment": reports.fulfillment_summary,
}


def filtered_report(lines: DataFrame, name: str, flt: ReportFilter) -> DataFrame:
    """One dataset under a filter; unknown names raise ``KeyError``."""
    if name not in _REPORTS:
        raise KeyError(f"unknown dataset {name!r}")
    pred = flt.predicate(use_category=name != "categories", use_channel=name != "channels")
    return _REPORTS[name](lines.filter(pred))


def _as_request(lines: DataFrame, flt: ReportFilter, dataset: str = "kpis") -> DataFrame:
    """A one-row request table carrying this filter, for the bulk request plans."""
    return lines.sparkSession.createDataFrame(
        [(0, None, dataset, flt.start, flt.end, flt.category, flt.channel)],
        "request_id long, requested_at timestamp_ntz, dataset string, start_month string, "
        "end_month string, category string, channel string")


def previous_window(lines: DataFrame, flt: ReportFilter) -> DataFrame:
    """One row: the equally long month range just before the filter's months, if any."""
    from . import requests
    return requests.request_previous_window(lines, _as_request(lines, flt)).drop("request_id")


def kpis_with_previous(lines: DataFrame, flt: ReportFilter) -> DataFrame:
    """One row: totals under the filter and over its previous window (same category and channel)."""
    from . import requests
    return requests.request_kpis_with_previous(lines, _as_request(lines, flt)).drop("request_id")


def kpi_trends(lines: DataFrame, flt: ReportFilter) -> DataFrame:
    """One row: change arrows against the previous window, or between the last two months."""
    from . import requests
    return requests.request_kpi_trends(lines, _as_request(lines, flt)).drop("request_id")
