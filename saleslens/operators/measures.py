"""Report measures as data: sums, counts and distinct counts over lines.

A report is a :class:`ReportSpec`: grouping keys, the raw measures it
aggregates, an optional row filter, and a ``finish`` step turning the raw
measures into output columns (rounded money, ratios, shares, ranks).  The
same spec runs two ways:

* over lines, grouped by the keys (plus any extra ``by`` keys), with
  :func:`aggregate`;
* over many filtered views at once, from pre-aggregated cells, with
  ``plans.views.aggregate_views``, which never pairs lines with views.

Raw measure kinds:

* ``sum``      - sum of an expression (exact decimals for money);
* ``count``    - number of lines, or of lines where the expression is true;
* ``distinct`` - number of distinct non-null values of an expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    name: str
    kind: str  # "sum", "count" or "distinct"
    expr: Callable[[], Column] | None = None

    def line_value(self) -> Column:
        """Per-line value feeding the aggregate."""
        if self.kind == "count":
            return F.lit(1) if self.expr is None else F.when(self.expr(), 1).otherwise(0)
        return self.expr()

    def aggregate(self, value: Column) -> Column:
        if self.kind == "sum":
            return F.sum(value)
        if self.kind == "count":
            return F.sum(value).cast("long") if self.expr is not None else F.count(F.lit(1))
        return F.countDistinct(value)


def total(name: str, col: str, cast: str | None = None) -> Measure:
    return Measure(name, "sum", lambda: F.col(col).cast(cast) if cast else F.col(col))


def lines(name: str, when: Callable[[], Column] | None = None) -> Measure:
    return Measure(name, "count", when)


def count_of(name: str, col: str) -> Measure:
    """Lines where ``col`` is not null (the divisor of a mean)."""
    return Measure(name, "count", lambda: F.col(col).isNotNull())


def distinct(name: str, col: str) -> Measure:
    return Measure(name, "distinct", lambda: F.col(col))


@dataclass(frozen=True)
class ReportSpec:
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    finish: Callable[[DataFrame, list], DataFrame]
    row_filter: Callable[[], Column] | None = None
    totals: tuple[Measure, ...] = field(default=())

    def run(self, df: DataFrame, by=()) -> DataFrame:
        by = list(by)
        return self.finish(self.attach_totals(aggregate(self.filtered(df), self.keys, self.measures, by),
                                              aggregate(self.filtered(df), (), self.totals, by)
                                              if self.totals else None, by), by)

    def filtered(self, df: DataFrame) -> DataFrame:
        return df.filter(self.row_filter()) if self.row_filter is not None else df

    def attach_totals(self, agg: DataFrame, totals: DataFrame | None, by) -> DataFrame:
        """Join per-group totals (for example distinct IDs of all lines) onto the grouped rows."""
        if totals is None:
            return agg
        if not by:
            return agg.crossJoin(F.broadcast(totals))
        from .reports import join_null_safe
        return join_null_safe(agg, totals, by)


def aggregate(df: DataFrame, keys, measures, by=()) -> DataFrame:
    """Raw measures per (by + keys) group, straight from lines."""
    return df.groupBy(*by, *keys).agg(*[m.aggregate(m.line_value()).alias(m.name) for m in measures])
