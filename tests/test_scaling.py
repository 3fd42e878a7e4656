"""Work that follows the changes or the repeats, not the size of the table around them."""

import datetime

import pytest
from pyspark.sql import functions as F

from saleslens.operators import clean, repeats
from saleslens.streaming import upserts


@pytest.fixture
def large_tables(spark):
    """Every table counts as too large to be sent to all tasks, unless its rows were counted."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def sorted_joins(df):
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


def moved_rows(df):
    """Rows that a query sends from task to task, with what it returns."""
    found = df.collect()

    def moved(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return moved(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return moved(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(moved(node.children().apply(i)) for i in range(node.children().size()))

    return moved(df._jdf.queryExecution().executedPlan()), found


def test_only_later_versions_replace_stored_ones(spark):
    at = "Transaction_ID string, source_file string, _received_at timestamp_ntz, _line_no int"
    day = datetime.datetime(2024, 1, 1)

    def versions(*rows):
        found = spark.createDataFrame(rows, at)
        return found.select(*[F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in upserts.VERSIONS.fields])

    base = versions(("a", "f5", day, 2), ("b", None, None, None), (None, None, None, None), ("c", None, None, None))
    changes = versions(("a", "f4", day, 9), ("b", "f4", day, 3), (None, "f4", day, 4), ("d", "f4", day, 5))
    got = {r.Transaction_ID: r.source_file for r in upserts.replace_older(base, changes).collect()}
    assert got == {"a": "f5", "b": "f4", None: "f4", "c": None, "d": "f4"}
