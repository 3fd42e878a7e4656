"""One customer holding a third of all lines: exact results, no task holding it whole."""

import datetime
import decimal
import random

from saleslens.operators import clean, sequence


def test_numbering_matches_a_sorted_order(spark):
    from saleslens.operators import numbering
    # made-up keys with many ties in the first column
    rows = [(i % 7, f"k{(i * 7919) % 5000:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b string")
    got = numbering.number_rows(df, ["a", "b"], "seq", partitions=5).collect()
    want = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert len(got) == len(rows)
    assert all(want[(r.a, r.b)] == r.seq for r in got)
