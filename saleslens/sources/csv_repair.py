"""Reading faulty values of rejected drop lines that can mean only one thing.

A field that fails to parse is read again: without surrounding white space,
dates in other notations, whole numbers written as ``41.0`` or ``3 pcs``, money
with a currency sign or grouped thousands, and words for a missing value in the
columns whose gaps are filled anyway.  What could mean two things, such as
03/05/2024, stays rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.clean import MEDIAN_COLUMNS
from . import csv_drops

EDGE_SPACE = r"(?U)^\s+|\s+\z"
MISSING = r"(?i)^(n/a|unknown|-|)\z"
YEAR_FIRST = r"^([0-9]{4})([-/.])([0-9]{2})\2([0-9]{2})\z"
YEAR_LAST = r"^([0-9]{2})([-/.])([0-9]{2})\2([0-9]{4})\z"
WHOLE_NUMBER = r"^(-?[0-9]+)(\.0+)?\s*(pcs)?\z"
GROUPED = r"^\$?(-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?)\z"


def _date(v: Column) -> Column:
    """The only day that ``v`` can mean, as yyyy-MM-dd, or null."""
    day_first, month_first = (F.regexp_replace(v, YEAR_LAST, form) for form in ("$4-$3-$1", "$4-$1-$3"))
    valid = [F.when(F.try_to_date(d, "yyyy-MM-dd").isNotNull(), d) for d in (day_first, month_first)]
    either = F.when(valid[0] != valid[1], None).otherwise(F.coalesce(*valid))
    return F.when(v.rlike(YEAR_FIRST), F.regexp_replace(v, YEAR_FIRST, "$1-$3-$4")).when(v.rlike(YEAR_LAST), either)


def reread(name: Column, field: Column) -> Column:
    """The text that a failing field of column ``name`` stands for; empty for a missing value, null if unclear."""
    v = F.regexp_replace(field, EDGE_SPACE, "")
    kinds = {kind: [c for c, k in csv_drops.COLUMN_KINDS.items() if k == kind] for kind in ("date", "int", "money")}
    money = F.when(v.rlike(GROUPED), F.regexp_replace(v, "[$,]", "")).otherwise(F.regexp_replace(v, r"^\$", ""))
    read = (F.when(name.isin(kinds["date"]), _date(v))
            .when(name.isin(kinds["int"]), F.regexp_replace(v, WHOLE_NUMBER, "$1"))
            .when(name.isin(kinds["money"]), money).otherwise(v))
    return F.when(v.rlike(MISSING), F.when(name.isin(list(MEDIAN_COLUMNS)), "")).otherwise(read)


def repaired_lines(classified: DataFrame) -> DataFrame:
    """Typed sales lines of those rejected for their values, where every failing field can be read."""
    def read(pair: Column) -> Column:
        name, value = pair["name"], csv_drops.unquote(pair["field"])
        again = reread(name, value)
        return (F.when(csv_drops.field_ok(name, value), pair["field"])
                .when(csv_drops.field_ok(name, again), again))

    fields = F.transform(F.arrays_zip(F.col("header").alias("name"), F.col("_fields").alias("field")), read)
    rows = classified.filter(F.col("reason") == "bad_value").withColumn("_fields", fields)
    readable = rows.filter(~F.exists("_fields", lambda f: f.isNull()))
    return csv_drops.loaded_lines(readable.withColumn("reason", F.lit(None).cast("string")))
