"""Calendar expressions over the order date and time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed time of day: HH:mm:ss with hour 00-23, minute and second 00-59.
VALID_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(year="Order_Year", date="Order_Date") -> Column:
    """``YYYY-MM`` label from the stored year and the month of the date; null if either is null."""
    return F.concat(_col(year).cast("string"), F.lit("-"),
                    F.lpad(F.month(_col(date)).cast("string"), 2, "0"))


def valid_time(time="Order_Time") -> Column:
    return F.coalesce(_col(time).rlike(VALID_TIME), F.lit(False))


def time_sort_key(time="Order_Time") -> Column:
    """Non-null sort key: valid times as stored, anything else '' so it sorts first."""
    return F.when(valid_time(time), _col(time)).otherwise(F.lit(""))


def order_hour(time="Order_Time") -> Column:
    return F.when(valid_time(time), F.substring(_col(time), 1, 2).cast("int"))


def day_part(hour) -> Column:
    h = _col(hour)
    return (F.when(h.between(6, 11), "Morning")
            .when(h.between(12, 16), "Afternoon")
            .when(h.between(17, 21), "Evening")
            .otherwise("Night"))


def day_name(date="Order_Date") -> Column:
    return F.date_format(_col(date), "EEEE")


def is_weekend(date="Order_Date") -> Column:
    return F.when(F.dayofweek(_col(date)).isin(1, 7), 1).otherwise(0)


def month_index(ym) -> Column:
    """Months since year 0 of a ``YYYY-MM`` label, for month arithmetic."""
    c = _col(ym)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1


def month_label(index) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(index)
    return F.concat(F.lpad(F.floor(i / 12).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad((F.pmod(i, F.lit(12)) + 1).cast("string"), 2, "0"))
