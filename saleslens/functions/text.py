"""Label cleaning expressions.

Title case follows Spark's ``initcap`` after ``trim``: leading and trailing
ASCII spaces go, everything is lower-cased, and the first character and each
character after an ASCII space are upper-cased.  Tabs, no-break spaces and
hyphens do not start a word, and no Unicode normalisation is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment spellings mapped by the preparation step (lower-cased, trimmed key).
PAYMENT_LOOKUP = {
    "debitcard": "Debit Card",
    "credit card": "Credit Card",
    "paypal": "PayPal",
    "bank transfer": "Bank Transfer",
    "apple pay": "Apple Pay",
    "cash": "Cash",
    "other": "Other",
}

# Brand spellings restored after white-space collapsing in report labels.
PAYMENT_OVERRIDES = {
    "debitcard": "Debit Card",
    "paypal": "PayPal",
    "upi": "UPI",
}

# Region aliases, matched after the first title-casing.
REGION_ALIASES = {
    "Nrw": "North Rhine-Westphalia",
    "North East": "Northeast",
}

# Gender spelling fixed after title-casing.
GENDER_ALIASES = {
    "Non Binary": "Non-binary",
}

# White space collapsed by report labels: space, tab, LF, CR, FF, VT.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Trim ASCII spaces and title-case; null stays null."""
    return F.initcap(F.trim(_col(c)))


def replace_exact(c, mapping: dict) -> Column:
    """Replace values equal to a key of ``mapping``; other values pass through."""
    c = _col(c)
    out = None
    for key, value in mapping.items():
        out = (F.when(c == F.lit(key), F.lit(value)) if out is None
               else out.when(c == F.lit(key), F.lit(value)))
    return c if out is None else out.otherwise(c)


def standard_gender(c) -> Column:
    return replace_exact(title_case(c), GENDER_ALIASES)


def standard_region(c) -> Column:
    return title_case(replace_exact(title_case(c), REGION_ALIASES))


def standard_payment(c, lookup: dict = PAYMENT_LOOKUP) -> Column:
    """Preparation payment label: lookup on the trimmed lower-case value, else title case."""
    v = F.lower(F.trim(_col(c)))
    return _lookup_or(v, lookup, F.initcap(v))


def report_payment(c, overrides: dict = PAYMENT_OVERRIDES, missing: str = "Other") -> Column:
    """Report payment label: placeholder for null, collapsed white space, title case, overrides."""
    v = F.lower(F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit(missing)), WHITESPACE_RUN, " ")))
    return _lookup_or(v, overrides, F.initcap(v))


def _lookup_or(key: Column, mapping: dict, default: Column) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(key == F.lit(k), F.lit(v)) if out is None else out.when(key == F.lit(k), F.lit(v))
    return default if out is None else out.otherwise(default)
