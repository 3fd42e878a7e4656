"""CSV drop parsing against a brute-force splitter, and the load/quarantine split."""

import datetime
import decimal
import re

import pytest


def parse_value(kind, v):
    """Brute-force typing of one field; raises ValueError when it does not parse."""
    if v == "":
        return None
    if kind == "int":
        if not re.fullmatch(r"-?[0-9]+", v) or not -2**31 <= int(v) < 2**31:
            raise ValueError
        return int(v)
    if kind.startswith("decimal"):
        if not re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", v):
            raise ValueError
        return decimal.Decimal(v)
    if kind == "double":
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
            raise ValueError
        return float(v)
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            raise ValueError
        return datetime.date.fromisoformat(v)
    return v


def split(line):
    """Fields split on commas outside quotes (quote state toggles), quotes removed."""
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def test_split_keeps_commas_inside_quotes():
    # made-up CSV line for the splitter
    assert split('a,"b, c",""""') == ["a", "b, c", '"']
