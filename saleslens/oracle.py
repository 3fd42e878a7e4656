"""Expected results in DuckDB SQL, one ``sql/<query>.sql`` file per query it can state.

Each statement runs over the source tables registered as views under their
own names (``order_lines``, ``order_files``, ``report_requests``,
``label_groups``).  Rounding is written with exact integer arithmetic on
cents (half away from zero), and title case is spelled out because DuckDB
has no ``initcap``; the tests compare the Spark jobs with these results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f)) as fh:
                out[f[:-4]] = fh.read()
    return out


ORACLE_SQL: dict[str, str] = reference_sql()
