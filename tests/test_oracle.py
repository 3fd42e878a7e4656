"""Every query with expected-result SQL returns the same rows in Spark as in DuckDB."""

import duckdb
import pytest

from saleslens import jobs
from saleslens.oracle import ORACLE_SQL

from .compare import diff, rows_of_duck, rows_of_spark, same_rows
from .conftest import data_dir

TABLES = ("order_lines", "order_files", "report_requests", "label_groups")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_expected_sql(spark, name, folder):
    d = data_dir(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, d))
    want = rows_of_duck(duck(d).sql(ORACLE_SQL[name]))
    assert same_rows(got, want), diff(got, want)
