"""Every report that plain SQL can state, compared with that SQL run on DuckDB.

Both engines read the same Parquet tables; rows are compared as multisets, exact decimals
exactly and doubles to nine places.
"""

import os

import duckdb
import pytest

from contrail import jobs
from contrail.oracle import ORACLE_SQL
from helpers import as_multiset

TABLES = ("judgments", "csv_uploads", "gold_tweets", "senses")


@pytest.fixture(scope="module", params=["sf0.01"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql(spark, tables_dir, duck, name):
    df = getattr(jobs, name)(spark, tables_dir)
    res = duck.execute(ORACLE_SQL[name])
    assert df.columns == [d[0] for d in res.description]
    assert as_multiset(df.collect()) == as_multiset(res.fetchall())
