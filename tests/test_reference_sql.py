"""Each job whose result plain SQL can state, against that SQL run by DuckDB.

DuckDB reads the same Parquet tables as views under their own names; both
sides are compared as bags of rows, so order and partitioning do not matter.
The small scale runs every job end to end; the odd tables add nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from made_posts import bag

from furorscope.plans import reference_sql, runs

TABLES = ("posts", "raw_fetches", "lexicon", "stop_words")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    sf_dir = f"{data_root}/{scale}"
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {scale} tables")
    got = getattr(runs, name)(spark, sf_dir)
    want = duck(sf_dir).sql(reference_sql.BY_JOB[name])
    assert got.columns == want.columns
    assert bag(got.collect()) == bag(want.fetchall())
