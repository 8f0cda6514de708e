"""Relational jobs against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import sorted_rows
from venuelens.plans import discovery, discovery_sql, popularity, popularity_sql

TABLES = ["businesses", "reviews", "checkins", "tips", "reviewers", "posts", "requests", "openings", "visits"]
JOBS = [(getattr(jobs, name), sql) for jobs, statements in ((popularity, popularity_sql.REFERENCE_SQL),
                                                            (discovery, discovery_sql.REFERENCE_SQL))
        for name, sql in sorted(statements.items())]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    got = sorted_rows(job(spark, folder).collect())
    want = sorted_rows(duckdb_rows(folder, sql))
    assert got == want
