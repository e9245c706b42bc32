"""Every job with a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import duckdb
import pytest

from demandcast.plans import demand, etl, insight, late_trips, models, reference_sql, reference_sql_names, report, requests
from demandcast.streaming import jobs as streaming
from tests.conftest import normalised_rows

TABLES = ["trips", "legacy_trips", "forecast_metrics", "forecast_predictions", "run_requests"]
MODULES = [demand, etl, insight, late_trips, models, report, requests, streaming]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


JOBS = [n for n in reference_sql_names() if job(n) is not None]


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_statement(spark, data_root, scale, name):
    folder = data_root / scale
    df = job(name)(spark, str(folder))
    expected_cols, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == expected_cols
    got = normalised_rows(df.collect())
    want = normalised_rows(expected)
    assert len(got) == len(want)
    assert got == want
