"""Each query with reference SQL gives the same rows on Spark and on DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from loadgate.plans import reports, stream_reports
from tests.frames import assert_same_rows

SQL_DIR = Path(__file__).resolve().parent.parent / "loadgate" / "operators" / "sql"
TABLES = ["request_samples", "test_runs", "run_summaries", "report_archives", "ci_artifacts",
          "bucket_objects", "planned_requests"]
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    con = duck(base)
    expected = con.sql((SQL_DIR / f"{name}.sql").read_text()).df()
    fn = getattr(reports, name, None) or getattr(stream_reports, name)
    actual = fn(spark, base).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
