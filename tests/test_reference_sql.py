"""Every job with reference SQL returns the same rows as that SQL over the same tables."""

from __future__ import annotations

import pytest

from orderlake.plans import ingest, reports
from tests.compare import SQL_DIR, diff, duckdb_rows, reference_sql, same_rows

JOBS = {name: getattr(reports, name, None) or getattr(ingest, name) for name in sorted(p.stem for p in SQL_DIR.glob("*.sql"))}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, tables, name):
    tables_dir = f"{data_root}/{tables}"
    df = JOBS[name](spark, tables_dir)
    got = df.collect()
    want = duckdb_rows(tables_dir, reference_sql(name))
    if want:
        assert len(df.columns) == len(want[0])
    assert same_rows(got, want), diff(got, want)
