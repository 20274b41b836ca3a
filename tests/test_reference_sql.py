"""Each job agrees with its reference SQL (DuckDB, brute-force joins) on the sf0.01 tables."""

import pytest
from compare import diff, duckdb_rows

from abode.plans import jobs
from abode.plans.reference_sql import ORACLES

BATCH_JOBS = sorted(name for name in ORACLES if hasattr(jobs, name))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(ORACLES[name], folder)
    assert list(df.columns) == list(cols)
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
