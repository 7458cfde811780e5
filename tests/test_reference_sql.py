"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import pytest

from leadflow.plans import jobs
from leadflow.plans.oracle import ORACLE_SQL
from tests.compare import duck_frame, rows, spark_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    got = getattr(jobs, name)(spark, data_dir)
    want = duck_frame(ORACLE_SQL[name], data_dir)
    assert list(got.columns) == list(want.columns)
    g, w = spark_rows(got), rows(want)
    assert len(g) == len(w)
    assert g == w
