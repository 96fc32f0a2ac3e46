"""Every job with a DuckDB statement returns exactly the statement's rows."""

import pytest

from tenantscope import jobs
from tenantscope.duckdb_sql import statements
from tests.compare import assert_same, duck
from tests.conftest import data_dir

NAMES = sorted(n for n in statements() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), statements()[name])
