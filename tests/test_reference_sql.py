"""Every query with reference SQL returns exactly the SQL's rows and columns.

Run over the regular tables and over the odd copy (NULLs, repeated rows,
repeated keys), so NULL groups and re-deliveries are exercised.
"""

from __future__ import annotations

import pytest

from omspark import jobs
from omspark.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

QUERIES = available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, folder):
    source = data_dir(folder)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, source, reference_sql(name))
