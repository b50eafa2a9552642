"""Each query with reference SQL against that SQL, on the sf0.01 tables and on
the small table set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from shelfcast import jobs
from shelfcast.operators import analytics_sql, reports_sql

from helpers import assert_same_rows, data_dir

CASES = {**reports_sql.ORACLE_SQL, **analytics_sql.ORACLE_SQL}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, CASES[name])
