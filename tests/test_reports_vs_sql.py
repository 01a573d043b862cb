"""Every standing report equals its reference SQL run by DuckDB on the same tables."""

import pytest

from clickpath.plans import reports
from clickpath.plans.reports_sql import report_sql
from tests.compare import assert_same, duckdb_over
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duckdb_over(data_dir(scale))


@pytest.mark.parametrize("name", sorted(report_sql()))
def test_report_matches_sql(spark, scale, con, name):
    df = getattr(reports, name)(spark, data_dir(scale))
    assert_same(df, con, report_sql()[name])
