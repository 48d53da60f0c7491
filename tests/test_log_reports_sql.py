"""Log reports compared with their reference SQL in DuckDB on small and odd tables."""

import pytest

from handin.plans import log_reports
from tests.reference_sql import assert_same


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("name", sorted(log_reports.REFERENCE_SQL))
def test_log_report_matches_sql(spark, data_dir, name):
    assert_same(getattr(log_reports, name)(spark, data_dir), data_dir, log_reports.REFERENCE_SQL[name])
