"""Every report that ships reference SQL returns the same rows as that SQL."""

import pytest

from shoplens import reports
from shoplens.reference_sql import all_reference_sql

from compare import assert_same_rows

WITH_SQL = [name for name in all_reference_sql() if hasattr(reports, name)]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(reports, name)(spark, folder), folder, all_reference_sql()[name])
