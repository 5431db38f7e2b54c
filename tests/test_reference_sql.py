"""Each job with a reference SQL file returns exactly what DuckDB computes
from the same tables, on the regular data and on the copy with odd rows."""

from __future__ import annotations

import pytest

import lakeprofile.plans as plans_pkg
from lakeprofile.plans import profiling
from tests.helpers import duck, duck_rows, spark_rows, sql_file


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_report_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = profiling.quality_report(spark, folder)
    cols = [c for c in got.columns if c != "FilePath"]
    expected = duck_rows(duck(folder), sql_file(plans_pkg.__file__, "table_quality"), cols)
    assert spark_rows(got, cols) == expected
